"""Credential detection and redaction with regex patterns and a conditional random field (CRF).

The patterns reliably match the most common secrets. The CRF adds those that no pattern covers: it assigns each token
a BIO tag (begin, inside or outside) based on its shape, its neighbours and the style of its text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.batches import slice_batches
from playtally.llm.crf import Crf, fit_crf, viterbi
from playtally.llm.frames import bounded_sample
from playtally.llm.secret_examples import inject_synthetic_example
from playtally.llm.secret_features import FEATURE_COUNT, tokenize

# Maps each kind to a regex whose capture group is the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
TAGGED_KIND = "tagged"

OUTSIDE, BEGIN, INSIDE = range(3)
EXCERPT_CHARACTERS = 120

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def fit_secret_tagger(docs: DataFrame, examples: int = 3000, seed: int = 0) -> Crf:
    """Train the tagger on `examples` short excerpts of the `text` column. Only these are collected to the driver.

    Each excerpt is taken around the first digit of its text, where the corpus most resembles a secret. Labels come
    from the patterns and from `inject_synthetic_example`. With null texts or empty input, the training examples
    contain only the injected text.
    """
    start_sql = f"greatest(regexp_instr(text, '[0-9]') - {EXCERPT_CHARACTERS // 3}, 1)"
    excerpts_df = docs.selectExpr(
        "doc_id",
        f"coalesce(substr(text, {start_sql}, {EXCERPT_CHARACTERS}), '') AS excerpt",
    )
    excerpts = [
        row.excerpt for row in bounded_sample(excerpts_df, "doc_id", examples).collect()
    ]
    return _train_tagger(list(islice(cycle(excerpts or [""]), examples)), Random(seed))


def find_secrets(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Scan `text` and add or replace `secrets`: spans of `kind`, `start` and `end` (code points, end exclusive).

    Spans are sorted by start, then by kind in `PATTERNS` order. Spans found only by the tagger have kind `tagged`.
    Null text has no spans, and long texts are never truncated. Rows are scanned independently without a shuffle, so
    duplicate rows get identical spans and empty input produces empty output.
    The span of an assignment covers its value; with `whole_matches` it starts at the keyword, such as `password`.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_secrets_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            yield pa.array(
                scan_texts(batch.fill_null("").to_pylist(), tagger, whole_matches),
                _SPANS_TYPE,
            )

    return docs.withColumn("secrets", find_secrets_udf("text"))


def redact_secrets(
    docs: DataFrame, tagger: Crf, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects in `text` with `placeholder`.

    Overlapping spans are merged into a single placeholder. Null text stays null.
    """

    def redact_text(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        bounds = [
            0,
            *(
                offset
                for span in _merge_overlapping_spans([span[1:] for span in spans])
                for offset in span
            ),
            len(text),
        ]
        return placeholder.join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    @F.arrow_udf("string")
    def redact_secrets_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.to_pylist() for batch in slice_batches(batches)):
            yield pa.array(
                map(
                    redact_text,
                    texts,
                    scan_texts([text or "" for text in texts], tagger),
                ),
                pa.string(),
            )

    return docs.withColumn("text", redact_secrets_udf("text"))


def find_pattern_spans(
    texts: list[str], whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per kind that meet the minimum length, sorted by start."""
    spans = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())
    group = 0 if whole_matches else 1
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow: it cannot return match positions, but rejects a text many times faster than `re`.
        for index in np.flatnonzero(pc.match_substring_regex(text_array, pattern)):
            matches = re.finditer(pattern, texts[index], re.ASCII)
            spans[index] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return [sorted(text_spans, key=_start) for text_spans in spans]


def scan_texts(
    texts: list[str], tagger: Crf, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's pattern matches, plus any tagged spans that are not contained in a single match."""
    results = []
    for matches, tagged_spans in zip(
        find_pattern_spans(texts, whole_matches), _find_tagged_spans(texts, tagger)
    ):
        running_max_end = [0, *accumulate((end for _, _, end in matches), max)]
        extra_spans = [
            span
            for span in tagged_spans
            if span[2] > running_max_end[bisect_right(matches, span[1], key=_start)]
        ]
        results.append(sorted(matches + extra_spans, key=_start))
    return results


def _train_tagger(excerpts: list[str], rng: Random) -> Crf:
    texts, injected_spans = map(
        list, zip(*(inject_synthetic_example(excerpt, rng) for excerpt in excerpts))
    )
    tokens = tokenize(texts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for matches, spans, offset in zip(
        find_pattern_spans(texts), injected_spans, tokens.origins
    ):
        for start, end in _merge_overlapping_spans(
            [*spans, *(span[1:] for span in matches)]
        ):
            start_token = tokens.ends.searchsorted(offset + start, "right")
            end_token = tokens.starts.searchsorted(offset + end)
            tags[start_token], tags[start_token + 1 : end_token] = BEGIN, INSIDE
    return fit_crf(tokens.features, tags, (FEATURE_COUNT, 3))


def _find_tagged_spans(texts: list[str], tagger: Crf) -> list[list[Span]]:
    tokens = tokenize(texts)
    scores = tagger.scores(tokens.features)
    scores[tokens.is_separator, BEGIN:] = -np.inf
    tags = viterbi(scores, tagger.transitions)

    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    starts = tokens.starts[(tags != OUTSIDE) & ~is_continuation]
    ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(is_continuation, -1)]
    text_indices = tokens.origins.searchsorted(starts, "right") - 1
    spans = [[] for _ in texts]
    for index, start, end in zip(
        text_indices,
        starts - tokens.origins[text_indices],
        ends - tokens.origins[text_indices],
    ):
        spans[index].append((TAGGED_KIND, int(start), int(end)))
    return spans


def _start(span: Span) -> int:
    return span[1]


def _merge_overlapping_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
