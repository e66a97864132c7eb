"""Detect benchmark contamination in a corpus using a prefix-filtered join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document can
contain the window only if it contains every shingle, so the prefix filter needs just the rarest one. Only
occurrences of those prefixes are joined. Length and position filters drop candidate pairs whose window would not
fit in the document, and the remaining pairs are verified word by word.

The corpus is scanned twice and never shuffled. Tasks pre-filter shingles with a bitmap of bounded size. If a large
benchmark saturates the bitmap, more false positives reach the join, but the result is unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.batches import (
    Batches,
    sliding_uint64_view,
    map_batches,
    slice_batches,
)
from playtally.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SQL,
    TEXT_BYTES_SQL,
    checkpoint_to_storage,
    total_span_length,
    merge_spans,
    salted_join,
)

SHINGLE_WORDS = 3
# The bitmap uses a few thousand bits per shingle, capped at 32 MiB.
MOST_BITMAP_BITS = 28

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_OCCURRENCE_SCHEMA = "doc_id long, doc long, variant int, n_words long, shingle long, position int, first int, context binary"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find benchmark text in documents. Reads `doc_id` and `text` from `docs`, `item_id` and `text` from `benchmark`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. For each row of `docs`, returns
    `doc_id`, `n_words`, the word `spans` covered by matching windows (end exclusive), their total length `n_hit`,
    and the matching `item_ids` as sorted distinct strings.

    Null and empty texts have no words, and long texts are never truncated. Each row of `docs` is evaluated on its own
    text, even if its ID is null or duplicated. An item with a null ID still matches but is omitted from `item_ids`,
    and a duplicate item is listed once. An empty benchmark matches nothing, and empty `docs` gives empty output.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS id", *DOCUMENT_KEY_SQL, f"{TEXT_BYTES_SQL} AS bytes"
    )
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS id", f"{TEXT_BYTES_SQL} AS bytes"
    )
    schema = "item_id string, words string, size int, shingles array<long>"
    windows = checkpoint_to_storage(
        map_batches(items, partial(_extract_windows, window_words), schema),
        "benchmark-windows",
    )

    prefixes = _select_rarest_shingles(windows, texts)
    occurrences = map_batches(
        texts,
        partial(_find_occurrences, window_words, _broadcast_shingle_bitmap(prefixes)),
        _OCCURRENCE_SCHEMA,
    )
    occurrences = checkpoint_to_storage(occurrences, "prefix-occurrences")
    candidates = salted_join(
        occurrences.filter("position >= 0"),
        prefixes,
        "shingle",
        spread_by="doc",
        how="inner",
    )
    candidate_spans = candidates.selectExpr(
        "*", "position - offset AS start", "position - offset + size AS end"
    )
    in_bounds_spans = candidate_spans.filter(
        "size <= n_words AND start >= 0 AND end <= n_words"
    )
    span_text_sql = "array_join(slice(split(CAST(context AS STRING), ' '), greatest(start - first, 0) + 1, size), ' ')"
    matches = in_bounds_spans.filter(f"{span_text_sql} = words").select(
        *DOCUMENT_KEY, "start", "end", "words"
    )
    matches = checkpoint_to_storage(matches, "benchmark-matches")

    matched_items = salted_join(
        matches,
        windows.select("words", "item_id").distinct(),
        "words",
        spread_by="doc",
        how="inner",
    )
    item_ids = matched_items.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = merge_spans(matches).join(item_ids, DOCUMENT_KEY)
    return (
        occurrences.filter("position < 0")
        .join(hits, DOCUMENT_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"coalesce({total_span_length('spans')}, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct window with its least frequent `shingle` across corpus and benchmark, and its `offset`."""
    distinct_windows = windows.drop("item_id").distinct()
    shingles = distinct_windows.selectExpr(
        "words", "size", "posexplode(shingles) AS (offset, shingle)"
    )
    shingles = checkpoint_to_storage(shingles, "benchmark-shingles")
    corpus_counts = map_batches(
        texts.select("bytes"),
        partial(_count_shingles, _broadcast_shingle_bitmap(shingles)),
        "shingle long, count long",
    )
    partial_counts = corpus_counts.union(shingles.selectExpr("shingle", "1L"))
    with_counts = salted_join(
        shingles,
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")),
        "shingle",
        "words",
    )
    rarest = with_counts.groupBy("words", "size").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    )
    return checkpoint_to_storage(
        rarest.select("words", "size", "rarest.shingle", "rarest.offset"),
        "benchmark-prefixes",
    )


class _TokenizedTexts:
    """A batch of texts split into consecutively indexed words. Text i covers words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: list[bytes]):
        self._data = b" ".join([b"", *texts, bytes(8)]).translate(_NORMALISATION_TABLE)
        is_word_byte = np.frombuffer(self._data, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([0] + [len(text) + 1 for text in texts])
        )

        # Hash each word by its first and last eight bytes. A collision only adds a candidate to verify.
        view = sliding_uint64_view(self._data)
        masks = _BYTE_MASKS[np.minimum(self._ends - self._starts, 8)]
        suffixes = view[np.maximum(self._starts, self._ends - 8)] & masks
        self._hashes = _mix_hash(view[self._starts] & masks) + suffixes

    def shingles(self, width: int) -> np.ndarray:
        """Return the hash of every `width`-word shingle, including those that cross a text boundary."""
        hashes = _mix_hash(self._hashes)
        for offset in range(1, width):
            hashes = _mix_hash(hashes[:-1] + self._hashes[offset:])
        return hashes.view(np.int64)

    def joined(self, first: int, end: int) -> bytes:
        return b" ".join(self._data[self._starts[first] : self._ends[end - 1]].split())


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def _broadcast_shingle_bitmap(shingles: DataFrame) -> Broadcast:
    """Broadcast a bitmap indexed by each shingle's leading hash bits, with that bit count and the shingle widths."""
    n_shingles, widths = shingles.selectExpr(
        "count(*)", f"collect_set(least(size, {SHINGLE_WORDS}))"
    ).first()
    index_bits = min(n_shingles.bit_length() + 12, MOST_BITMAP_BITS)
    slots = shingles.selectExpr(
        f"shiftrightunsigned(shingle, {64 - index_bits}) AS slot"
    )
    bitmasks = (
        slots.groupBy(F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))"))
        .toArrow()
    )
    bit_array = np.zeros(2 ** (index_bits - 6), np.int64)
    bit_array[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(
        (bit_array, index_bits, sorted(widths))
    )


def _find_candidate_shingles(
    bitmap: Broadcast, words: _TokenizedTexts
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each width with the shingles that pass the bitmap filter, their start positions and their text indices."""
    bit_array, index_bits, widths = bitmap.value
    for width in widths:
        shingles = words.shingles(width)
        slot = (shingles.view(np.uint64) >> (64 - index_bits)).view(np.int64)
        positions = np.flatnonzero(bit_array[slot >> 6] >> (slot & 63) & 1)
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        in_bounds = positions + width <= words.bounds[text_indices + 1]
        yield width, shingles[positions[in_bounds]], positions[in_bounds], text_indices[
            in_bounds
        ]


def _extract_windows(window_words: int, batches: Batches) -> Iterator[zip]:
    for batch in slice_batches(batches):
        words, rows = _TokenizedTexts(batch["bytes"].to_pylist()), []
        shingles = {
            width: words.shingles(width) for width in range(1, SHINGLE_WORDS + 1)
        }
        for item_id, first, end in zip(
            batch["id"].to_pylist(), words.bounds, words.bounds[1:]
        ):
            size = min(end - first, window_words)
            width = min(size, SHINGLE_WORDS)
            for start in range(first, end - size + 1) if size else ():
                text = words.joined(start, start + size).decode(errors="replace")
                rows.append(
                    (
                        item_id,
                        text,
                        size,
                        shingles[width][start : start + size - width + 1],
                    )
                )
        yield zip(*rows)


def _count_shingles(bitmap: Broadcast, batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        for _, shingles, _, _ in _find_candidate_shingles(
            bitmap, _TokenizedTexts(batch["bytes"].to_pylist())
        ):
            yield np.unique(shingles, return_counts=True)


def _find_occurrences(
    window_words: int, bitmap: Broadcast, batches: Batches
) -> Iterator[tuple]:
    """Emit a sentinel row (position -1) per document, and a row per candidate prefix with the words a window could span."""
    for batch in slice_batches(batches):
        words = _TokenizedTexts(batch["bytes"].to_pylist())
        keys = batch.drop_columns("bytes")
        n_words = np.diff(words.bounds)
        nulls = [None] * len(batch)
        yield *keys.columns, n_words, nulls, np.full(len(batch), -1), nulls, nulls
        for width, shingles, positions, text_indices in _find_candidate_shingles(
            bitmap, words
        ):
            context_radius = window_words - width if width == SHINGLE_WORDS else 0
            text_starts = words.bounds[text_indices]
            context_starts = np.maximum(positions - context_radius, text_starts)
            context_ends = np.minimum(
                positions + width + context_radius, words.bounds[text_indices + 1]
            )
            contexts = list(map(words.joined, context_starts, context_ends))
            yield *keys.take(text_indices).columns, n_words[
                text_indices
            ], shingles, positions - text_starts, context_starts - text_starts, contexts
