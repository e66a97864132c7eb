"""Exact substring deduplication with a distributed suffix array.

A *window* is a substring of `min_length` bytes. Sorting the suffix at every byte offset would shuffle `min_length`
times the corpus size, so the array is sparse. Each window is *anchored* at its minimizer: the position where the hash
of the next few bytes, the *prefix* (`lead`), is smallest. The anchor depends only on the window's content, so equal
windows have equal prefixes at equal offsets, and adjacent windows usually share an anchor. Only the suffixes at
anchors are sorted, each carrying the text of its windows.

1. Splitters are chosen from a sample of the suffixes and used to range-partition all suffixes by prefix.
2. Each bucket is sorted with multikey quicksort. Two suffixes share a window if their matching bytes before and
   after the anchors add up to the window length.
3. A skewed prefix that would overflow a bucket is extended, which adds anchors, until it covers the whole window.
   Equal windows may then span several buckets, so the first and last windows of each bucket are also compared.

Matching compares bytes rather than hashes, so the result is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.batches import (
    Batches,
    chunked,
    sliding_uint64_view,
    map_batches,
    map_rows,
    iter_rows,
)
from playtally.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SQL,
    TEXT_BYTES_SQL,
    checkpoint_to_storage,
    merge_spans,
    get_shuffle_partitions,
)
from playtally.llm.multikey import common_prefix_lengths, multikey_quicksort

PREFIX_BYTES = 24
SAMPLES_PER_BUCKET = 32
# Caps the number of splitters, which are broadcast to every task. Beyond this limit, buckets get larger instead.
MAX_BUCKETS = 2**20

# A suffix with a skewed prefix is split into at most this many suffixes with longer prefixes.
_FAN_OUT = 8
_SEGMENT_BYTES = 2**18
_POSITION_MASK = np.uint64(2**24 - 1)
_CHUNK_SUFFIXES = 60_000
# Arbitrary odd multipliers, one per eight bytes of a prefix.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)

# A suffix already known to be a duplicate is shuffled without its text, with a prefix length (`lead`) of 0.
_LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        *((name, "<i4") for name in ("variant", "start", "size", "before", "lead")),
    ]
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "edge": pa.binary(),
    }
)


class _Suffix(NamedTuple):
    """The windows that share an anchor.

    `text` covers the windows and begins at offset `start` in its document. The prefix `lead` begins at offset
    `before` in `text`.
    """

    text: bytes
    lead: bytes
    before: int
    doc: int
    variant: int
    start: int


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, bucket_bytes: int = 8 * 1024**2
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs at another position.

    Reads `doc_id` and `text`. For each row, returns `doc_id`, `n_bytes`, the removed `spans` (byte offsets, end
    exclusive) and the remaining bytes as `kept`, which may contain split multi-byte characters. All occurrences are
    removed, including overlapping ones and those within one document. Each bucket covers about `bucket_bytes` of the
    corpus, and its task needs roughly 15 times that much memory.

    Null text is treated as empty, and long texts are never truncated. Every row is a separate document, even if its
    id is null or duplicated, so duplicate rows match each other. Empty input produces empty output.
    """
    if min_length < PREFIX_BYTES:
        raise ValueError(f"min_length must be at least {PREFIX_BYTES}")
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS id", *DOCUMENT_KEY_SQL, f"{TEXT_BYTES_SQL} AS bytes"
    )
    repeated_spans = _find_repeated_spans(texts.drop("id"), min_length, bucket_bytes)
    spans = checkpoint_to_storage(merge_spans(repeated_spans), "repeated-spans")
    joined = texts.join(spans.hint("shuffle_hash"), DOCUMENT_KEY, "left").select(
        "id", "bytes", "spans"
    )
    return map_rows(
        joined,
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary",
    )


def _find_repeated_spans(texts: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    layout = texts.sparkSession.sparkContext.broadcast(
        _choose_splitters(texts, length, bucket_bytes)
    )
    blocks = map_batches(
        texts,
        partial(_partition_suffixes, length, layout),
        "bucket int, places binary, texts binary",
    )
    bucket_results = blocks.groupBy("bucket").applyInArrow(
        lambda rows: _sort_bucket(length, rows), from_arrow_schema(_MATCH_SCHEMA)
    )
    matches = checkpoint_to_storage(bucket_results, "sorted-buckets")
    boundaries = matches.where("edge IS NOT NULL")
    cross_bucket_matches = boundaries.join(
        boundaries.groupBy("edge").count().where("count > 1"), "edge", "left_semi"
    )
    return matches.where("edge IS NULL").unionByName(cross_bucket_matches)


def _choose_splitters(
    texts: DataFrame, length: int, bucket_bytes: int
) -> tuple[frozenset[bytes], list[bytes]]:
    """Return the prefixes that are too skewed to partition on, and the sorted prefixes at which buckets begin."""
    corpus_bytes = texts.selectExpr("coalesce(sum(length(bytes)), 0)").first()[0]
    num_buckets = min(
        max(ceil(corpus_bytes / bucket_bytes), 2 * get_shuffle_partitions(texts)),
        MAX_BUCKETS,
    )
    expected_suffixes = 2 * corpus_bytes // (length - PREFIX_BYTES + 2)
    stride = max(1, expected_suffixes // (num_buckets * SAMPLES_PER_BUCKET))

    skewed_prefixes = frozenset()
    while True:
        prefixes = map_batches(
            texts,
            partial(_sample_prefixes, length, skewed_prefixes, stride),
            "lead binary",
        )
        sample = checkpoint_to_storage(prefixes, "sampled-suffixes")
        sample_size = sample.count()
        min_step = max(1, ceil(sample_size / MAX_BUCKETS))
        is_skewed = (
            f"count > {max(SAMPLES_PER_BUCKET, min_step)} AND length(lead) < {length}"
        )
        skewed_rows = sample.groupBy("lead").count().where(is_skewed).collect()
        if not skewed_rows:
            break
        skewed_prefixes |= {bytes(row.lead) for row in skewed_rows}

    step = max(min(SAMPLES_PER_BUCKET, sample_size // num_buckets), min_step)
    splitters = (
        sample.orderBy("lead")
        .where(F.monotonically_increasing_id() % step == step - 1)
        .collect()
    )
    return skewed_prefixes, sorted(bytes(row.lead) for row in splitters)


def _find_anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor in `text` with the start of its first window and the end of its last window."""
    words = sliding_uint64_view(text)
    hashes = (
        words[:-16] * _HASH_MULTIPLIERS[0]
        + words[8:-8] * _HASH_MULTIPLIERS[1]
        + words[16:] * _HASH_MULTIPLIERS[2]
    )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    num_covered = 1
    num_candidates = length - PREFIX_BYTES + 1
    while step := min(num_covered, num_candidates - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered = num_covered + step
    last_windows = [
        *np.flatnonzero(minimizers[1:] != minimizers[:-1]).tolist(),
        len(minimizers) - 1,
    ]
    start = 0
    for anchor, last_window in zip(
        (minimizers[last_windows] & _POSITION_MASK).tolist(), last_windows
    ):
        yield anchor, start, last_window + length
        start = last_window + 1


def _iter_anchored_suffixes(batches: Batches, length: int) -> Iterator[_Suffix]:
    for doc, variant, text in iter_rows(batches):
        for offset in range(0, len(text) - length + 1, _SEGMENT_BYTES):
            segment = text[offset : offset + _SEGMENT_BYTES + length - 1]
            for anchor, start, end in _find_anchors(segment, length):
                prefix = segment[anchor : anchor + PREFIX_BYTES]
                yield _Suffix(
                    segment[start:end],
                    prefix,
                    anchor - start,
                    doc,
                    variant,
                    offset + start,
                )


def _extend_prefixes(suffix: _Suffix, length: int) -> Iterator[_Suffix]:
    """Split a suffix's windows among anchors with longer prefixes, placed at fixed steps back from the original."""
    step = ceil((length - len(suffix.lead) + 1) / _FAN_OUT)
    for anchor in range(suffix.before, -1, -step):
        start = max(anchor - step + 1, 0)
        end = min(anchor + length, len(suffix.text))
        if end - start >= length:
            text = suffix.text[start:end]
            prefix = suffix.text[anchor : anchor + length - step + 1]
            yield _Suffix(
                text,
                prefix,
                anchor - start,
                suffix.doc,
                suffix.variant,
                suffix.start + start,
            )


def _combine_suffixes(
    batches: Batches, length: int, crowded: frozenset[bytes]
) -> Iterator[tuple[list, list]]:
    """Deduplicate suffixes map-side, yielding each chunk's suffixes to sort and its known duplicates.

    One copy of each duplicated text is still sorted. Suffixes with a skewed prefix (in `crowded`) are extended.
    """
    for pending in chunked(_iter_anchored_suffixes(batches, length), _CHUNK_SUFFIXES):
        to_sort, duplicates = [], []
        while pending:
            text_counts = Counter(suffix.text for suffix in pending)
            distinct = {suffix.text: suffix for suffix in pending}.values()
            duplicates += [suffix for suffix in pending if text_counts[suffix.text] > 1]
            to_sort += [suffix for suffix in distinct if suffix.lead not in crowded]
            pending = [
                new
                for old in distinct
                if old.lead in crowded
                for new in _extend_prefixes(old, length)
            ]
        yield to_sort, duplicates


def _sampling_hash(suffix: _Suffix) -> int:
    return hash((suffix.doc, suffix.variant, suffix.start)) >> 8


def _sample_prefixes(
    length: int, crowded: frozenset[bytes], stride: int, batches: Batches
) -> Iterator[list]:
    for to_sort, _ in _combine_suffixes(batches, length, crowded):
        yield [
            [suffix.lead for suffix in to_sort if _sampling_hash(suffix) % stride == 0]
        ]


def _partition_suffixes(
    length: int, layout: Broadcast, batches: Batches
) -> Iterator[tuple]:
    """Range-partition each chunk's suffixes and serialize them into one compressed block per bucket."""
    skewed_prefixes, splitters = layout.value
    compress = zstandard.ZstdCompressor(level=3).compress
    for to_sort, duplicates in _combine_suffixes(batches, length, skewed_prefixes):
        locations, texts = defaultdict(list), defaultdict(list)
        for suffix in to_sort:
            text, prefix, anchor_offset, doc, variant, start = suffix
            bucket = bisect_right(splitters, prefix)
            if len(prefix) == length:
                bucket -= _sampling_hash(suffix) % (
                    bucket - bisect_left(splitters, prefix) + 1
                )
            locations[bucket].append(
                (doc, variant, start, len(text), anchor_offset, len(prefix))
            )
            texts[bucket].append(text)
        for suffix in duplicates:
            location = (
                suffix.doc,
                suffix.variant,
                suffix.start,
                len(suffix.text),
                0,
                0,
            )
            locations[_sampling_hash(suffix) % (len(splitters) + 1)].append(location)
        yield (
            list(locations),
            [
                compress(np.array(records, _LOCATION_DTYPE).tobytes())
                for records in locations.values()
            ],
            [compress(b"".join(texts[bucket])) for bucket in locations],
        )


def _sort_bucket(length: int, blocks: pa.Table) -> pa.Table:
    """Sort a bucket and return its repeated spans, plus its first and last full-window suffix with text in `edge`."""
    decompress = zstandard.ZstdDecompressor().decompress
    padding = bytes(8)
    locations = np.frombuffer(
        b"".join(decompress(block.as_py()) for block in blocks["places"]),
        _LOCATION_DTYPE,
    )
    data = b"".join(
        [padding, *(decompress(block.as_py()) for block in blocks["texts"]), padding]
    )
    duplicates = locations[locations["lead"] == 0]
    locations = locations[locations["lead"] > 0]

    anchors = (
        len(padding)
        + locations["size"].cumsum()
        - locations["size"]
        + locations["before"]
    )
    order = multikey_quicksort(data, anchors, locations["size"] - locations["before"])
    locations, anchors = locations[order], anchors[order]

    full_windows = np.flatnonzero(locations["lead"] == length)
    boundaries = np.union1d(full_windows[:1], full_windows[-1:])
    matches = np.concatenate(
        [
            locations[boundaries],
            duplicates,
            _find_shared_windows(data, locations, anchors, length),
        ]
    )
    texts = [data[anchor : anchor + length] for anchor in anchors[boundaries]] + [
        None
    ] * (len(matches) - len(boundaries))
    ends = matches["start"] + matches["size"]
    return pa.table(
        [matches["doc"], matches["variant"], matches["start"], ends, texts],
        schema=_MATCH_SCHEMA,
    )


def _find_shared_windows(
    data: bytes, places: np.ndarray, anchors: np.ndarray, length: int
) -> np.ndarray:
    """Narrow the locations (`places`) of sorted suffixes to the windows that also occur in another suffix."""
    forward_lcp = common_prefix_lengths(
        data, anchors, places["size"] - places["before"]
    )
    is_candidate = _max_neighbour_lcp(forward_lcp) + places["before"] >= length
    places = places[is_candidate]
    anchors = anchors[is_candidate]
    forward_lcp = common_prefix_lengths(
        data, anchors, places["size"] - places["before"]
    )

    reversed_data = data[::-1]
    reversed_anchors = len(data) - anchors
    backward_order = multikey_quicksort(
        reversed_data, reversed_anchors, places["before"]
    )
    backward_lcp = common_prefix_lengths(
        reversed_data,
        reversed_anchors[backward_order],
        places["before"][backward_order],
    )
    rank = np.argsort(backward_order)
    max_forward_lcp = _max_neighbour_lcp(forward_lcp)
    max_backward_lcp = _max_neighbour_lcp(backward_lcp)[rank]

    # Windows starting `offset` bytes before two anchors are equal if the anchors share a run in both sort orders.
    min_offset = np.full(len(places), length)
    max_offset = np.full(len(places), -1)
    for offset in range(max_backward_lcp.max(initial=-1) + 1):
        eligible = np.flatnonzero(
            (max_forward_lcp >= length - offset) & (max_backward_lcp >= offset)
        )
        run_keys = (forward_lcp < length - offset).cumsum()[eligible] << 32 | (
            backward_lcp < offset
        ).cumsum()[rank[eligible]]
        _, run_ids, run_sizes = np.unique(
            run_keys, return_inverse=True, return_counts=True
        )
        repeated = eligible[run_sizes[run_ids] > 1]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )

    # All windows of a suffix overlap at its prefix, so the repeated ones form a single span.
    places["start"] += places["before"] - max_offset
    places["size"] = length + max_offset - min_offset
    return places[max_offset >= 0]


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def _remove_spans(
    doc_id: int | None, text: bytes, spans: list[dict] | None
) -> Iterator[tuple]:
    bounds = [
        0,
        *(offset for span in spans or () for offset in span.values()),
        len(text),
    ]
    yield doc_id, len(text), spans or [], b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
