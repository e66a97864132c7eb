import hashlib
import os
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import queries, repeats
from playtally.llm.multikey import common_prefix_lengths, multikey_quicksort
from tests.llm.corpora import (
    documents,
    make_dataframe,
    prose,
    read_sample_rows,
    normalize_rows,
)


def brute_force_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), num_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(docs_df, rows, min_length, **options):
    actual = repeats.remove_repeated_substrings(
        docs_df, min_length, **options
    ).collect()
    summary = (
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in actual
    )
    assert normalize_rows(summary) == normalize_rows(
        brute_force_repeats(rows, min_length)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"]), max_size=8).map(
            b"".join
        )
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    lengths = np.array(list(map(len, strings)), int)
    starts = lengths.cumsum() - lengths
    data = b"".join(strings) + bytes(8)
    order = multikey_quicksort(data, starts, lengths)
    sorted_strings = [strings[i] for i in order]
    assert sorted_strings == sorted(strings)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert (
        common_prefix_lengths(data, starts[order], lengths[order]).tolist()
        == expected_lcp
    )


def test_edge_case_rows_and_matches_at_min_length(spark):
    passage = prose(200, 1).encode("ascii", "ignore").decode()
    rows = [
        (1, None),
        (2, ""),
        (3, f"A{passage[:199]}B"),
        (4, f"C{passage[:199]}D"),
        (5, f"E{passage[300:500]}F"),
        (6, f"G{passage[300:500]}H"),
        (7, "x" * 200),
        (8, "y" * 201),
        (9, "ab" * 500 + prose(50, 2)),
        (10, f"{prose(60, 3)}|{prose(30, 4)}#{prose(60, 3)}"),
        (11, passage[500:650]),
        (12, passage[650:800]),
        (13, passage[500:800]),
        (14, prose(60, 5) + "é"),
        (15, prose(60, 5) + "è"),
        (16, prose(80, 6)),
        (16, prose(80, 6)),
        (16, prose(80, 7)),
        (None, prose(80, 8)),
        (None, f"{prose(50, 9)} {passage[300:500]}"),
        (17, f"{prose(55_000, 10)} {passage[300:500]}"),
        (18, prose(55_000, 10)[230_000:280_000]),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 200)


def test_skewed_prefixes_are_split_and_compared_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_CHUNK_SUFFIXES", 3)
    monkeypatch.setattr(repeats, "SAMPLES_PER_BUCKET", 2)
    passage, line = prose(18, 1), prose(8, 2)
    rows = [
        (i, f"{prose(6, 10 + i)} {passage if i % 2 else line} {prose(6, 500 + i)}")
        for i in range(60)
    ]
    assert_matches_brute_force(
        make_dataframe(spark, rows, "doc_id long, text string", partitions=4),
        rows,
        60,
        bucket_bytes=60,
    )


def test_detects_duplicates_across_bucket_boundary(spark, monkeypatch):
    texts = [f"{i:024}" for i in range(20)]
    splitters = sorted(text.encode() for text in texts * 5)
    monkeypatch.setattr(
        repeats, "_choose_splitters", lambda *_: (frozenset(), splitters)
    )
    rows = list(enumerate(texts + texts[:12]))
    assert_matches_brute_force(documents(spark, rows), rows, 24)


def test_empty_input_and_invalid_min_length(spark):
    assert repeats.remove_repeated_substrings(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_length"):
        repeats.remove_repeated_substrings(documents(spark, []), 10)


def test_query_matches_brute_force(spark, small_dir):
    expected = (
        (
            doc_id,
            size,
            size - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, num_spans, retained_bytes in brute_force_repeats(
            read_sample_rows(small_dir, "documents", "doc_id", "text"), 200
        )
    )
    assert normalize_rows(
        queries.repeated_passages(spark, small_dir).collect()
    ) == normalize_rows(expected)
