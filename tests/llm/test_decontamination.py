import re

import pytest

from playtally.llm import decontamination, queries, queries_sql
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    make_dataframe,
    prose,
    normalize_rows,
    words,
)

BENCHMARK_ITEM_WORDS = words(25, 1)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_ITEM_WORDS)),
    (10, " ".join(BENCHMARK_ITEM_WORDS)),
    (9, " ".join(BENCHMARK_ITEM_WORDS[12:] + words(5, 2))),
    (3, "Short, item: here!"),
    (4, "zebra"),
    (5, "É two"),
    (6, None),
    (7, "..."),
    (None, "an item without an id"),
]


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    ngram_index = {}
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - 9, min(len(item_tokens), 1))):
            ngram_index.setdefault(tuple(item_tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, doc_tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(doc_tokens), len(matched_positions), sorted(
            map(str, matched_item_ids)
        )


@pytest.mark.parametrize("bitmap_bits", [28, 7])
def test_edge_case_rows_with_sparse_and_saturated_bitmaps(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MOST_BITMAP_BITS", bitmap_bits)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " ".join(BENCHMARK_ITEM_WORDS[:9])),
            (4, " ".join(BENCHMARK_ITEM_WORDS[9:18])),
            (5, " ".join(BENCHMARK_ITEM_WORDS[3:13])),
        ],
        *[
            (6, "--".join(BENCHMARK_ITEM_WORDS).replace("a", "A")),
            (7, f"{prose(20_000, 3)} {' '.join(BENCHMARK_ITEM_WORDS[14:])}"),
        ],
        *[
            (8, "a SHORT item_here, short item"),
            (9, "zebra zebras ZEBRA"),
            (10, "é two"),
            (11, "É TWO"),
        ],
        *[
            (
                12,
                " ".join([*BENCHMARK_ITEM_WORDS[:5], "x", *BENCHMARK_ITEM_WORDS[6:14]]),
            ),
            (13, "it is an item without an id"),
        ],
        *[
            (14, "zebra"),
            (14, "zebra"),
            (14, "horse"),
            (None, "one zebra"),
            (None, "none"),
            (0, "one zebra"),
        ],
    ]
    actual_df = decontamination.find_contamination(
        documents(spark, rows),
        make_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string"),
    )
    assert normalize_rows(actual_df.drop("spans").collect()) == normalize_rows(
        brute_force_contamination(rows, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, "two words")], [])]
)
def test_empty_tables(spark, rows, items):
    actual_df = decontamination.find_contamination(
        documents(spark, rows),
        make_dataframe(spark, items, "item_id long, text string"),
    )
    assert normalize_rows(actual_df.drop("spans").collect()) == normalize_rows(
        brute_force_contamination(rows, items)
    )


def test_query_matches_reference_sql(spark, medium_dir):
    actual_df = queries.benchmark_contamination(spark, medium_dir)
    assert_matches_sql(actual_df, medium_dir, queries_sql.BENCHMARK_CONTAMINATION)
