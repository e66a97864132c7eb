from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from playtally.llm import secret_scan, simhash
from tests.llm.corpora import make_dataframe, prose, read_sample_rows
from tests.llm.test_decontamination import (
    brute_force_contamination as plain_contamination,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_rows(medium_dir):
    benchmark_text = read_sample_rows(medium_dir, "benchmark", "text")[0][0]
    # The insults and the token are synthetic test data.
    texts = [
        *[
            (1, None),
            (2, ""),
            (3, prose(80, 1)),
            (3, prose(80, 1)),
            (4, prose(80, 1)),
            (None, prose(80, 2)),
        ],
        *[
            (5, prose(30_000, 3)),
            (6, "a stupid idiot and a worthless pathetic moron"),
            (7, f"{prose(9, 4)} {benchmark_text}"),
        ],
        (8, f'{prose(20, 5)} token = "0123456789abcdef0123"'),
    ]
    return [
        (doc_id, text, None, None if doc_id == 4 else "web", None)
        for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    "stage, gone",
    [
        ("toxicity", [6]),
        ("simhash_near_dedup", [2, 3, 4]),
        ("decontamination", [7]),
        ("secret_scan", []),
    ],
)
def test_each_stage_preserves_schema_and_drops_only_rejected_rows(
    spark, medium_dir, odd_rows, stage, gone
):
    docs_df = make_dataframe(spark, odd_rows, SCHEMA)
    result_df = STAGES[stage](spark, docs_df, medium_dir)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in odd_rows
    ) - Counter(gone)
    input_docs = [row[:2] for row in odd_rows]
    changed = [
        (row.text[-18:], row.n_chars - len(row.text))
        for row in rows
        if row[:2] not in input_docs
    ]
    assert changed == ([('token = "[SECRET]"', 0)] if stage == "secret_scan" else [])


def test_mix_sources_handles_edge_case_rows(spark, medium_dir, odd_rows):
    mixed_rows = corpus_pipeline.mix_sources(
        spark, make_dataframe(spark, odd_rows, SCHEMA), medium_dir
    ).collect()
    assert {row.doc_id for row in mixed_rows} == {None, 3, 4, 5, 6, 7, 8} and {
        row.epoch for row in mixed_rows
    } == {0, 1}


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input(spark, small_dir, stage):
    assert (
        STAGES[stage](spark, make_dataframe(spark, [], SCHEMA), small_dir).collect()
        == []
    )


def test_end_to_end_run_produces_clean_mixed_corpus(spark, medium_dir):
    mixed_rows = corpus_pipeline.run(spark, medium_dir).collect()
    texts = {row.doc_id: row.text for row in mixed_rows}
    labels = read_sample_rows(medium_dir, "labels", "doc_id", "toxic")
    toxic_retained, clean_retained = (
        [doc_id in texts for doc_id, label in labels if label == target_label]
        for target_label in (1, 0)
    )
    assert sum(toxic_retained) < 0.4 * len(toxic_retained) and sum(
        clean_retained
    ) > 0.75 * len(clean_retained)
    assert len(
        {simhash.fingerprint(text.encode(), 3) for text in texts.values()}
    ) == len(texts)
    benchmark_items = read_sample_rows(medium_dir, "benchmark", "item_id", "text")
    assert not any(
        match_count
        for _, _, match_count, _ in plain_contamination(texts.items(), benchmark_items)
    )
    assert not any(secret_scan.find_pattern_spans(list(texts.values())))

    mix_input_dir = max(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("secret_scan-*")
    )
    input_word_count = sum(
        len(row.text.split())
        for row in spark.read.parquet(str(mix_input_dir)).collect()
    )
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * input_word_count, rel=0.001
    )
