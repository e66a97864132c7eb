from random import Random

import pytest

from playtally.llm import queries, toxicity
from playtally.llm.frames import downsample
from tests.llm.corpora import documents, make_dataframe, prose, read_sample_rows, words

# Synthetic insults used as toxic vocabulary.
INSULTS = ["grumbleworth", "snarkface", "blatherskite", "clodhopper"]


def insulting(count, seed):
    tokens, rng = words(count, seed), Random(seed)
    for _ in range(2 + count // 40):
        tokens.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, (insulting if i % 5 == 0 else prose)(20 + 37 * i % 900, i))
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    near_duplicates = [(i, f"{insulting(200, 7)} {i % 3}") for i in range(1000, 1200)]
    labels += [(i, 1) for i, _ in near_duplicates]
    docs_df = documents(
        spark, [*rows, *near_duplicates, rows[3], (None, "x"), (999, None)]
    )
    return toxicity.fit_toxicity(
        docs_df, make_dataframe(spark, labels, "doc_id long, toxic int")
    )


def test_edge_case_rows_and_toxic_passage_at_end_of_long_text(spark, model):
    cases = [
        *[
            (1, None, 0),
            (2, "", 0),
            (3, "?! ...", 0),
            (4, prose(300, 4000), 0),
            (5, prose(30_000, 4001), 0),
        ],
        *[
            (6, insulting(300, 4002), 1),
            (6, insulting(300, 4002), 1),
            (None, insulting(60, 4003).upper(), 1),
        ],
        *[
            (7, f"{prose(30_000, 4001)} {insulting(700, 4004)}", 1),
            (8, prose(200, 7), 0),
            (9, "字" * 5000, 0),
        ],
    ]
    scored_rows = toxicity.score_toxicity(
        documents(spark, [case[:2] for case in cases]), model
    ).collect()
    assert len(scored_rows) == len(cases)
    assert {row.doc_id: row.predicted for row in scored_rows} == {
        doc_id: label for doc_id, _, label in cases
    }
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.doc_id in (1, 2, 3))
        for row in scored_rows
    )
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels):
    docs_df = documents(spark, [(1, prose(50, 1)), (2, prose(50, 2))])
    model = toxicity.fit_toxicity(
        docs_df, make_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert [
        row.predicted for row in toxicity.score_toxicity(docs_df, model).collect()
    ] == [0, 0]


def test_fit_downsamples_labels_above_limit(spark):
    docs_df = documents(
        spark, [(i, (insulting if i % 4 == 0 else prose)(120, i)) for i in range(900)]
    )
    labels_df = make_dataframe(
        spark, [(i, int(i % 4 == 0)) for i in range(900)], "doc_id long, toxic int"
    )
    capped_model = toxicity.fit_toxicity(
        docs_df, labels_df.repartition(5), most_labels=200
    )
    sample_df = downsample(labels_df, "doc_id", 200)
    sample_model = toxicity.fit_toxicity(docs_df, sample_df)
    assert 100 < sample_df.count() <= 200
    assert capped_model.toxic_dictionary == sample_model.toxic_dictionary != b""
    assert capped_model.ordinary_dictionary == sample_model.ordinary_dictionary
    scored_rows = toxicity.score_toxicity(docs_df, capped_model).collect()
    assert (
        len(scored_rows) == 900
        and sum(row.predicted != (row.doc_id % 4 == 0) for row in scored_rows) <= 9
    )


def test_held_out_accuracy(spark, large_dir):
    labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, large_dir).collect()
    assert len(scored_rows) == len(read_sample_rows(large_dir, "documents", "doc_id"))
    toxic_predictions, clean_predictions = (
        [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == y
        ]
        for y in (1, 0)
    )
    assert (
        sum(toxic_predictions) / len(toxic_predictions) >= 0.85
        and sum(clean_predictions) / len(clean_predictions) <= 0.025
    )
