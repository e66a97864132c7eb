from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import mixing, queries
from tests.llm.corpora import make_dataframe, prose, read_sample_rows, normalize_rows

SCHEMA = "doc_id long, text string, source string"


def compute_reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            [3, 1, 2] * len(source_sizes),
        )
    )
    targets, remaining = {}, 1.5 * sum(source_sizes.values())
    while capped := [
        source
        for source in weights
        if remaining * weights[source] / sum(weights.values())
        > 2 * source_sizes[source]
    ]:
        targets[capped[0]], remaining = (
            2 * source_sizes[capped[0]],
            remaining - 2 * source_sizes[capped[0]],
        )
        del weights[capped[0]]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(plan, rows, tolerances):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len((text or "").encode().split())
    targets = compute_reference_targets(source_sizes)
    assert len(plan) == len(rows)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.copies <= 2
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= tolerances.get(source, 0.5)
        for source, target in targets.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_nearest_subset_sum_matches_brute_force(counts_by_length, budget):
    lengths = np.array(list(counts_by_length), int)
    counts = np.array(list(counts_by_length.values()), int)
    selected = mixing.nearest_subset_sum(lengths, counts, budget)
    min_error = min(
        abs(lengths @ np.array(choice) - budget)
        for choice in product(*(range(n + 1) for n in counts))
    )
    assert (
        abs(lengths @ selected - budget) == min_error
        and (0 <= selected).all()
        and (selected <= counts).all()
    )


def test_trillion_word_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 3000)
    counts = 10**12 // lengths**2
    budget = int(lengths @ counts * 0.37)
    quotas = mixing.select_counts_for_budget(lengths, counts, budget)
    assert lengths @ quotas == budget and np.allclose(quotas / counts, 0.37, atol=0.001)


def test_edge_case_rows_mix_deterministically_across_partition_counts(spark):
    rows = [(i, prose(7, 0), "hot") for i in range(900)] + [
        (900 + i, prose(1 + i, i), "hot") for i in range(30)
    ]
    rows += [
        (1000 + i, prose(1 + i % 23, i), ["Z", "a", "é", None][i % 4])
        for i in range(300)
    ]
    rows += [
        (None, "a\xa0b\tc", "a"),
        (1, None, "a"),
        (2, " ", "blank"),
        (3, prose(9000, 1), "one"),
    ] * 2
    plans = [
        queries.plan_default_mix(make_dataframe(spark, rows, SCHEMA, num_partitions))
        for num_partitions in (1, 5)
    ]
    first_plan, second_plan = (plan.drop("document").collect() for plan in plans)
    assert_meets_targets(first_plan, rows, {"one": 4500})
    assert normalize_rows(first_plan) == normalize_rows(second_plan)

    mixed_df = mixing.build_mixed_corpus(plans[0])
    assert mixed_df.columns == make_dataframe(spark, [], SCHEMA).columns
    expected = (
        (row.doc_id, row.source, epoch)
        for row in first_plan
        for epoch in range(row.copies)
    )
    assert normalize_rows(
        mixed_df.select("doc_id", "source", "epoch").collect()
    ) == normalize_rows(expected)


def test_seed_changes_sample_and_unweighted_source_is_excluded(spark):
    docs_df = make_dataframe(
        spark, [(i, "a b", "in" if i < 200 else "out") for i in range(400)], SCHEMA
    )
    weights_df = spark.sql("SELECT 'in' AS source, 1 AS weight")
    plans = (
        mixing.plan_mix(docs_df, weights_df, budget=0.25, seed=seed) for seed in (1, 2)
    )
    first_ids, second_ids = (
        {row.doc_id for row in plan.filter("copies = 1").select("doc_id").collect()}
        for plan in plans
    )
    assert (
        len(first_ids) == len(second_ids) == 100
        and first_ids != second_ids
        and max(first_ids | second_ids) < 200
    )


def test_empty_input(spark):
    assert queries.plan_default_mix(make_dataframe(spark, [], SCHEMA)).collect() == []


def test_query_meets_every_source_target(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text", "source")
    plan = queries.source_mix(spark, medium_dir).collect()
    # Near a whole number of epochs, even the best subset can miss the target by up to half the shortest document.
    tolerances = {
        row.source: row.size / 2 for row in sorted(plan, key=lambda row: -row.size)
    }
    assert_meets_targets(plan, rows, tolerances)
