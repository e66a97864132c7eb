"""Check that approximate results stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import date

import pytest

from playtally.operators import estimates
from playtally.plans import (
    approximate,
    approximate_sql,
    kpis,
    kpis_sql,
    monetization_sql,
)
from playtally.settings import ReportingWindow
from tests.comparing import index_by_key, query_duckdb, query_duckdb_by_key

DATASET_FIXTURES = ["large_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(params=DATASET_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(0.08 * exact, 3)
    )


def test_period_actives_from_stored_sketches_within_tolerance(spark, data_dir):
    exact = query_duckdb_by_key(data_dir, approximate_sql.EXACT_PERIOD_ACTIVES, 3)
    estimated = index_by_key(approximate.actives_rollup_approx(spark, data_dir), 3)
    assert estimated.keys() == exact.keys()
    assert all(is_close(*estimated[key], *exact[key]) for key in exact)


def test_month_overlap_within_tolerance(spark, data_dir):
    exact = query_duckdb_by_key(data_dir, approximate_sql.EXACT_MONTH_OVERLAP, 2)
    estimated = index_by_key(approximate.month_overlap_approx(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for month_pair, (base_users, shared_users, retention) in estimated.items():
        exact_base, exact_shared, _ = exact[month_pair]
        assert is_close(base_users, exact_base)
        assert 0 <= shared_users <= base_users and abs(
            shared_users - exact_shared
        ) <= max(0.05 * exact_base, 3)
        assert retention == shared_users / base_users


def test_high_cardinality_sketches_ignore_row_order_and_duplicates(spark, monkeypatch):
    window = ReportingWindow(date(2024, 1, 1), date(2024, 2, 29))
    activity_df = spark.range(600_000).selectExpr(
        "IF(id < 300000, id, id - 200000) AS account_id",
        "IF(id < 300000, DATE '2024-01-01', DATE '2024-02-01') AS month",
        "1L << int(id % 3) AS user_days",
    )
    shuffled_duplicates_df = activity_df.union(activity_df).repartition(5)

    (overlap,) = estimates.estimate_month_overlap(activity_df, window).collect()
    assert is_close(overlap.base_users, 300_000) and is_close(
        overlap.shared_users, 200_000
    )
    assert estimates.estimate_month_overlap(
        shuffled_duplicates_df, window
    ).collect() == [overlap]

    def estimate_actives(active_months_df):
        ledger_df = active_months_df.selectExpr(
            "*", "0L AS customer_days", "0L AS payer_days"
        )
        return index_by_key(
            estimates.estimate_period_actives(
                estimates.build_daily_sketches(ledger_df)
            ),
            3,
        )

    estimated = estimate_actives(activity_df)
    assert is_close(*estimated["user", "quarter", date(2024, 1, 1)], 400_000)
    assert is_close(*estimated["user", "day", date(2024, 2, 3)], 100_000)
    assert estimate_actives(shuffled_duplicates_df) == estimated
    monkeypatch.setattr(estimates, "MERGE_FAN_IN", 2)
    assert estimate_actives(shuffled_duplicates_df) == estimated


def test_spend_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    spends_by_month = defaultdict(list)
    for month, _, spend, _ in query_duckdb(data_dir, monetization_sql.MONTHLY_SPEND)[1]:
        spends_by_month[month].append(spend)
    quantiles = index_by_key(approximate.spend_quantiles_approx(spark, data_dir), 2)
    assert quantiles.keys() == {
        (month, percentile)
        for month in spends_by_month
        for percentile in (25, 50, 75, 90, 99)
    }
    for (month, percentile), (payers, spend) in quantiles.items():
        sorted_spends = sorted(spends_by_month[month])
        min_rank = max(math.floor((percentile / 100 - 0.001) * payers), 1)
        max_rank = math.ceil((percentile / 100 + 0.001) * payers)
        assert (
            payers == len(sorted_spends)
            and spend in sorted_spends[min_rank - 1 : max_rank]
        )


def test_approximate_daily_kpis_within_tolerance(spark, data_dir):
    expected_dtypes, expected_rows = query_duckdb(data_dir, kpis_sql.DAILY_KPIS)
    approx_df = kpis.daily_kpis_approx(spark, data_dir)
    exact = index_by_key(expected_rows, 1)
    estimated = index_by_key(approx_df, 1)
    assert approx_df.dtypes == expected_dtypes and estimated.keys() == exact.keys()
    relative_errors = []
    for day in exact:
        for column, actual, expected in zip(
            approx_df.columns[1:], estimated[day], exact[day]
        ):
            if not expected or column.endswith(
                ("_revenue", "_transactions", "_converted")
            ):
                assert actual == expected, (day, column)
            else:
                assert abs(actual - expected) <= max(0.25 * expected, 4), (day, column)
                relative_errors.append(abs(actual - expected) / expected)
    assert sum(relative_errors) <= 0.06 * len(relative_errors)
