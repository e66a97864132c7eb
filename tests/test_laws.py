"""Tests for metric invariants that must hold for any input, using randomly generated edge-case data."""

from datetime import date

import pytest

from playtally import Basis, ReportingWindow, Telemetry
from playtally.functions.dates import DAY, GRAINS, PERIOD_GRAINS
from playtally.operators import lifecycle, revenue
from playtally.operators.daily import active_column, prior_column, returning_column
from playtally.segments import CUSTOMER, SEGMENTS, USER
from playtally.settings import HORIZONS
from tests.comparing import assert_same_rows
from tests.datasets import generate_edge_case_rows, write_tables

WINDOW = ReportingWindow(date(2022, 12, 28), date(2023, 5, 31))

DAILY_INVARIANTS = [
    "new_users <=> cohort_size",
    *(
        f"{active_column(CUSTOMER, grain)} <= {active_column(USER, grain)}"
        for grain in GRAINS
    ),
    *(
        f"{returning_column(segment, grain)} <= least({prior_column(segment, grain)}, {active_column(segment, grain)})"
        for segment in SEGMENTS
        for grain in GRAINS
    ),
    *(
        f"{active_column(segment, grain)} >= greatest({active_column(segment, DAY)},"
        f" lag({active_column(segment, grain)}) OVER (PARTITION BY {grain.start('metric_date')} ORDER BY metric_date))"
        for segment in SEGMENTS
        for grain in PERIOD_GRAINS
    ),
    *(
        f"cohort_size IS NULL OR cohort_d{later}_converted BETWEEN cohort_d{earlier}_converted AND cohort_size"
        for earlier, later in zip(HORIZONS, HORIZONS[1:])
    ),
]


@pytest.fixture(scope="module")
def game(spark, tmp_path_factory):
    rows = generate_edge_case_rows(
        seed=5, accounts=120, first=date(2022, 12, 1), days=200
    )
    return Telemetry.read(
        spark, write_tables(tmp_path_factory.mktemp("laws"), **rows), WINDOW
    )


def assert_invariants(df, invariants):
    results = df.selectExpr(*invariants).collect()
    assert results
    assert [
        invariant
        for index, invariant in enumerate(invariants)
        if not all(row[index] for row in results)
    ] == []


@pytest.mark.parametrize("basis", Basis)
def test_daily_counts_satisfy_invariants(game, basis):
    assert_invariants(game.daily_kpis(basis), DAILY_INVARIANTS)


def test_duplicated_and_reordered_logs_change_only_revenue_and_transactions(game):
    def duplicate_rows(table_name):
        return game.tables[table_name].union(game.tables[table_name]).repartition(3)

    baseline = game.daily_kpis()
    expected_exprs = (
        f"2 * {name}" if name.endswith(("revenue", "transactions")) else name
        for name in baseline.columns
    )
    duplicated = game.with_tables(
        sessions=duplicate_rows("sessions"), checkouts=duplicate_rows("checkouts")
    )
    assert_same_rows(duplicated.daily_kpis(), baseline.selectExpr(*expected_exprs))


def test_date_range_kpis_match_filtered_full_table(game):
    date_range = ReportingWindow(date(2023, 3, 1), date(2023, 4, 2))
    expected = game.daily_kpis(Basis.CALENDAR).filter(
        f"metric_date BETWEEN '{date_range.start}' AND '{date_range.end}'"
    )
    assert_same_rows(game.daily_kpis(Basis.CALENDAR, only=date_range), expected)


def test_growth_and_revenue_reconcile_across_periods(game):
    prior_actives = (
        "lag(actives) OVER (PARTITION BY segment, grain ORDER BY period_start)"
    )
    growth_invariants = [
        f"retained + churned = coalesce({prior_actives}, retained + churned)",
        "resurrected >= 0",
    ]
    assert_invariants(
        lifecycle.growth_accounting(game.ledger, WINDOW), growth_invariants
    )
    revenue_invariant = "revenue = prior_revenue + new_revenue + reactivated_revenue + expansion - contraction - lost_revenue"
    assert_invariants(
        revenue.compute_revenue_bridge(game.monthly_spend, WINDOW), [revenue_invariant]
    )
