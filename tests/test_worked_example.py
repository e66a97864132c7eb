"""Tests against hand-calculated metrics for five accounts over nine days."""

from datetime import date
from decimal import Decimal

import pytest

from playtally import ReportingWindow
from playtally.plans import charts, kpis
from tests.comparing import assert_same_rows
from tests.datasets import PRICES, make_checkout, make_date_range, session, write_tables

MON, TUE, WED, THU, FRI, SAT, SUN, NEXT_MON, NEXT_TUE = make_date_range(
    date(2024, 1, 29), 9
)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
WINDOW = ReportingWindow(MON, NEXT_TUE)
PLAYER_HEADER = ("producer_type", "Player")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        accounts=[
            (1, True, MON),
            (2, None, date(2023, 12, 1)),
            (3, False, MON),
            (4, True, TUE),
            (5, True, SUN),
        ],
        lifetime_revenue=[(1, TUE), (2, date(2023, 12, 15)), (3, MON)],
        credit_prices=PRICES,
        sessions=[
            *(session(1, day) for day in (MON, MON, TUE, THU, NEXT_MON)),
            *(session(2, day) for day in (MON, TUE, WED, THU, FRI, SAT, NEXT_TUE)),
            session(3, MON),
            session(4, TUE),
        ],
        checkouts=[
            make_checkout(2, MON, provider=None),
            make_checkout(1, TUE),
            make_checkout(4, TUE, credits=777),
            make_checkout(1, FRI, credits=1000, request_state="succeeded"),
            make_checkout(1, NEXT_MON, headers=[PLAYER_HEADER]),
            # The remaining checkouts are all filtered out.
            make_checkout(3, MON),
            make_checkout(2, WED, request_state="success"),
            make_checkout(2, WED, headers=[("producer_type", "player")]),
            make_checkout(2, WED, headers=[PLAYER_HEADER, ("producer_env", "STAGING")]),
            make_checkout(2, WED, headers=[PLAYER_HEADER, ("producer_env", None)]),
            make_checkout(2, WED, headers=None),
            make_checkout(2, WED, provider="Dev"),
        ],
    )


def format_audience_counts(df) -> dict[date, str]:
    """Map each date to its current/prior/returning counts by day, week and month, for users, customers, then payers."""
    grains = (
        ("daily", "day", "d_over_d"),
        ("weekly", "week", "w_over_w"),
        ("monthly", "month", "m_over_m"),
    )
    segments = (
        ("active_users", "users"),
        ("active_customers", "customers"),
        ("payers", "payers"),
    )
    return {
        row.metric_date: " ".join(
            f"{row[f'{grain}_{metric}']}/{row[f'prior_{period}_{metric}']}/{row[f'{comparison}_returning_{segment}']}"
            for metric, segment in segments
            for grain, period, comparison in grains
        )
        for row in df.collect()
    }


def test_daily_totals_and_regulars(spark, data_dir):
    columns = [
        "new_users",
        "new_customers",
        "daily_revenue",
        "daily_transactions",
        "d7_regulars",
        "weekly_regulars",
    ]
    assert_same_rows(
        kpis.daily_table(spark, data_dir, WINDOW).select("metric_date", *columns),
        [
            (MON, 1, 0, Decimal("4.99"), 1, 0, 1),
            (TUE, 1, 1, Decimal("4.99"), 2, 0, 1),
            (WED, None, 0, 0, 0, 0, 1),
            (THU, None, 0, 0, 0, 0, 1),
            (FRI, None, 0, Decimal("9.99"), 1, 0, 1),
            (SAT, None, 0, 0, 0, 1, 1),
            (NEXT_MON, None, 0, Decimal("4.99"), 1, 0, 0),
            (NEXT_TUE, None, 0, 0, 0, 1, 0),
        ],
    )


def test_audience_counts_on_observed_basis(spark, data_dir):
    assert format_audience_counts(kpis.daily_table(spark, data_dir, WINDOW)) == {
        MON: "2/0/0 2/0/0 2/0/0 1/0/0 1/0/0 1/0/0 1/0/0 1/0/0 1/0/0",
        TUE: "3/2/2 3/0/0 3/0/0 2/1/1 2/0/0 2/0/0 1/1/0 2/0/0 2/0/0",
        WED: "1/1/1 3/0/0 3/0/0 1/1/1 2/0/0 2/0/0 0/0/0 2/0/0 2/0/0",
        THU: "2/2/2 3/0/0 2/2/2 2/2/2 2/0/0 2/2/2 0/1/0 2/0/0 0/2/0",
        FRI: "1/2/1 3/0/0 2/2/2 1/2/1 2/0/0 2/2/2 1/0/0 2/0/0 1/2/1",
        SAT: "1/1/1 3/0/0 2/1/1 1/1/1 2/0/0 2/1/1 0/0/0 2/0/0 1/1/0",
        NEXT_MON: "1/0/0 1/1/1 2/1/1 1/0/0 1/1/1 2/1/1 1/1/1 1/1/1 1/1/1",
        NEXT_TUE: "1/1/1 2/1/1 2/1/1 1/1/1 2/1/1 2/1/1 0/0/0 1/1/0 1/1/0",
    }


def test_audience_counts_on_calendar_basis(spark, data_dir):
    kpis_df = kpis.daily_kpis_calendar(spark, data_dir, WINDOW).cache()
    assert format_audience_counts(kpis_df) == {
        MON: "2/0/0 2/0/0 2/0/0 1/0/0 1/0/0 1/0/0 1/0/0 1/0/0 1/0/0",
        TUE: "3/2/2 3/0/0 3/0/0 2/1/1 2/0/0 2/0/0 1/1/0 2/0/0 2/0/0",
        WED: "1/3/1 3/0/0 3/0/0 1/2/1 2/0/0 2/0/0 0/1/0 2/0/0 2/0/0",
        THU: "2/1/1 3/0/0 2/3/2 2/1/1 2/0/0 2/2/2 0/0/0 2/0/0 0/2/0",
        FRI: "1/2/1 3/0/0 2/3/2 1/2/1 2/0/0 2/2/2 1/0/0 2/0/0 1/2/1",
        SAT: "1/1/1 3/0/0 2/3/2 1/1/1 2/0/0 2/2/2 0/1/0 2/0/0 1/2/1",
        NEXT_MON: "1/0/0 1/3/1 2/3/2 1/0/0 1/2/1 2/2/2 1/0/0 1/2/1 1/2/1",
        NEXT_TUE: "1/1/0 2/3/2 2/3/2 1/1/0 2/2/2 2/2/2 0/1/0 1/2/1 1/2/1",
    }
    assert_same_rows(kpis_df.filter("d7_regulars > 0").select("metric_date"), [(SAT,)])


def test_cohort_rollup_includes_dates_missing_from_daily_table(spark, data_dir):
    assert_same_rows(
        kpis.cohort_rollup(spark, data_dir, WINDOW),
        [
            (MON, 1, 0, 1, 1, 1, 1, 0, Decimal("14.98"), *[Decimal("19.97")] * 3),
            (TUE, 1, *[0] * 10),
            (SUN, 1, *[0] * 10),
        ],
    )
    assert_same_rows(
        charts.cohort_conversion(spark, data_dir, WINDOW),
        [(MON, 1, 1, 1.0), (TUE, 1, 0, 0.0)],
    )


@pytest.mark.parametrize(
    "report, january, february",
    [
        (
            charts.monthly_rollup,
            (2, 1, 2, 3, 2, Decimal("9.98")),
            (None, 0, 1, 2, 2, Decimal("14.98")),
        ),
        (
            charts.conversion_report,
            (2, 1, 2, 3, 0.5, 2 / 3),
            (None, 0, 1, 2, None, 0.5),
        ),
        (charts.customer_share, (2, 3, 2 / 3), (2, 2, 1.0)),
        (charts.purchase_rate, (2, 2, 1.0), (1, 2, 0.5)),
    ],
)
def test_monthly_reports(spark, data_dir, report, january, february):
    assert_same_rows(
        report(spark, data_dir, WINDOW), [(JANUARY, *january), (FEBRUARY, *february)]
    )


def test_run_rate(spark, data_dir):
    assert_same_rows(
        charts.latest_arpmac(spark, data_dir, WINDOW), [(FEBRUARY, 2, 7.49)]
    )
    arpmac_values = map(Decimal, ("5.99", "6.74", "7.49", "8.99", "10.49", "11.98"))
    expected = [
        (mac, arpmac, mac * arpmac * 12) for arpmac in arpmac_values for mac in (2, 3)
    ]
    assert_same_rows(charts.run_rate_grid(spark, data_dir, WINDOW), expected)
