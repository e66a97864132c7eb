"""Boundary tests covering both sides of each threshold, horizon and calendar boundary."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest

from playtally import CheckoutRules, RegularRules, ReportingWindow, Tables, Telemetry
from playtally.operators import (
    calendars,
    cohorts,
    daily,
    history,
    ledger,
    purchasing,
    reports,
    revenue,
    sessions,
)
from playtally.operators.summary import summary_kpis
from playtally.settings import DEFAULT_WINDOW, utc_today
from tests.comparing import assert_same_rows, index_by_key
from tests.datasets import (
    PRICES,
    make_checkout,
    make_date_range,
    to_epoch_millis,
    session,
    write_tables,
)

LONG_AGO = date(2020, 1, 1)
DAY = date(2024, 5, 6)


@pytest.fixture
def game_of(spark, tmp_path):
    """Return a factory that builds Telemetry from rows. `accounts` defaults to long-standing players 1 to 4."""

    def build(
        window=ReportingWindow(date(2021, 1, 1), date(2026, 12, 31)),
        rules=CheckoutRules(),
        **rows,
    ):
        defaults = {
            "accounts": [(account, True, LONG_AGO) for account in range(1, 5)],
            "credit_prices": PRICES,
        }
        return Telemetry(
            Tables.from_files(spark, write_tables(tmp_path, **defaults | rows)),
            window,
            rules,
        )

    return build


def test_window_end_defaults_to_today_and_cannot_precede_start():
    assert ReportingWindow().end == utc_today()
    with pytest.raises(ValueError):
        ReportingWindow(DAY, DAY - timedelta(days=1))


def test_window_bounds_are_inclusive(game_of):
    end_date = DAY + timedelta(days=3)
    epsilon = timedelta(microseconds=1)
    start_ts = datetime.combine(DAY, time.min)
    end_ts = datetime.combine(end_date, time.max)
    rows = [
        (1, start_ts - epsilon, DAY),
        (2, start_ts, None),
        (3, end_ts, end_date + timedelta(days=1)),
        (4, end_ts + epsilon, end_date),
    ]
    telemetry = game_of(ReportingWindow(DAY, end_date), sessions=rows)
    assert_same_rows(
        sessions.active_days(telemetry.active_months), [(DAY, 2), (end_date, 3)]
    )
    loaded_in_window_df = calendars.filter_to_window(
        telemetry.tables["sessions"], "load_date", telemetry.window
    )
    assert_same_rows(loaded_in_window_df.select("account_id"), [(1,), (4,)])


def test_payment_date_is_derived_from_timestamp_within_years_1_to_9999(game_of):
    expected_dates = {
        to_epoch_millis(DAY, 24) - 1: "2024-05-06",
        to_epoch_millis(DAY, 24): "2024-05-07",
        -1: "1969-12-31",
        to_epoch_millis(date.min, 0): "0001-01-01",
        to_epoch_millis(date.min, 0) - 1: None,
        to_epoch_millis(date.max, 24) - 1: "9999-12-31",
        to_epoch_millis(date.max, 24): None,
    }
    telemetry = game_of(
        ReportingWindow(DAY, DAY),
        checkouts=[make_checkout(1, DAY, event_timestamp=ts) for ts in expected_dates],
    )
    assert (
        dict(
            telemetry.priced_checkouts.selectExpr(
                "event_timestamp", "string(metric_date)"
            ).collect()
        )
        == expected_dates
    )
    assert_same_rows(
        telemetry.daily_kpis().selectExpr("string(metric_date)"),
        [(day,) for day in expected_dates.values() if day],
    )


@pytest.mark.parametrize(
    "prices, amount", [([(0, Decimal("1.50"))], Decimal("1.50")), (PRICES, 0)]
)
def test_null_credits_use_zero_credit_bundle_price(game_of, prices, amount):
    telemetry = game_of(
        checkouts=[make_checkout(1, DAY, credits=None)], credit_prices=prices
    )
    assert_same_rows(telemetry.daily_payments, [(DAY, 1, amount, 1)])


def test_checkout_rules_are_configurable(game_of):
    rules = CheckoutRules(("it's\\paid",), "origin", "app", "stage", ("QA",))
    valid_fields = {
        "request_state": "it's\\paid",
        "headers": [("origin", "app"), ("stage", "dev")],
    }
    messages = [
        make_checkout(1, DAY, **valid_fields),
        make_checkout(2, DAY),
        make_checkout(3, DAY, provider="qa", **valid_fields),
        make_checkout(
            4, DAY, **valid_fields | {"headers": [("origin", "app"), ("stage", "Qa")]}
        ),
    ]
    assert_same_rows(
        game_of(rules=rules, checkouts=messages).valid_checkouts.select("account_id"),
        [(1,)],
    )


def test_n_day_horizon_covers_days_0_to_n_minus_1(game_of):
    ages = (-1, 0, 6, 7, 29, 30, 59, 60, 89, 90)
    telemetry = game_of(
        accounts=[(1, True, DAY)],
        checkouts=[make_checkout(1, DAY + timedelta(days=age)) for age in ages],
    )
    expected_revenue = (
        Decimal("4.99") * payment_count for payment_count in (1, 2, 4, 6, 8)
    )
    assert_same_rows(
        telemetry.cohort_accounts, [(DAY, 1, 1, 1, 1, 1, 1, *expected_revenue)]
    )
    assert_same_rows(
        cohorts.cohort_rollup(telemetry.members, telemetry.payment_days, [8]),
        [(DAY, 1, 1, Decimal("14.97"))],
    )


def test_week_spans_year_boundary(game_of):
    monday = date(2024, 12, 30)
    wednesday = date(2025, 1, 1)
    telemetry = game_of(sessions=[session(1, monday), session(1, wednesday)])
    assert_same_rows(
        history.count_period_active_days(telemetry.ledger),
        [(monday, 1, 2, 1, 31), (wednesday, 1, 2, 1, 31)],
    )
    entrants_df = daily.count_period_entrants(telemetry.ledger).select(
        "metric_date", "wau_incr", "mau_incr"
    )
    assert_same_rows(entrants_df, [(monday, 1, 1), (wednesday, 0, 1)])


def test_prior_period_flags_use_only_immediately_preceding_period(game_of):
    prior_dates = {
        1: date(2024, 4, 28),
        2: date(2024, 4, 29),
        3: date(2024, 3, 31),
        4: date(2024, 4, 1),
    }
    telemetry = game_of(
        sessions=[
            session(account, day)
            for account in prior_dates
            for day in (prior_dates[account], DAY)
        ]
    )
    flags_df = history.compute_prior_period_flags(telemetry.ledger).filter(
        f"metric_date = '{DAY}'"
    )
    assert_same_rows(
        flags_df.select("account_id", "was_active_last_week", "was_active_last_month"),
        [(1, 0, 1), (2, 1, 1), (3, 0, 0), (4, 0, 1)],
    )


def test_30_day_lookback_from_march_extends_into_january(game_of):
    march_first = date(2023, 3, 1)
    active_dates = [date(2023, 1, 30), date(2023, 1, 31), march_first]
    february_session = session(2, date(2023, 2, 9))
    telemetry = game_of(
        sessions=[
            february_session,
            *(session(account, day) for account in (1, 2) for day in active_dates),
        ]
    )
    counts_df = history.count_rolling_active_days(telemetry.ledger).filter(
        f"metric_date = '{march_first}'"
    )
    assert_same_rows(
        counts_df, [(march_first, 1, 3, 3, 1, 2), (march_first, 2, 4, 4, 1, 3)]
    )


def test_rolling_row_frame_spans_any_number_of_months(game_of):
    monthly_dates = [
        date(2021 + month // 12, month % 12 + 1, 15) for month in range(70)
    ]
    active_flags = [index % 3 != 0 for index in range(70)]
    telemetry = game_of(
        sessions=[
            session(1, day)
            for day, is_active in zip(monthly_dates, active_flags)
            if is_active
        ],
        checkouts=[make_checkout(1, day) for day in monthly_dates],
    )
    counts_df = history.count_rolling_active_days(
        telemetry.ledger, frames=(31,)
    ).select("metric_date", "active_days_last_31")
    assert_same_rows(
        counts_df,
        [
            (day, sum(active_flags[: index + 1][-31:]))
            for index, day in enumerate(monthly_dates)
        ],
    )
    with pytest.raises(ValueError):
        history.count_rolling_active_days(telemetry.ledger, frames=(32,))


def test_d30_regular_requires_23_active_days_and_account_age_of_29_days(game_of):
    active_dates = make_date_range(DAY, 23)
    account_rows = [
        (account, True, active_dates[-1] - timedelta(days=age))
        for account, age in ((1, 29), (2, 28), (3, 29))
    ]
    telemetry = game_of(
        accounts=[*account_rows, (4, True, None)],
        sessions=[
            session(account, day)
            for account in (1, 2, 3, 4)
            for day in active_dates
            if (account, day) != (3, DAY)
        ],
    )
    regulars_df = (
        daily.count_rolling_regulars(telemetry.ledger)
        .filter("d30_regulars > 0")
        .select("metric_date", "d30_regulars")
    )
    assert_same_rows(regulars_df, [(active_dates[-1], 1)])


def test_monthly_regular_requires_75_percent_active_days_and_earlier_first_login(
    game_of,
):
    month_start = date(2024, 2, 1)
    telemetry = game_of(
        accounts=[(1, True, LONG_AGO), (2, True, LONG_AGO), (3, True, month_start)],
        sessions=[
            session(account, day)
            for account, n in ((1, 22), (2, 21), (3, 29))
            for day in make_date_range(month_start, n)
        ],
    )
    assert index_by_key(daily.count_period_regulars(telemetry.ledger), 1)[
        month_start,
    ] == (0, 1)
    lenient_rules = RegularRules(week_days=4, month_percent=70)
    assert index_by_key(
        daily.count_period_regulars(telemetry.ledger, lenient_rules), 1
    )[
        month_start,
    ] == (
        2,
        2,
    )


def test_new_customers_excludes_first_purchase_on_inactive_day(game_of):
    next_day = DAY + timedelta(days=1)
    telemetry = game_of(
        sessions=[session(1, DAY), session(2, next_day)],
        lifetime_revenue=[(1, DAY), (2, DAY)],
    )
    assert_same_rows(
        telemetry.daily_totals().selectExpr(
            "sum(new_customers)", "sum(daily_active_customers)"
        ),
        [(1, 2)],
    )


@pytest.mark.parametrize(
    "customers, revenue_of_month, macs, arpmacs",
    [
        (0, "10.00", [0], "8.00 9.00 10.00 12.00 14.00 16.00"),
        (5, "1.25", [4, 5, 6, 7, 8], "0.20 0.22 0.25 0.30 0.35 0.40"),
        (6, "0.15", [5, 6, 7, 8, 10], "0.02 0.02 0.02 0.03 0.04 0.04"),
    ],
)
def test_run_rate_grid_rounds_half_to_even(
    spark, customers, revenue_of_month, macs, arpmacs
):
    monthly_df = spark.createDataFrame(
        [
            (date(2024, 1, 1), 99, Decimal(99)),
            (date(2024, 2, 1), customers, Decimal(revenue_of_month)),
        ],
        "month DATE, monthly_active_customers BIGINT, monthly_revenue DECIMAL(18, 2)",
    )
    expected = [
        (mac, arpmac, mac * arpmac * 12)
        for mac in macs
        for arpmac in map(Decimal, arpmacs.split())
    ]
    assert_same_rows(reports.run_rate_grid(monthly_df), expected)


@pytest.mark.parametrize(
    "paid_on, latest",
    [
        (None, (date(2024, 5, 1), 2, 0.0)),
        (date(2024, 4, 30), (date(2024, 5, 1), 2, 0.0)),
        (date(2024, 5, 31), (date(2024, 5, 1), 2, 2.495)),
        (date(2024, 6, 1), (date(2024, 6, 1), 0, 4.99)),
    ],
)
def test_latest_month_uses_last_session_or_payment_of_eligible_accounts(
    game_of, paid_on, latest
):
    unknown_account, later_date = 9, date(2024, 9, 1)
    midnight_session = (1, datetime(2024, 5, 1), DAY)
    telemetry = game_of(
        sessions=[
            session(3, date(2024, 4, 2)),
            midnight_session,
            session(2, DAY),
            session(unknown_account, later_date),
        ],
        checkouts=[
            make_checkout(unknown_account, later_date),
            *([make_checkout(4, paid_on)] if paid_on else []),
        ],
        lifetime_revenue=[(account, LONG_AGO) for account in (1, 2, 3)],
    )
    totals_df = reports.compute_latest_month_totals(
        telemetry.sessions, telemetry.revenue_by_day, telemetry.lifetime_dates
    )
    assert_same_rows(reports.latest_arpmac(totals_df), [latest])


@pytest.mark.parametrize("days_before_payment, peak", [(1, 0), (0, -5), (-1, -5)])
def test_negative_monthly_revenue_peaks_at_zero_only_with_earlier_session(
    game_of, days_before_payment, peak
):
    session_rows = [session(1, DAY - timedelta(days=days_before_payment))]
    telemetry = game_of(
        sessions=session_rows,
        checkouts=[make_checkout(2, DAY)],
        credit_prices=[(500, Decimal(-5))],
    )
    assert (
        reports.compute_latest_month_totals(
            telemetry.sessions, telemetry.revenue_by_day, telemetry.lifetime_dates
        )
        .first()
        .monthly_revenue
        == peak
    )
    assert (
        reports.compute_monthly_rollup(summary_kpis(telemetry.daily_kpis()))
        .first()
        .monthly_revenue
        == peak
    )


def test_duplicate_checkout_is_not_counted_as_repeat_purchase(game_of):
    checkouts = [
        make_checkout(1, DAY),
        make_checkout(1, DAY),
        make_checkout(2, DAY, 1000),
        make_checkout(2, DAY),
        make_checkout(3, DAY, 1000),
    ]
    telemetry = game_of(
        accounts=[(account, True, DAY) for account in (1, 2, 3)],
        checkouts=[*checkouts, make_checkout(3, DAY + timedelta(days=1))],
    )
    bundles_df = purchasing.summarize_first_purchase_bundles(
        telemetry.purchases, telemetry.members
    )
    counts_df = bundles_df.select("first_bundle", "buyers", "bought_again", "traded_up")
    assert_same_rows(counts_df, [(500, 2, 0, 1), (1000, 1, 1, 0)])


def test_top_spenders_reports_previous_rank_outside_top_n_and_breaks_ties_by_lowest_id(
    game_of,
):
    june = date(2024, 6, 1)
    telemetry = game_of(
        checkouts=[
            *(make_checkout(account, DAY) for account in (1, 2, 3, 4)),
            make_checkout(3, june),
        ]
    )
    top_spenders_df = revenue.top_spenders(telemetry.monthly_spend, places=1).select(
        "month", "account_id", "previous_place"
    )
    assert_same_rows(top_spenders_df, [(date(2024, 5, 1), 1, None), (june, 3, 3)])


def test_ledger_round_trips_through_account_day_state(spark, awkward_dir):
    telemetry = Telemetry.read(spark, awkward_dir, DEFAULT_WINDOW)
    rebuilt_df = ledger.build_ledger_from_panel(
        ledger.build_account_day_state(telemetry.ledger), telemetry.lifetime_dates
    )
    assert index_by_key(rebuilt_df, 2) == index_by_key(telemetry.ledger, 2)
