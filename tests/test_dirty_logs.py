"""Check hand-computed results for synthetic logs with misspelled states, invalid timestamps and reconnects."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest

from playtally import Telemetry
from playtally.models.churn import training_dates
from playtally.operators import visits
from playtally.plans import engagement, engagement_sql, monetization
from playtally.settings import DEFAULT_WINDOW
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import (
    VALID_HEADERS,
    PRICES,
    make_checkout,
    make_date_range,
    to_epoch_millis,
    session,
    write_tables,
)

MAY = make_date_range(date(2024, 5, 1), 31)
SMALL, MEDIUM = Decimal("4.99"), Decimal("9.99")


def tables(output_dir, **logs):
    return write_tables(
        output_dir,
        accounts=[(1, True, MAY[0]), (2, True, MAY[9])],
        credit_prices=PRICES,
        **logs,
    )


def make_checkout_message(trace_id, state, day=MAY[0], **overrides):
    return make_checkout(
        1,
        day,
        request_state=state,
        headers=[*VALID_HEADERS, ("trace_id", trace_id)],
        **overrides,
    )


def test_only_attempts_left_pending_are_unfinished(spark, tmp_path):
    attempts = [
        ["PENDING", "SUCCESS"],
        ["PENDING", "declined"],
        ["PENDING"],
        ["PENDING", "success"],
        [None],
    ]
    messages = [
        make_checkout_message(str(attempt_id), state)
        for attempt_id, states in enumerate(attempts)
        for state in states
    ]
    assert_same_rows(
        monetization.purchase_attempt_outcomes(
            spark, tables(tmp_path, checkouts=messages)
        ),
        [(MAY[0], "store", 5, 1, 1, 1, 2, 0.2, 2 * SMALL, 2 * SMALL)],
    )


def test_epoch_seconds_timestamp_is_not_ordered_first_or_dated_1970(spark, tmp_path):
    epoch_seconds_fields = {
        "event_timestamp": to_epoch_millis(MAY[4]) // 1000,
        "premium_credit": 1000,
    }
    messages = [
        make_checkout_message("a", "SUCCESS"),
        make_checkout_message("b", "SUCCESS", MAY[4], **epoch_seconds_fields),
    ]
    messages += [make_checkout_message("b", "REFUNDED", MAY[6], event_timestamp=-1)]
    data_dir = tables(tmp_path, checkouts=messages)
    assert_same_rows(
        monetization.starter_bundles(spark, data_dir),
        [(500, SMALL, 1, 1, 1, SMALL + MEDIUM, 14.98)],
    )
    assert_same_rows(
        monetization.net_revenue(spark, data_dir),
        [(MAY[0], 2, 1, SMALL + MEDIUM, MEDIUM, SMALL, 2.0)],
    )


def test_reactivation_gap_is_measured_from_last_active_day(spark, tmp_path):
    monday = date(2024, 7, 1)
    sessions = [session(1, monday), session(2, MAY[0]), session(2, monday)]
    payments = [make_checkout(1, MAY[0]), make_checkout(2, date(2024, 6, 25))]
    result_df = engagement.player_comebacks(
        spark, tables(tmp_path, sessions=sessions, checkouts=payments)
    )
    assert_same_rows(result_df, [(monday, 1, 60.0, 0, 0, 0.0)])


def test_visit_allows_30_minute_gaps_and_can_span_midnight(spark, tmp_path):
    evening = datetime(2024, 5, 1, 23, 20)
    half_hour = timedelta(minutes=30)
    starts = [
        (1, evening),
        (1, evening),
        (1, evening + half_hour),
        (1, evening + 2 * half_hour),
    ]
    starts += [
        (2, evening),
        (2, evening + half_hour + timedelta(microseconds=1)),
        (3, evening),
    ]
    result_df = engagement.daily_visits(
        spark, tables(tmp_path, sessions=[(*start, None) for start in starts])
    )
    assert_same_rows(
        result_df, [(MAY[0], 2, 4, 3, 1, 3, 1.5), (MAY[1], 1, 1, 0, 0, 0, 0.0)]
    )


def test_visits_drop_nulls_and_deduplicate_sessions_and_accounts(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    minutes = [0, 0, 5, 29, 29, 59, 61, 200, 300, 300, 329, 360, 389, 419, 420]
    starts = [(1, noon + timedelta(minutes=minute)) for minute in minutes]
    starts += [
        (1, None),
        (1, None),
        (None, noon),
        (None, None),
        (2, noon),
        (3, noon),
        (3, noon),
    ]
    accounts = [(1, True, None), (1, True, None), (2, False, None), (3, None, None)]
    data_dir = write_tables(
        tmp_path, accounts=accounts, sessions=[(*start, None) for start in starts]
    )
    assert_same_rows(
        engagement.daily_visits(spark, data_dir), [(MAY[0], 2, 13, 5, 3, 5, 2.5)]
    )


def test_multi_day_visit_counts_on_start_date_separately_from_next_visit(
    spark, tmp_path
):
    evening = datetime(2024, 5, 1, 23)
    starts = [evening + timedelta(minutes=20 * step) for step in (*range(78), 90, 91)]
    result_df = engagement.daily_visits(
        spark, tables(tmp_path, sessions=[(1, start, None) for start in starts])
    )
    assert_same_rows(
        result_df,
        [
            (MAY[0], 1, 3, 1, 1, 78, 1.0),
            (MAY[1], 1, 72, 0, 0, 0, 0.0),
            (MAY[2], 1, 5, 1, 1, 2, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "sessions_per_part, id_type", [(1, "bigint"), (100, "string"), (10_000, "bigint")]
)
def test_visits_are_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, sessions_per_part, id_type
):
    monkeypatch.setattr(visits, "SESSIONS_PER_PART", sessions_per_part)
    gaps = [timedelta(minutes=minutes) for minutes in (0, 1, 10, 30, 30, 600)] + [
        timedelta(minutes=30, microseconds=1)
    ]
    rng, starts = Random(1), [(1, None), (None, None)]
    for account, count in {
        1: 900,
        2: 300,
        3: 300,
        4: 40,
        5: 40,
        6: 0,
        8: 40,
        9: 300,
        None: 300,
    }.items():
        starts += [
            (account, start)
            for start in accumulate(
                rng.choices(gaps, k=count), initial=datetime(2024, 5, 1)
            )
        ]
    account_flags = [
        (1, True),
        (1, True),
        (2, None),
        (3, False),
        (4, True),
        (4, None),
        (5, False),
        (6, True),
        (7, True),
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[(*row, None) for row in account_flags],
        sessions=[(*start, None) for start in starts],
    )
    telemetry = Telemetry.read(spark, data_dir, DEFAULT_WINDOW)
    input_dfs = (
        df.withColumn("account_id", df.account_id.cast(id_type))
        for df in (telemetry.sessions, telemetry.players)
    )
    assert_matches_sql(
        visits.daily_visits(*input_dfs), data_dir, engagement_sql.DAILY_VISITS
    )


def test_daily_visits_is_empty_without_sessions(spark, tmp_path):
    assert engagement.daily_visits(spark, tables(tmp_path)).isEmpty()


def test_release_date_uses_first_well_formed_version(spark, tmp_path):
    def make_versioned_checkout(account, day, *versions):
        return make_checkout(
            account,
            day,
            headers=[
                *(("client_version", version) for version in versions),
                *VALID_HEADERS,
            ],
        )

    payments = [
        make_versioned_checkout(1, MAY[0], "3.4", "3.4.1 ", "3.4.1\n", None),
        make_versioned_checkout(9, MAY[1], "3.4.0"),
    ]
    payments += [
        make_versioned_checkout(1, MAY[4], "3.4.1"),
        make_versioned_checkout(2, MAY[17], "3.4.2"),
        make_versioned_checkout(2, MAY[18], "3.4.2"),
    ]
    sessions = [
        session(1, date(2024, 4, 21)),
        session(1, MAY[3]),
        session(2, date(2024, 4, 20)),
    ]
    result_df = engagement.release_impact(
        spark, tables(tmp_path, sessions=sessions, checkouts=payments)
    )
    expected_metrics = {
        "users": (1, 0, 0.0),
        "customers": (0, 0, None),
        "payers": (1, 2, 2.0),
        "new_users": (1, 1, 1.0),
    }
    expected_metrics["revenue"] = (SMALL, 2 * SMALL, 2.0)
    assert_same_rows(
        result_df,
        [
            ("3.4", metric, MAY[4], *values, True)
            for metric, values in expected_metrics.items()
        ],
    )


def test_churn_training_dates_span_full_window():
    dates = training_dates(DEFAULT_WINDOW.start, date(2024, 12, 16))
    assert (len(dates), dates[0], dates[-1]) == (
        16,
        date(2024, 11, 16),
        date(2023, 8, 24),
    )
