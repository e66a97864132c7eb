"""Data quality audits that measure exclusions and reporting errors caused by the raw data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates
from playtally.functions.expressions import (
    sum_counts,
    count_where,
    explode_values,
    exprs,
    to_money,
    money_sum,
    quoted,
    safe_divide,
)
from playtally.functions.joins import join_lookup
from playtally.operators.accounts import filter_to_players
from playtally.operators.checkouts import (
    PAYMENT_DATE_EXPR,
    deduplicate_payments,
    build_validation_checks,
    priced_checkouts,
)
from playtally.settings import CHECKOUT_RULES, CheckoutRules, ReportingWindow

# In order of precedence: each payment message is assigned the first matching outcome.
OUTCOMES = (
    "outside_window",
    "not_successful",
    "wrong_producer",
    "test_environment",
    "test_provider",
    "not_a_player",
    "undated",
    "counted",
)


def outside_senders(checkouts: DataFrame, players: DataFrame) -> DataFrame:
    """Return the distinct account_id of staff and unknown accounts that sent a payment message."""
    senders = checkouts.select("account_id").filter("account_id IS NOT NULL").distinct()
    return senders.join(players, "account_id", "left_anti")


def classify_checkouts(
    checkouts: DataFrame,
    non_players: DataFrame,
    credit_prices: DataFrame,
    window: ReportingWindow,
    rules: CheckoutRules = CHECKOUT_RULES,
) -> DataFrame:
    """Add pricing and an `outcome` to every message, preserving all input columns.

    `non_players` is the output of `outside_senders`, which is much smaller than the players table. Materialize or
    cache it first so that, if small enough, it is broadcast and the messages are not shuffled.
    """
    checks = {
        "outside_window": dates.within("event_date", window),
        **build_validation_checks(rules),
        "not_a_player": "account_id IS NOT NULL AND is_outsider IS NULL",
        "undated": "metric_date IS NOT NULL",
    }
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{outcome}'"
        for outcome, condition in checks.items()
    )
    priced = priced_checkouts(checkouts, credit_prices)
    flagged = join_lookup(
        priced,
        non_players.selectExpr("account_id", "true AS is_outsider"),
        "account_id",
    )
    return flagged.selectExpr(
        *priced.columns, f"CASE {when_clauses} ELSE 'counted' END AS outcome"
    )


def summarize_exclusions(excluded: DataFrame, daily_payments: DataFrame) -> DataFrame:
    """Return the message count and list value for each of the `OUTCOMES`.

    The 'counted' row is derived from the reported payments, so the message counts sum to the log's
    row count only if the reports and the exclusions reconcile.
    """
    all_outcomes = excluded.sparkSession.sql(
        f"SELECT {explode_values(map(quoted, OUTCOMES))} AS outcome"
    )
    return (
        excluded.selectExpr("outcome", "1 AS messages", "amount")
        .unionByName(
            daily_payments.selectExpr(
                "'counted' AS outcome", "transactions AS messages", "revenue AS amount"
            )
        )
        .unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            *exprs(
                f"{sum_counts('messages')} AS messages",
                f"{money_sum('amount')} AS list_value",
            )
        )
    )


def duplicate_checkout_impact(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Compare daily transactions and revenue before and after deduplicating redelivered messages."""
    account_days = (
        deduplicate_payments(purchases)
        .groupBy("metric_date", "account_id")
        .agg(
            *exprs(
                "sum(deliveries) AS deliveries",
                "count(*) AS payments",
                "sum(amount * deliveries) AS reported",
                "sum(amount) AS paid",
            )
        )
    )
    return (
        filter_to_players(account_days, players)
        .groupBy("metric_date")
        .agg(
            *exprs(
                "sum(deliveries) AS transactions",
                "sum(payments) AS unique_transactions",
                f"{money_sum('reported')} AS revenue",
                f"{money_sum('paid')} AS unique_revenue",
                f"{to_money('sum(reported) - sum(paid)')} AS overstated_revenue",
                f"{count_where('deliveries > payments')} AS accounts_affected",
            )
        )
    )


def reconcile_first_dates(
    lifetime_dates: DataFrame,
    sessions: DataFrame,
    payments: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Return players whose stored first login or first purchase date does not match the window's logs.

    A stored date is 'missing' if only the log has one, 'too_late' if the log has an earlier one, and
    'unconfirmed' if it falls in the window but the log has no event on or before it.
    """

    def status_expr(stored_col: str, logged_col: str) -> str:
        return (
            f"CASE WHEN {stored_col} <=> {logged_col} THEN 'ok' WHEN {stored_col} IS NULL THEN 'missing'"
            f" WHEN {logged_col} < {stored_col} THEN 'too_late' WHEN {dates.within(stored_col, window)} THEN 'unconfirmed'"
            " ELSE 'ok' END"
        )

    first_sessions = sessions.groupBy("account_id").agg(
        F.expr("to_date(min(session_start)) AS logged_play")
    )
    first_payments = (
        payments.filter("revenue > 0")
        .groupBy("account_id")
        .agg(F.expr("min(metric_date) AS logged_spend"))
    )
    return (
        lifetime_dates.join(first_sessions, "account_id", "left")
        .join(first_payments, "account_id", "left")
        .selectExpr(
            "account_id",
            "first_login_dt AS firstplay_date",
            "logged_play",
            f"{status_expr('first_login_dt', 'logged_play')} AS play_status",
            "first_purchase_date AS first_spend_dt",
            "logged_spend",
            f"{status_expr('first_purchase_date', 'logged_spend')} AS spend_status",
        )
        .filter("play_status != 'ok' OR spend_status != 'ok'")
    )


def profile_late_arrivals(sessions: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return row counts and cumulative shares by ingestion lag in days, for each raw log."""
    session_lags = sessions.filter(
        dates.clock_within("session_start", ReportingWindow(date.min, date.max))
    ).selectExpr(
        "'sessions' AS source",
        "datediff(load_date, CAST(session_start AS DATE)) AS lag_days",
    )
    checkout_lags = checkouts.selectExpr(
        "'checkouts' AS source",
        f"datediff(event_date, {PAYMENT_DATE_EXPR}) AS lag_days",
    )
    cumulative_share = safe_divide(
        "sum(row_count) OVER (PARTITION BY source ORDER BY lag_days)",
        "sum(row_count) OVER (PARTITION BY source)",
    )
    return (
        session_lags.unionByName(checkout_lags)
        .filter("lag_days IS NOT NULL")
        .groupBy("source", "lag_days")
        .agg(F.expr("count(*) AS row_count"))
        .selectExpr("*", f"{cumulative_share} AS cumulative_share")
    )
