"""The ledger: one row per player and month, from which every engagement measure is derived.

Columns:

    account_id, month                        primary key; month is the first day of the month
    first_login_dt, first_purchase_date      lifetime dates, nullable
    present_days                             bitmask of the days with a session or a valid checkout
    user_days, customer_days, payer_days     bitmask of the days the account was in each segment
    revenue                                  total revenue for the month
    payments                                 map from day of the month to (revenue, transactions)

An account has at most twelve rows a year regardless of its event volume, so downstream joins
and window functions keyed by account cannot be skewed.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import masks
from playtally.functions.expressions import exprs, from_cents, to_money, to_cents
from playtally.operators.sessions import explode_days, played_months
from playtally.segments import CUSTOMER, PAYER, USER

# Revenue for the day of a `present_days` row, or null if the day has no checkout.
DAILY_REVENUE_EXPR = "payments[day_in_month + 1].revenue"

_MONTH_EXPR = "trunc(metric_date, 'month') AS month"


def build_ledger(
    monthly_activity: DataFrame, payments: DataFrame, players: DataFrame
) -> DataFrame:
    """Build the ledger from `played_months` and `payment_days` rows, keeping only the accounts in `players`.

    If `players` has no first_purchase_date column, no account is classified as a customer.
    """
    day_exprs = (
        "dayofmonth(metric_date) AS paid_day",
        f"{masks.day_bit('metric_date')} AS days",
    )
    payment_entries = payments.selectExpr(
        "account_id", _MONTH_EXPR, *day_exprs, "revenue", "transactions"
    )
    return _build_ledger_from_entries(
        _build_session_entries(monthly_activity).unionByName(payment_entries), players
    )


def build_session_ledger(monthly_activity: DataFrame, players: DataFrame) -> DataFrame:
    """Build a ledger without payments, for jobs that read only the session log."""
    return _build_ledger_from_entries(_build_session_entries(monthly_activity), players)


def build_ledger_from_events(events: DataFrame, players: DataFrame) -> DataFrame:
    """Build the ledger from priced `Telemetry.events` when the two logs cannot be read separately, as in a micro-batch."""
    return _build_ledger_from_entries(build_ledger_entries(events), players)


def build_ledger_from_panel(panel: DataFrame, players: DataFrame) -> DataFrame:
    """Rebuild the ledger from a stored panel, so that measures can be computed without rescanning the raw logs."""
    payments = panel.filter("daily_transactions > 0").selectExpr(
        "metric_date",
        "account_id",
        "daily_revenue AS revenue",
        "daily_transactions AS transactions",
    )
    return build_ledger(
        played_months(panel.filter("is_active_today")), payments, players
    )


def build_ledger_entries(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate priced `Telemetry.events` into ledger entries, additionally grouping by `extra_keys`.

    Each account-month has one entry for its sessions (paid_day = 0) and one for each day of the month with
    a payment. An entry holds its `days` bitmask, revenue, transaction count and latest landed_on.
    """
    paid_day_expr = "IF(is_session, 0, dayofmonth(metric_date)) AS paid_day"
    revenue_expr = from_cents(f"sum({to_cents('amount')})")
    return events.groupBy(
        *exprs("account_id", _MONTH_EXPR, paid_day_expr, *extra_keys)
    ).agg(
        *exprs(
            f"bit_or({masks.day_bit('metric_date')}) AS days",
            f"{revenue_expr} AS revenue",
            "count(amount) AS transactions",
            "max(landed_on) AS landed_on",
        )
    )


def _build_session_entries(monthly_activity: DataFrame) -> DataFrame:
    payment_defaults = ("CAST(NULL AS DECIMAL(18, 2)) AS revenue", "0L AS transactions")
    return monthly_activity.selectExpr(
        "account_id", "month", "0 AS paid_day", "user_days AS days", *payment_defaults
    )


def _build_ledger_from_entries(entries: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate entries to one row per account and month, and join them to `players`.

    A single shuffle by account is reused by the aggregation, the join and all downstream window functions.
    """
    if "first_purchase_date" not in players.columns:
        players = players.selectExpr("*", "CAST(NULL AS DATE) AS first_purchase_date")
    monthly_aggs = exprs(
        "bit_or(days) AS present_days",
        "bit_or(IF(paid_day = 0, days, 0L)) AS user_days",
        "bit_or(IF(revenue > 0, days, 0L)) AS payer_days",
        from_cents(f"sum({to_cents('revenue')})") + " AS revenue",
        "map_from_entries(collect_list((paid_day, (revenue, transactions))) FILTER (WHERE paid_day > 0)) AS payments",
    )
    return (
        entries.repartition("account_id")
        .groupBy("account_id", "month")
        .agg(*monthly_aggs)
        .join(players, "account_id")
        .selectExpr(
            "*",
            f"{masks.bits_since_date('user_days', 'first_purchase_date')} AS customer_days",
        )
    )


def repartition_by_month(ledger: DataFrame, days_per_task: int) -> DataFrame:
    """Hash each month's accounts into dedicated partitions of at most roughly `days_per_task` account-days each.

    Adaptive query execution sizes partitions by compressed bytes, a poor estimate of the row count once the
    bitmasks are exploded into days. `ledger` is read twice, and one count per month is collected to the driver.
    """
    month_key = F.unix_date("month")
    required_partitions = F.ceil(
        F.sum(F.expr(masks.size("present_days"))) / days_per_task
    )
    partitions_per_month = sorted(
        ledger.groupBy(month_key).agg(required_partitions).collect()
    )
    if not partitions_per_month:
        return ledger
    months, partition_counts = map(list, zip(*partitions_per_month))
    *offsets, total_partitions = accumulate(partition_counts, initial=0)
    offset, partition_count = (
        F.map_from_arrays(F.lit(months), F.lit(values))[month_key]
        for values in (offsets, partition_counts)
    )
    return ledger.repartitionById(
        total_partitions,
        (offset + F.pmod(F.xxhash64("account_id"), partition_count)).cast("int"),
    )


def present_days(ledger: DataFrame) -> DataFrame:
    """Explode the ledger to one row per account and day with a session or a valid checkout."""
    return explode_days(ledger, "present_days")


def build_account_day_state(ledger: DataFrame) -> DataFrame:
    """Build the sparse panel: one row per player and day with a session or valid checkout, with revenue and segment flags."""
    return present_days(ledger).selectExpr(
        "metric_date",
        "account_id",
        "first_login_dt",
        "first_purchase_date",
        f"{to_money(DAILY_REVENUE_EXPR)} AS daily_revenue",
        "coalesce(payments[day_in_month + 1].transactions, 0L) AS daily_transactions",
        *(
            f"{masks.is_bit_set(segment.days, 'day_in_month')} AS {segment.today}"
            for segment in (USER, PAYER, CUSTOMER)
        ),
    )
