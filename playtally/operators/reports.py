"""Report tables for the standard charts, derived from the summary or its monthly rollup."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import masks
from playtally.functions.dates import GRAINS, MONTH, literal
from playtally.functions.expressions import (
    sum_counts,
    count_where,
    explode_values,
    exprs,
    to_money,
    explode_rows,
    quoted,
    safe_divide,
)
from playtally.operators.daily import active_column
from playtally.operators.ledger import build_session_ledger
from playtally.operators.sessions import played_months
from playtally.operators.summary import rate_column
from playtally.segments import CUSTOMER, PAYER, SEGMENTS
from playtally.settings import RUN_RATE_FACTORS

MONTHLY_MEASURES = (
    "monthly_new_users",
    "monthly_new_customers",
    "monthly_payers",
    "monthly_active_users",
    "monthly_active_customers",
    "monthly_revenue",
)

_CUSTOMER_DENOMINATOR_EXPR = "greatest(monthly_active_customers, 1)"


def retention_series(summary: DataFrame) -> DataFrame:
    """Unpivot daily, weekly and monthly customer and payer retention to long format, preserving null rates."""
    unpivot_expr = explode_rows(
        {
            "segment": quoted(segment.name),
            "grain": quoted(grain.name),
            "retention": rate_column(segment, grain),
        }
        for segment in (CUSTOMER, PAYER)
        for grain in GRAINS
    )
    return summary.selectExpr("metric_date", unpivot_expr)


def compute_monthly_rollup(summary: DataFrame) -> DataFrame:
    """Roll up the summary to one row per month, taking the maximum of each month-to-date measure."""
    return summary.groupBy(F.expr("month_start AS month")).agg(
        *exprs(*(f"max({m}) AS {m}" for m in MONTHLY_MEASURES))
    )


def count_monthly_actives(ledger: DataFrame) -> DataFrame:
    """Compute the three segment counts of `compute_monthly_rollup` directly from the ledger, which is much cheaper."""
    return ledger.groupBy("month").agg(
        *exprs(
            *(
                f"{count_where(f'{segment.days} != 0')} AS {active_column(segment, MONTH)}"
                for segment in SEGMENTS
            )
        )
    )


def compute_monthly_funnel(ledger: DataFrame, new_users: DataFrame) -> DataFrame:
    """Compute the four `compute_monthly_rollup` counts that `conversion_report` needs, without exploding the ledger into days.

    As in the daily table, `new_users` are excluded for days on which no account has a session or valid checkout.
    """
    first_purchase_mask = f"IF({MONTH.start('first_purchase_date')} = month, {masks.day_bit('first_purchase_date')}, 0L)"
    masks_by_measure = {
        "monthly_new_customers": f"present_days & {first_purchase_mask}",
        "monthly_payers": "payer_days",
        "monthly_active_users": "user_days",
    }
    count_aggs = (
        f"{count_where(f'({mask}) != 0')} AS {name}"
        for name, mask in masks_by_measure.items()
    )
    monthly_counts = ledger.groupBy("month").agg(
        *exprs("bit_or(present_days) AS reported", *count_aggs)
    )
    is_reported = masks.is_bit_set("reported", "dayofmonth(metric_date) - 1")
    return (
        monthly_counts.join(
            new_users.selectExpr("*", f"{MONTH.start('metric_date')} AS month"),
            "month",
            "left",
        )
        .groupBy("month", *masks_by_measure)
        .agg(
            F.expr(f"sum(new_users) FILTER (WHERE {is_reported}) AS monthly_new_users")
        )
    )


def compute_latest_month_totals(
    sessions: DataFrame, revenue: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute the latest month's active customers and revenue, for `latest_arpmac` and `run_rate_grid`.

    The values match the last row of `compute_monthly_rollup`. The latest month cannot precede the last month in
    `revenue_by_day`, so older `filter_sessions_in_window` rows are dropped before any aggregation or shuffle.
    """
    cutoff = revenue.selectExpr(
        f"coalesce({MONTH.start('max(metric_date)')}, {literal(date.min)})::TIMESTAMP_NTZ"
    )
    recent_ledger = build_session_ledger(
        played_months(sessions.filter(F.col("session_start") >= cutoff.scalar())),
        players,
    )
    # Include the first active day in the running total: if revenue starts out negative, that day's zero can be the maximum.
    first_active_expr = f"min({masks.first_date('user_days')}) AS metric_date"
    customer_counts = recent_ledger.groupBy("month").agg(
        *exprs(first_active_expr, f"{count_where('customer_days != 0')} AS customers")
    )
    running_revenue_expr = "sum(coalesce(daily_revenue, 0)) OVER (PARTITION BY month ORDER BY metric_date) AS earned"
    monthly_aggs = (
        f"{sum_counts('customers')} AS monthly_active_customers",
        f"{to_money('max(earned)')} AS monthly_revenue",
    )
    return _select_latest_month(
        customer_counts.unionByName(revenue, allowMissingColumns=True)
        .withColumn("month", F.trunc("metric_date", "month"))
        .selectExpr("*", running_revenue_expr)
        .groupBy("month")
        .agg(*exprs(*monthly_aggs))
    )


def conversion_report(monthly_kpis: DataFrame) -> DataFrame:
    """Compute monthly conversion rates: new customers per new user, and payers per active user.

    Either rate may exceed 1: a new customer need not be a new user, and a payer need not have a session.
    """
    return monthly_kpis.selectExpr(
        "month",
        "monthly_new_users",
        "monthly_new_customers",
        "monthly_payers",
        "monthly_active_users",
        f"{safe_divide('monthly_new_customers', 'monthly_new_users')} AS period_first_time_conversion",
        f"{safe_divide('monthly_payers', 'monthly_active_users')} AS monthly_conversion",
    )


def cohort_conversion(summary: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Compute the share of each reported daily cohort that paid within its first `horizon_days` days."""
    converted_column = f"cohort_d{horizon_days}_converted"
    return summary.filter("cohort_size > 0").selectExpr(
        "metric_date AS cohort_date",
        "cohort_size",
        f"{converted_column} AS converted",
        f"{safe_divide(converted_column, 'cohort_size')} AS conversion",
    )


def customer_share(monthly_kpis: DataFrame) -> DataFrame:
    """Compute monthly active customers (mac) as a share of monthly active users (mau)."""
    return monthly_kpis.selectExpr(
        "month",
        "monthly_active_customers AS mac",
        "monthly_active_users AS mau",
        f"{safe_divide('monthly_active_customers', 'monthly_active_users')} AS customers_share",
    )


def purchase_rate(monthly_kpis: DataFrame) -> DataFrame:
    """Compute monthly payers per active customer, the complement of dormancy. The rate may exceed 1."""
    return monthly_kpis.selectExpr(
        "month",
        "monthly_payers",
        "monthly_active_customers AS mac",
        f"{safe_divide('monthly_payers', 'monthly_active_customers')} AS purchase_rate",
    )


def _select_latest_month(monthly_kpis: DataFrame) -> DataFrame:
    return monthly_kpis.orderBy(F.desc("month")).limit(1)


def latest_arpmac(monthly_kpis: DataFrame) -> DataFrame:
    """Compute average revenue per monthly active customer (arpmac) for the latest month, even if it is incomplete."""
    return _select_latest_month(monthly_kpis).selectExpr(
        "month",
        "monthly_active_customers AS mac",
        f"{safe_divide('monthly_revenue', _CUSTOMER_DENOMINATOR_EXPR)} AS arpmac",
    )


def run_rate_grid(
    monthly_kpis: DataFrame, factors: Sequence[float] = RUN_RATE_FACTORS
) -> DataFrame:
    """Project annual revenue with the latest month's customer count and revenue per customer each scaled by `factors`.

    Uses decimal arithmetic so that ties are represented exactly and round half to even.
    Customer counts that round to the same value are deduplicated.
    """
    decimal_factors = [f"{factor}BD" for factor in factors]
    scaled_customers = ", ".join(
        f"bigint(bround(monthly_active_customers * {factor}))"
        for factor in decimal_factors
    )
    scaled_arpmac = (
        to_money(
            f"bround(monthly_revenue * {factor} / {_CUSTOMER_DENOMINATOR_EXPR}, 2)"
        )
        for factor in decimal_factors
    )
    return (
        _select_latest_month(monthly_kpis)
        .selectExpr("*", f"explode(array_distinct(array({scaled_customers}))) AS mac")
        .selectExpr("mac", f"{explode_values(scaled_arpmac)} AS arpmac")
        .selectExpr("*", f"{to_money('mac * arpmac * 12')} AS annual_run_rate")
    )
