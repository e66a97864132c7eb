"""Approximate distinct counts from mergeable sketches, and other metrics that tolerate approximation.

Distinct counts use Theta sketches, which retain the smallest account id hashes. They are exact up to
2 ** SKETCH_LG_NOM_ENTRIES accounts, support intersection, and produce the same union regardless of row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates, masks
from playtally.functions.dates import MONTH
from playtally.functions.expressions import exprs, explode_rows, quoted, safe_divide
from playtally.operators.sessions import explode_days
from playtally.segments import SEGMENTS
from playtally.settings import ReportingWindow

# Limits each sketch to about 32 KB, with a relative standard error of 1.6%.
SKETCH_LG_NOM_ENTRIES = 12

# Maximum number of input partitions whose daily sketches are merged into one partial sketch.
MERGE_FAN_IN = 256

ROLLUP_GRAINS = ("day", "week", "month", "quarter", "year")

_SKETCH_AGG_EXPR = f"theta_sketch_agg(account_id, {SKETCH_LG_NOM_ENTRIES})"
_SKETCH_UNION_EXPR = f"theta_union_agg(sketch, {SKETCH_LG_NOM_ENTRIES})"


def build_daily_sketches(ledger: DataFrame) -> DataFrame:
    """Return (segment, metric_date, sketch) for each day on which the segment is non-empty.

    Rows are grouped by month, with one sketch per day, because a task holding sketches for more than 128 groups
    falls back to sort-based aggregation. Month has low cardinality, so sketches are merged in two stages: first within
    buckets of adjacent partitions, then by day. Bucket assignment does not affect the result.
    """
    segments_expr = explode_rows(
        {"segment": quoted(segment.name), "days": segment.days} for segment in SEGMENTS
    )
    daily_sketch_exprs = ", ".join(
        f"{_SKETCH_AGG_EXPR} FILTER (WHERE {masks.is_bit_set('days', day)})"
        for day in range(31)
    )
    sketches_by_month = (
        ledger.selectExpr("account_id", "month", segments_expr)
        .filter("days != 0")
        .selectExpr("*", f"spark_partition_id() DIV {MERGE_FAN_IN} AS neighbourhood")
        .groupBy("segment", "month", "neighbourhood")
        .agg(*exprs("bit_or(days) AS days", f"array({daily_sketch_exprs}) AS sketches"))
    )
    partial_sketches = explode_days(sketches_by_month, "days").selectExpr(
        "segment", "metric_date", "sketches[day_in_month] AS sketch"
    )
    return partial_sketches.groupBy("segment", "metric_date").agg(
        F.expr(f"{_SKETCH_UNION_EXPR} AS sketch")
    )


def estimate_period_actives(
    sketches: DataFrame, grains: Sequence[str] = ROLLUP_GRAINS
) -> DataFrame:
    """Estimate distinct accounts per segment and calendar period using only `build_daily_sketches` output."""
    periods_expr = explode_rows(
        {
            "grain": quoted(grain),
            "period_start": (
                "metric_date" if grain == "day" else f"trunc(metric_date, '{grain}')"
            ),
        }
        for grain in grains
    )
    return (
        sketches.selectExpr("segment", "sketch", periods_expr)
        .groupBy("segment", "grain", "period_start")
        .agg(F.expr(f"theta_sketch_estimate({_SKETCH_UNION_EXPR}) AS actives"))
    )


def estimate_month_overlap(played: DataFrame, window: ReportingWindow) -> DataFrame:
    """Estimate the accounts active in both a base month and each later month, from `played_months` output."""
    monthly_sketches = played.groupBy("month").agg(
        F.expr(f"{_SKETCH_AGG_EXPR} AS sketch")
    )
    base_months = monthly_sketches.selectExpr(
        "month AS base_month",
        "sketch AS base",
        "theta_sketch_estimate(sketch) AS base_users",
        f"explode(sequence(month, {dates.literal(window.end)}, INTERVAL 1 MONTH)) AS month",
    )
    return (
        base_months.filter("month > base_month")
        .join(monthly_sketches, "month")
        .selectExpr(
            "base_month",
            "month AS later_month",
            "base_users",
            "least(theta_sketch_estimate(theta_intersection(base, sketch)), base_users) AS shared_users",
        )
        .selectExpr("*", f"{safe_divide('shared_users', 'base_users')} AS retention")
    )


def estimate_spend_quantiles(
    spend: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate monthly spend percentiles. Each is an observed value with a rank error of at most 1 / `accuracy`."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        spend.groupBy("month")
        .agg(
            *exprs(
                "count(*) AS payers",
                f"percentile_approx(revenue, array({fractions}), {accuracy}) AS spends",
            )
        )
        .selectExpr(
            "month",
            explode_rows(
                {
                    "percentile": percentile,
                    "payers": "payers",
                    "spend": f"spends[{index}]",
                }
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_top_accounts_by_sessions(sessions: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top accounts by `filter_sessions_in_window` row count, with the monthly total.

    An estimate would suffice, but a frequent-items sketch returns only accounts above its error threshold, which
    may be fewer than `places`. Counts are partially aggregated before the shuffle and each task emits only its
    local top N, so the exact computation is equally robust to skew.
    """
    counts = sessions.groupBy(
        F.expr(f"{MONTH.start('metric_date')} AS month"), "account_id"
    ).agg(F.expr("count(*) AS account_sessions"))
    window_spec = "PARTITION BY month ORDER BY account_sessions DESC, account_id"
    ranked = counts.selectExpr(
        "month",
        f"row_number() OVER ({window_spec}) AS place",
        "account_id",
        "account_sessions",
    )
    monthly_totals = counts.groupBy("month").agg(
        F.expr("sum(account_sessions) AS month_sessions")
    )
    return ranked.filter(f"place <= {places}").join(monthly_totals, "month")
