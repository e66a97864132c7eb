"""Daily KPI monitoring: anomaly detection and restatements of published values."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from playtally.functions import dates
from playtally.functions.expressions import (
    exprs,
    to_money,
    money_sum,
    explode_rows,
    quoted,
)
from playtally.operators.calendars import pad_missing_periods
from playtally.settings import ReportingWindow

MONITORED_MEASURES = ("daily_active_users", "daily_payers", "daily_revenue")
RESTATED_MEASURES = (
    *MONITORED_MEASURES,
    "monthly_active_users",
    "weekly_regulars",
    "monthly_regulars",
    "cohort_d30_revenue",
)


def build_daily_series(
    kpis: DataFrame, window: ReportingWindow, measures: Sequence[str]
) -> DataFrame:
    """Unpivot `kpis` to (metric_date, measure, observed) for every day of the window, filling missing days with zero."""
    # Filter on calendar membership. A date predicate would be pushed down into only some of the plan branches
    # that `kpis` is built from, and they would no longer share their scans.
    padded_kpis = (
        pad_missing_periods(kpis.selectExpr("*", "true AS is_reported"), window)
        .groupBy("metric_date")
        .agg(
            *exprs(
                "bool_or(is_reported IS NULL) AS in_calendar",
                *(f"{money_sum(m)} AS {m}" for m in measures),
            )
        )
    )
    unpivot_expr = explode_rows(
        {"measure": quoted(measure), "observed": measure} for measure in measures
    )
    return padded_kpis.filter("in_calendar").selectExpr("metric_date", unpivot_expr)


def detect_kpi_anomalies(
    kpis: DataFrame,
    window: ReportingWindow,
    measures: Sequence[str] = MONITORED_MEASURES,
    lookback_weeks: int = 8,
    mad_threshold: int = 5,
) -> DataFrame:
    """Flag anomalies by comparing each day with the median of the same weekday over the preceding `lookback_weeks`.

    A day is an anomaly if it differs from that baseline by more than `mad_threshold` median absolute deviations
    and also by more than half the baseline. Medians keep a single outage from distorting later baselines.
    """

    def median_expr(array_expr: str) -> str:
        middle_sum = " + ".join(
            f"sort_array({array_expr})[{index}]"
            for index in ((lookback_weeks - 1) // 2, lookback_weeks // 2)
        )
        return f"CAST(({middle_sum}) / 2 AS DECIMAL(20, 4))"

    weekday_spec = "PARTITION BY measure, weekday(metric_date) ORDER BY metric_date"
    lookback_spec = (
        f"{weekday_spec} ROWS BETWEEN {lookback_weeks} PRECEDING AND 1 PRECEDING"
    )
    return (
        build_daily_series(kpis, window, measures)
        .selectExpr("*", f"collect_list(observed) OVER ({lookback_spec}) AS earlier")
        .filter(
            f"metric_date >= {dates.literal(window.start + timedelta(weeks=lookback_weeks))}"
        )
        .selectExpr("*", f"{median_expr('earlier')} AS baseline")
        .selectExpr(
            "*",
            f"{median_expr('transform(earlier, value -> abs(value - baseline))')} AS deviation",
        )
        .selectExpr(
            "metric_date",
            "measure",
            "CAST(observed AS DECIMAL(20, 4)) AS observed",
            "baseline",
            "deviation",
            f"abs(observed - baseline) > greatest({mad_threshold} * deviation, abs(baseline) / 2) AS is_anomaly",
        )
    )


def kpi_restatement(
    early_kpis: DataFrame,
    final_kpis: DataFrame,
    published_through: date,
    measures: Sequence[str] = RESTATED_MEASURES,
) -> DataFrame:
    """Return the values up to `published_through` that differ between two runs of `daily_kpis`.

    Nulls and missing days are treated as zero.
    """
    was_published = f"metric_date <= {dates.literal(published_through)}"
    unpivot_expr = explode_rows(
        {"measure": quoted(m), "value": to_money(f"IF({was_published}, {m}, 0)")}
        for m in measures
    )
    combined_runs = early_kpis.selectExpr(
        "metric_date", unpivot_expr, "false AS is_final"
    ).unionByName(
        final_kpis.selectExpr("metric_date", unpivot_expr, "true AS is_final")
    )
    return (
        combined_runs.groupBy("metric_date", "measure")
        .agg(
            *exprs(
                f"{money_sum('value', 'NOT is_final')} AS early_value",
                f"{money_sum('value', 'is_final')} AS final_value",
            )
        )
        .filter("early_value != final_value")
        .selectExpr("*", f"{to_money('final_value - early_value')} AS difference")
    )
