"""Forecasts of daily KPIs and player lifecycle segments."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from playtally.functions import dates
from playtally.functions.expressions import (
    sum_counts,
    explode_rows,
    quoted,
    safe_divide,
)
from playtally.operators.lifecycle import LIFECYCLE_STATES
from playtally.operators.monitoring import build_daily_series
from playtally.settings import ReportingWindow

FORECAST_MEASURES = ("daily_active_users", "daily_active_customers", "daily_revenue")
FORECAST_DAYS = 28
PROJECTED_MEASURES = (
    "monthly_active_users",
    "monthly_active_customers",
    "monthly_payers",
    "monthly_revenue",
)


def forecast_kpis(
    daily_kpis: DataFrame,
    window: ReportingWindow,
    origin: date,
    days: int = FORECAST_DAYS,
    measures: Sequence[str] = FORECAST_MEASURES,
) -> DataFrame:
    """Forecast the `days` after `origin` from the history up to it, alongside actuals and a seasonal naive forecast.

    A game's KPIs spike with each content update and then decay to a baseline, estimated as the lower quartile of
    the last eight weeks. The forecast is (baseline + decay factor * last week's excess over the baseline) * weekday
    factor. The decay factor for each horizon is fitted over all earlier origins by least absolute error, so
    unpredictable updates do not inflate it. `actual` is null beyond the window.
    """
    series = build_daily_series(
        daily_kpis, window.ending(origin + timedelta(days=days)), measures
    ).selectExpr(
        "metric_date",
        "measure",
        f"IF(metric_date <= {dates.literal(window.end)}, double(observed), NULL) AS actual",
        f"IF(metric_date <= {dates.literal(origin)}, double(observed), NULL) AS known",
    )
    forecast_expr = (
        "greatest((usual + share_left * excess) * weekday_factor, 0D) AS forecast"
    )
    return (
        series.transform(_add_weekday_seasonality)
        .transform(_expand_forecast_origins, days)
        .transform(_add_decay_factor)
        .filter(f"origin = {dates.literal(origin)}")
        .selectExpr("metric_date", "measure", "actual", "naive", forecast_expr)
    )


def _add_weekday_seasonality(series: DataFrame) -> DataFrame:
    """Add `weekday_factor` (weekday mean / overall mean of known values) and `naive` (the weekday's last known value)."""
    weekday_window = "PARTITION BY measure, weekday(metric_date)"
    factor_expr = safe_divide(
        f"avg(known) OVER ({weekday_window})", "avg(known) OVER (PARTITION BY measure)"
    )
    return series.selectExpr(
        "*",
        f"coalesce({factor_expr}, 1D) AS weekday_factor",
        f"coalesce(last(known, true) OVER ({weekday_window} ORDER BY metric_date), 0D) AS naive",
    )


def _expand_forecast_origins(series: DataFrame, days: int) -> DataFrame:
    """Explode each day into one row per `origin` up to `days` earlier, with its baseline (`usual`) and `excess`."""
    date_window = "PARTITION BY measure ORDER BY metric_date"
    lookback_window = f"{date_window} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING"
    origins_expr = f"collect_list((metric_date AS origin, usual, last_week - usual AS excess)) OVER ({lookback_window})"
    return (
        series.selectExpr(
            "*", f"avg(known) OVER ({date_window} ROWS 6 PRECEDING) AS last_week"
        )
        .selectExpr(
            "*",
            f"percentile(last_week, 0.25) OVER ({date_window} ROWS 55 PRECEDING) AS usual",
        )
        .selectExpr(*series.columns, f"{origins_expr} AS origins")
        .selectExpr(*series.columns, "inline(origins)")
    )


def _add_decay_factor(pairs: DataFrame) -> DataFrame:
    """Add `share_left`, the fraction of the excess (0 to 1) that typically remains at each forecast horizon.

    The least-absolute-error slope with no intercept is the median of the ratios, weighted by their denominators.
    """
    observed_excess = f"{safe_divide('known', 'weekday_factor')} - usual"
    horizon_window = "PARTITION BY measure, datediff(metric_date, origin)"
    decay_expr = f"percentile({safe_divide(observed_excess, 'excess')}, 0.5, bigint(abs(excess) * 100)) OVER ({horizon_window})"
    return pairs.selectExpr(
        "*", f"least(greatest(coalesce({decay_expr}, 1D), 0D), 1D) AS share_left"
    )


def project_month_end(
    summary: DataFrame,
    window: ReportingWindow,
    measures: Sequence[str] = PROJECTED_MEASURES,
    lookback_months: int = 6,
) -> DataFrame:
    """Return the month-to-date value (`so_far`) and the `projected` and `actual` monthly totals per day and measure.

    The projection applies the median growth from the same day of the month to month end over the previous
    `lookback_months` months, and is null if there is no such history. A month that starts before the window is
    excluded; one that ends after it has a null `actual`.
    """
    end_date = dates.literal(window.end)
    unpivot_expr = explode_rows(
        {"measure": quoted(measure), "so_far": f"double({measure})"}
        for measure in measures
    )
    month_end_value = (
        "max_by(so_far, metric_date) OVER (PARTITION BY measure, month_start)"
    )
    day_of_month_window = (
        "PARTITION BY measure, dayofmonth(metric_date) ORDER BY metric_date"
    )
    lookback_window = f"{day_of_month_window} ROWS BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING"
    median_growth = (
        f"percentile({safe_divide('actual', 'so_far')}, 0.5) OVER ({lookback_window})"
    )
    projected_expr = f"so_far * IF(metric_date = last_day(metric_date), 1D, {median_growth}) AS projected"
    return (
        summary.filter(
            f"month_start >= {dates.literal(window.start)} AND metric_date <= {end_date}"
        )
        .selectExpr("metric_date", "month_start", unpivot_expr)
        .selectExpr(
            "*",
            f"IF(last_day(metric_date) <= {end_date}, {month_end_value}, NULL) AS actual",
        )
        .selectExpr("metric_date", "measure", "so_far", projected_expr, "actual")
    )


def last_complete_month(window: ReportingWindow) -> date:
    first_incomplete_month = (window.end + timedelta(days=1)).replace(day=1)
    return (first_incomplete_month - timedelta(days=1)).replace(day=1)


def forecast_segments(
    transitions: DataFrame, from_month: date, months: int = 12
) -> DataFrame:
    """Project segment sizes from `from_month` with a Markov chain.

    Transition probabilities are estimated from `compute_segment_transitions` rows up to that month. No new players
    are added, and a state with no observed outgoing transitions is treated as absorbing.
    """

    def sql_array(items: Iterable[str]) -> str:
        return f"array({', '.join(items)})"

    def transition_probability(source: str, target: str) -> str:
        source_filter = f"from_state = '{source}'"
        observed_rate = safe_divide(
            sum_counts("players", f"{source_filter} AND to_state = '{target}'"),
            sum_counts("players", source_filter),
        )
        return f"coalesce({observed_rate}, {int(source == target)}D)"

    start_month = dates.literal(from_month)
    initial_counts = sql_array(
        f"double({sum_counts('players', f'month = {start_month} AND to_state = {state!r}')})"
        for state in LIFECYCLE_STATES
    )
    states = sql_array(map(quoted, LIFECYCLE_STATES))
    transition_matrix = sql_array(
        sql_array(transition_probability(source, target) for source in LIFECYCLE_STATES)
        for target in LIFECYCLE_STATES
    )
    dot_product = " + ".join(
        f"players[{index}] * chances[{index}]" for index in range(len(LIFECYCLE_STATES))
    )
    return (
        transitions.filter(f"month <= {start_month}")
        .selectExpr(f"{initial_counts} AS opening", f"{transition_matrix} AS inflows")
        .selectExpr("*", f"explode(sequence(0, {months})) AS months_ahead")
        .selectExpr(
            "months_ahead",
            "aggregate(array_repeat(0, months_ahead), opening,"
            f" (players, step) -> transform(inflows, chances -> {dot_product})) AS projected",
        )
        .selectExpr(
            "months_ahead",
            f"explode(map_from_arrays({states}, projected)) AS (state, expected_players)",
        )
    )
