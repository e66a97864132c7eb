"""Calendar utilities and helpers for tables with one row per day.

The size of these tables depends on the date range rather than log volume, so their window partitions stay small.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates
from playtally.functions.dates import DAY, MONTH, WEEK, Grain
from playtally.settings import ReportingWindow

PERIOD_KEY_EXPRS = (
    f"{WEEK.start('metric_date')} AS week_start",
    f"{MONTH.start('metric_date')} AS month_start",
)


def filter_to_window(df: DataFrame, column: str, window: ReportingWindow) -> DataFrame:
    """Filter to rows whose date or UTC timestamp falls within the window."""
    is_date = dict(df.dtypes)[column] == "date"
    return df.filter((dates.within if is_date else dates.clock_within)(column, window))


def pad_missing_periods(
    df: DataFrame,
    window: ReportingWindow,
    grain: Grain = DAY,
    column: str = "metric_date",
) -> DataFrame:
    """Append a null-filled row for each period in the window so that downstream aggregations include empty periods."""
    date_spine = df.sparkSession.sql(
        f"SELECT explode({grain.starts_in(window)}) AS {column}"
    )
    return df.unionByName(date_spine, allowMissingColumns=True)


def add_running_totals(
    daily: DataFrame, grain: Grain, totals: Mapping[str, str]
) -> DataFrame:
    """Add period-to-date running totals. `totals` maps each output column to its source column."""
    window_spec = f"PARTITION BY {grain.start('metric_date')} ORDER BY metric_date ROWS UNBOUNDED PRECEDING"
    return daily.withColumns(
        {
            output_col: F.expr(f"sum({source_col}) OVER ({window_spec})")
            for output_col, source_col in totals.items()
        }
    )


def to_running_totals(
    daily: DataFrame, grain: Grain, columns: Iterable[str]
) -> DataFrame:
    """Replace daily increments with their running totals within the period."""
    return (
        daily
        if grain is DAY
        else add_running_totals(daily, grain, {column: column for column in columns})
    )


def add_prior_period_totals(
    daily: DataFrame, grain: Grain, totals: Mapping[str, str]
) -> DataFrame:
    """Add prior-period totals, defaulting to 0. `totals` maps each output column to its source column.

    Each row is duplicated into the next period to avoid a self-join, which would compute `daily` twice.
    """
    period = grain.shift(grain.start("metric_date"), "periods_ahead")
    return (
        daily.selectExpr("*", "explode(array(0, 1)) AS periods_ahead")
        .selectExpr(
            "*",
            *(
                f"sum({source_col} * periods_ahead) OVER (PARTITION BY {period}) AS {output_col}"
                for output_col, source_col in totals.items()
            ),
        )
        .filter("periods_ahead = 0")
        .drop("periods_ahead")
    )
