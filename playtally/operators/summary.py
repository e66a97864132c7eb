"""The summary table: the daily KPIs with period keys, retention rates and month-to-date totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import DAY, GRAINS, MONTH, Grain
from playtally.functions.expressions import safe_divide
from playtally.operators.calendars import PERIOD_KEY_EXPRS, add_running_totals
from playtally.operators.daily import active_column, prior_column, returning_column
from playtally.segments import CUSTOMER, PAYER, SEGMENTS, USER, Segment

MONTH_TO_DATE_COLUMNS = {
    "monthly_new_users": "new_users",
    "monthly_new_customers": "new_customers",
    "monthly_revenue": "daily_revenue",
}
_RATE_SEGMENT_ORDER = (USER, PAYER, CUSTOMER)


def rate_column(segment: Segment, grain: Grain) -> str:
    segment_prefix = "" if segment is USER else f"{segment.name}_"
    return f"{grain.letter}o{grain.letter}_{segment_prefix}retention"


RETENTION_RATE_EXPRS = {
    rate_column(segment, grain): safe_divide(
        returning_column(segment, grain), prior_column(segment, grain)
    )
    for segment in _RATE_SEGMENT_ORDER
    for grain in GRAINS
}


def add_retention_rates(daily_kpis: DataFrame) -> DataFrame:
    """Add the retention rate (returning / prior) for each segment and grain; null if there were no prior accounts."""
    return daily_kpis.selectExpr(
        "*",
        *(f"{rate_expr} AS {name}" for name, rate_expr in RETENTION_RATE_EXPRS.items()),
    )


def add_month_to_date_totals(daily_kpis: DataFrame) -> DataFrame:
    """Add month-to-date new users, new customers and revenue. New users are null until the month's first cohort."""
    with_totals = add_running_totals(daily_kpis, MONTH, MONTH_TO_DATE_COLUMNS)
    return with_totals.withColumn(
        "monthly_revenue", F.expr("CAST(monthly_revenue AS DECIMAL(18, 2))")
    )


def summary_kpis(daily_kpis: DataFrame) -> DataFrame:
    """Build the summary table in the column order dashboards expect: keys, primary daily KPIs, then other metrics."""
    primary_columns = [
        "new_users",
        "new_customers",
        "daily_revenue",
        "daily_transactions",
        *(active_column(segment, DAY) for segment in SEGMENTS),
        *(
            column_fn(segment, DAY)
            for segment in _RATE_SEGMENT_ORDER
            for column_fn in (prior_column, returning_column)
        ),
    ]
    other_columns = [
        column
        for column in daily_kpis.columns
        if column not in ("metric_date", *primary_columns)
    ]
    with_period_keys = daily_kpis.selectExpr(
        "metric_date",
        "metric_date AS metric_date_dt",
        *PERIOD_KEY_EXPRS,
        *primary_columns,
        *other_columns,
    )
    return add_month_to_date_totals(add_retention_rates(with_period_keys))
