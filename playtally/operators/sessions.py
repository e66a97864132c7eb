"""From the session log, by far the largest input, to the days on which each account played."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData

from playtally.functions import dates, masks
from playtally.functions.expressions import exprs
from playtally.settings import ReportingWindow

_DAY_BIT_EXPR = masks.single_bit("day_in_month")


def filter_sessions_in_window(
    sessions: DataFrame, window: ReportingWindow
) -> DataFrame:
    """The sessions that have an account and start within the window, with their UTC day as metric_date."""
    return sessions.filter(
        f"account_id IS NOT NULL AND {dates.clock_within('session_start', window)}"
    ).selectExpr("*", "CAST(session_start AS DATE) AS metric_date")


def played_months(dated: DataFrame) -> DataFrame:
    """One row per account and month, with the mask of the days played as user_days.

    Every map task folds its sessions into masks before the shuffle. An account that floods the log
    therefore sends one row per task and month, like any other account.
    """
    return _group_by_account_month(dated).agg(
        *exprs(f"bit_or({_DAY_BIT_EXPR}) AS user_days")
    )


def _group_by_account_month(dated: DataFrame) -> GroupedData:
    """Stepping back to the first of the month, unlike `trunc`, needs no second calendar lookup per session."""
    placed = dated.selectExpr("*", "dayofmonth(metric_date) - 1 AS day_in_month")
    return placed.groupBy(
        *exprs("account_id", "date_sub(metric_date, day_in_month) AS month")
    )


def truncate_played_months(played: DataFrame, last_day: date) -> DataFrame:
    """`played_months` rows without the days after `last_day`."""
    later = masks.bits_since_date(
        "user_days", f"date_add({dates.literal(last_day)}, 1)"
    )
    return played.selectExpr(
        "account_id", "month", f"user_days ^ {later} AS user_days"
    ).filter("user_days != 0")


def build_played_months_snapshots(
    dated: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """`played_months` as a run on an earlier date saw them, and as they are now, from a single scan of the log."""
    then = dates.literal(run_date)
    seen = f"bit_or(IF(load_date <= {then} AND metric_date <= {then}, {_DAY_BIT_EXPR}, 0L)) AS seen"
    both = _group_by_account_month(dated).agg(
        *exprs(seen, f"bit_or({_DAY_BIT_EXPR}) AS known")
    )
    # Always true, but it keeps both masks in both branches, and identical branches share their shuffle.
    both = both.filter("seen <= known")
    earlier = both.filter("seen != 0").selectExpr(
        "account_id", "month", "seen AS user_days"
    )
    return earlier, both.selectExpr("account_id", "month", "known AS user_days")


def explode_days(months: DataFrame, mask: str) -> DataFrame:
    """One row per day in `mask`, with metric_date and the day's position in its month as `day_in_month`.

    This is a narrow step, so the rows stay partitioned as they were.
    """
    return (
        months.selectExpr("*", f"{masks.EXPLODE_MONTH_POSITIONS} AS day_in_month")
        .filter(masks.is_bit_set(mask, "day_in_month"))
        .selectExpr("*", "date_add(month, day_in_month) AS metric_date")
    )


def active_days(played: DataFrame) -> DataFrame:
    """The distinct (metric_date, account_id) pairs behind the rows of `played_months`."""
    return explode_days(played, "user_days").selectExpr("metric_date", "account_id")
