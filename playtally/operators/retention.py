"""Calendar-based retention metrics. Churned players remain in the denominator."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates, masks
from playtally.functions.dates import GRAINS, WEEK
from playtally.functions.expressions import (
    sum_counts,
    count_where,
    exprs,
    to_money,
    explode_rows,
    quoted,
    safe_divide,
)
from playtally.operators import timeline as tl
from playtally.operators.calendars import pad_missing_periods
from playtally.operators.daily import (
    Basis,
    prior_column,
    count_returning_accounts,
    returning_column,
)
from playtally.operators.ledger import DAILY_REVENUE_EXPR
from playtally.operators.sessions import explode_days
from playtally.segments import SEGMENTS
from playtally.settings import HORIZONS, ReportingWindow


def compute_calendar_retention(ledger: DataFrame) -> DataFrame:
    """Compute period-to-date retention of all prior-period accounts, per day, segment and grain."""
    unpivot_expr = explode_rows(
        {
            "segment": quoted(segment.name),
            "grain": quoted(grain.name),
            "prior_accounts": prior_column(segment, grain),
            "returning_accounts": returning_column(segment, grain),
        }
        for segment in SEGMENTS
        for grain in GRAINS
    )
    return (
        count_returning_accounts(ledger, *GRAINS, basis=Basis.CALENDAR)
        .selectExpr("metric_date", unpivot_expr)
        .selectExpr(
            "*", f"{safe_divide('returning_accounts', 'prior_accounts')} AS retention"
        )
    )


def count_trailing_actives(
    ledger: DataFrame, window: ReportingWindow, frame_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct accounts per segment over trailing frames, for each day of the reporting window.

    `stickiness` is the active count of the shortest frame divided by that of the longest, e.g. DAU/MAU.
    """
    unpivot_expr = explode_rows(
        {"segment": quoted(segment.name), "days": segment.days} for segment in SEGMENTS
    )
    account_months = ledger.selectExpr("account_id", "month", unpivot_expr).filter(
        "days != 0"
    )
    segment_counts_expr = explode_rows(
        {
            "segment": quoted(segment.name),
            **{
                f"actives_{n}d": sum_counts(
                    "accounts", f"segment = '{segment.name}' AND idle < {n}"
                )
                for n in frame_sizes
            },
        }
        for segment in SEGMENTS
    )
    return (
        _count_accounts_by_idle_days(
            account_months, window, max(frame_sizes), "segment"
        )
        .groupBy("metric_date")
        .agg(F.expr(segment_counts_expr))
        .selectExpr(
            "*",
            f"{safe_divide(f'actives_{min(frame_sizes)}d', f'actives_{max(frame_sizes)}d')} AS stickiness",
        )
    )


def count_trailing_users(
    monthly_activity: DataFrame,
    window: ReportingWindow,
    frame_sizes: Sequence[int] = (7, 30, 60, 90),
) -> DataFrame:
    """Count exact trailing active users from `played_months` rows, as (metric_date, frame_days, active_users)."""
    frame_counts_expr = explode_rows(
        {"frame_days": n, "active_users": sum_counts("accounts", f"idle < {n}")}
        for n in frame_sizes
    )
    account_months = monthly_activity.withColumnRenamed("user_days", "days")
    return (
        _count_accounts_by_idle_days(account_months, window, max(frame_sizes))
        .groupBy("metric_date")
        .agg(F.expr(frame_counts_expr))
    )


def _count_accounts_by_idle_days(
    account_months: DataFrame,
    window: ReportingWindow,
    max_frame_days: int,
    *group_keys: str,
) -> DataFrame:
    """For each day of the window, return partial counts of `accounts` last active in the `days` mask `idle` days ago.

    `reach` is the number of days until the account's next active day, capped at `max_frame_days`. Rows are
    pre-aggregated by `reach` before being exploded into dates, so the cost per account is independent of frame size.
    """
    next_active_date_expr = f"lead({masks.first_date('days')}) OVER (PARTITION BY {', '.join(['account_id', *group_keys])} ORDER BY month)"
    later_days_mask = masks.bits_from("days", "day_in_month + 1")
    days_until_next_expr = (
        f"coalesce({masks.first(later_days_mask)} + 1, datediff(resumed, metric_date))"
    )
    idle_counts = (
        explode_days(
            account_months.selectExpr("*", f"{next_active_date_expr} AS resumed"),
            "days",
        )
        .groupBy(
            *group_keys,
            "metric_date",
            F.expr(f"least({days_until_next_expr}, {max_frame_days}) AS reach"),
        )
        .agg(F.expr("count(*) AS accounts"))
        .selectExpr("*", "explode(sequence(0, reach - 1)) AS idle")
        .selectExpr(
            *group_keys,
            "date_add(metric_date, idle) AS metric_date",
            "idle",
            "accounts",
        )
    )
    return pad_missing_periods(
        idle_counts.filter(dates.within("metric_date", window)), window
    )


def compute_cohort_day_retention(
    cohort_members: DataFrame,
    monthly_activity: DataFrame,
    window: ReportingWindow,
    offsets: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute day-N retention (active exactly N days after first login) and rolling retention (day N or later).

    Results are per daily cohort. `monthly_activity` holds `played_months` rows. Offsets that fall after the end
    of the window are excluded.
    """

    def is_active_on_day_expr(offset: int) -> str:
        bit_position = f"datediff(cohort_date, month) + {offset}"
        return f"{bit_position} BETWEEN 0 AND 30 AND {masks.is_bit_set('user_days', bit_position)}"

    account_activity = (
        cohort_members.join(monthly_activity, "account_id", "left")
        .groupBy("account_id", "cohort_date")
        .agg(
            *exprs(
                f"max(datediff({masks.last_date('user_days')}, cohort_date)) AS last_offset",
                *(
                    f"bool_or({is_active_on_day_expr(n)}) AS plays_on_{n}"
                    for n in offsets
                ),
            )
        )
    )
    offset_counts_expr = explode_rows(
        {
            "day_offset": n,
            "cohort_size": "count(*)",
            "retained": count_where(f"plays_on_{n}"),
            "still_playing": count_where(f"last_offset >= {n}"),
        }
        for n in offsets
    )
    return (
        account_activity.groupBy("cohort_date")
        .agg(F.expr(offset_counts_expr))
        .filter(f"date_add(cohort_date, day_offset) <= {dates.literal(window.end)}")
        .selectExpr(
            "*",
            f"{safe_divide('retained', 'cohort_size')} AS retention",
            f"{safe_divide('still_playing', 'cohort_size')} AS rolling_retention",
        )
    )


def compute_cohort_retention_matrix(
    cohort_members: DataFrame, ledger: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute the weekly cohort retention matrix: users, payers and revenue by weeks since first login.

    Days before an account's first login are ignored, and weeks without activity are reported as zeros.
    """
    ledger_since_login = ledger.filter(
        dates.within("first_login_dt", window)
    ).withColumns(
        {
            mask_col: F.expr(masks.bits_since_date(mask_col, "first_login_dt"))
            for mask_col in ("present_days", "user_days", "payer_days")
        }
    )
    weekly_activity = (
        tl.build_timeline(ledger_since_login)
        .groupBy(
            *exprs(
                f"{WEEK.start('first_login_dt')} AS cohort_week",
                f"{tl.period_start(WEEK)} AS week",
            )
        )
        .agg(
            *exprs(
                f"{count_where(tl.is_first_in_period_expr('user', WEEK))} AS active_users",
                f"{count_where(tl.is_first_in_period_expr('payer', WEEK))} AS payers",
                f"sum({DAILY_REVENUE_EXPR}) AS revenue",
            )
        )
    )
    cohort_week_grid = (
        cohort_members.groupBy(F.expr(f"{WEEK.start('cohort_date')} AS cohort_week"))
        .agg(F.expr("count(*) AS cohort_size"))
        .selectExpr(
            "*",
            f"posexplode(sequence(cohort_week, {dates.literal(window.end)}, INTERVAL 7 DAYS)) AS (week_offset, week)",
        )
    )
    return cohort_week_grid.join(
        weekly_activity, ["cohort_week", "week"], "left"
    ).selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "coalesce(active_users, 0) AS active_users",
        "coalesce(payers, 0) AS payers",
        f"{to_money('revenue')} AS revenue",
        f"{safe_divide('coalesce(active_users, 0)', 'cohort_size')} AS retention",
    )
