"""Player lifecycle metrics: growth accounting, segment transitions, streaks, reactivation and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import dates, masks
from playtally.functions.dates import DAY, MONTH, PERIOD_GRAINS, WEEK
from playtally.functions.expressions import (
    sum_counts,
    count_where,
    exprs,
    explode_rows,
    quoted,
    safe_divide,
)
from playtally.operators import timeline as tl
from playtally.operators.calendars import pad_missing_periods
from playtally.operators.daily import (
    Basis,
    count_accounts_by_day,
    is_rolling_regular_expr,
)
from playtally.operators.sessions import explode_days
from playtally.segments import CUSTOMER, PAYER, SEGMENTS, USER
from playtally.settings import REGULAR_RULES, RegularRules, ReportingWindow

# A player's state in a month is the first matching segment in this order.
_SEGMENTS_BY_PRIORITY = (PAYER, CUSTOMER, USER)
LIFECYCLE_STATES = (*(segment.name for segment in _SEGMENTS_BY_PRIORITY), "lapsed")

# A player who has been inactive for this many days at the end of the window is considered churned.
CHURN_INACTIVITY_DAYS = 30

_ACCOUNT_WINDOW_SPEC = "PARTITION BY account_id ORDER BY month"
_PRIOR_MONTHS_WINDOW_SPEC = (
    f"{_ACCOUNT_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
# The previous active date for an account-day row. Requires played_before, the last active date in earlier months.
_LAST_PLAYED_EXPR = f"coalesce({masks.last_date(masks.before('user_days', 'day_in_month'))}, played_before)"


def growth_accounting(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    """Split weekly and monthly active accounts into first seen, retained and resurrected, and count churned accounts.

    "First seen" is based on the ledger alone, not on lifetime dates. Empty periods are included.
    """
    unpivot_expr = explode_rows(
        {
            "segment": quoted(segment.name),
            "grain": quoted(grain.name),
            "first_period": grain.start(dates.literal(window.start)),
            "this_period": grain.start("metric_date"),
            "next_period": grain.shift(grain.start("metric_date"), 1),
            "debuts": f"{segment.name}_debuts",
            "entered": f"{segment.name}_{grain.name}_entered",
            "kept": f"{segment.name}_{grain.name}_kept",
        }
        for segment in SEGMENTS
        for grain in PERIOD_GRAINS
    )
    actives, first_seen, retained = (
        sum_counts(column, "ahead = 0") for column in ("entered", "debuts", "kept")
    )
    growth_aggs = exprs(
        f"{actives} AS actives",
        f"{first_seen} AS first_seen",
        f"{retained} AS retained",
        f"{actives} - {first_seen} - {retained} AS resurrected",
        f"{sum_counts('entered', 'ahead = 1')} - {retained} AS churned",
    )
    return (
        pad_missing_periods(_count_new_and_retained_entrants(ledger), window)
        .selectExpr(unpivot_expr)
        # Count each day's entrants twice: in their own period, and as the next period's baseline for churn.
        .selectExpr(
            "*", "posexplode(array(this_period, next_period)) AS (ahead, period_start)"
        )
        .filter(f"period_start BETWEEN first_period AND {dates.literal(window.end)}")
        .groupBy("segment", "grain", "period_start")
        .agg(*growth_aggs)
    )


def _count_new_and_retained_entrants(ledger: DataFrame) -> DataFrame:
    """Count first-seen accounts, entrants and retained entrants per day and segment.

    An account is an entrant on its first day in the segment each week or month. It is retained if it was also
    in the segment in the prior period.
    """
    cumulative_spec = "PARTITION BY account_id ORDER BY month ROWS UNBOUNDED PRECEDING"
    first_seen_exprs = (
        f"min({masks.first_date(s.days)}) OVER ({cumulative_spec}) AS {s.name}_debut"
        for s in SEGMENTS
    )
    conditions = {}
    for segment in SEGMENTS:
        conditions[f"{segment.name}_debuts"] = f"metric_date = {segment.name}_debut"
        for grain in PERIOD_GRAINS:
            is_entrant = tl.is_first_in_period_expr(segment.name, grain)
            conditions[f"{segment.name}_{grain.name}_entered"] = is_entrant
            conditions[f"{segment.name}_{grain.name}_kept"] = (
                f"{is_entrant} AND {tl.in_prior_period_expr(segment, grain)}"
            )
    return count_accounts_by_day(
        tl.build_timeline(ledger.selectExpr("*", *first_seen_exprs)), conditions
    )


def compute_segment_transitions(
    ledger: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Count month-to-month transitions between `LIFECYCLE_STATES`, starting at each player's first non-lapsed month.

    Lapsed months are never materialized per account. Transitions from one non-lapsed month to the next are
    aggregated first, and only those counts are exploded across the months in between.
    """
    first_month, last_month = (
        MONTH.start(dates.literal(day)) for day in (window.start, window.end)
    )
    state_cases = " ".join(
        f"WHEN {segment.days} != 0 THEN '{segment.name}'"
        for segment in _SEGMENTS_BY_PRIORITY
    )
    account_spec = "PARTITION BY account_id ORDER BY month"
    transitions = (
        ledger.selectExpr("account_id", "month", f"CASE {state_cases} END AS state")
        .filter(f"state IS NOT NULL AND month BETWEEN {first_month} AND {last_month}")
        .selectExpr(
            "month AS left_month",
            "state AS left_state",
            f"lead(month) OVER ({account_spec}) AS next_month",
            f"lead(state) OVER ({account_spec}) AS next_state",
        )
        .filter(f"left_month < {last_month}")
    )
    months_between = f"sequence(add_months(left_month, 1), coalesce(next_month, {last_month}), INTERVAL 1 MONTH)"
    return (
        transitions.groupBy(*transitions.columns)
        .agg(F.expr("count(*) AS players"))
        .selectExpr("*", f"posexplode({months_between}) AS (months_away, month)")
        .groupBy(
            *exprs(
                "month",
                "IF(months_away = 0, left_state, 'lapsed') AS from_state",
                "IF(month = next_month, next_state, 'lapsed') AS to_state",
            )
        )
        .agg(F.expr("sum(players) AS players"))
        .selectExpr(
            "*",
            f"{safe_divide('players', 'sum(players) OVER (PARTITION BY month, from_state)')} AS share",
        )
    )


def compute_activity_streaks(
    monthly_activity: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Summarize each account's streaks of consecutive active days and its longest gap, from `played_months` rows."""
    longest_then_earliest = "(streak << 32) - unix_date(streak_start)"
    streak_aggs = exprs(
        "sum(datediff(run_end, run_start) + 1) AS active_days",
        f"{count_where('run_start = streak_start')} AS streaks",
        "max(streak) AS longest_streak",
        f"max_by(streak_start, {longest_then_earliest}) AS longest_start",
        f"max(IF(run_end = {dates.literal(window.end)}, streak, 0)) AS current_streak",
        "bigint(coalesce(max(pause), 0)) AS longest_break",
    )
    runs = _runs(monthly_activity).selectExpr(
        "*", "bigint(datediff(run_end, streak_start) + 1) AS streak"
    )
    return runs.groupBy("account_id").agg(*streak_aggs)


def _runs(monthly_activity: DataFrame) -> DataFrame:
    """Return (account_id, run_start, run_end, pause, streak_start) for each run of active days within a month.

    `pause` is the number of inactive days before the run. If it is 0, the run continues a streak from an earlier month.
    """
    streak_starts_mask = "run_starts & ~IF(played_before = date_sub(month, 1), 1L, 0L)"
    account_months = monthly_activity.selectExpr(
        "*",
        "user_days & ~(user_days << 1) AS run_starts",
        f"lag({masks.last_date('user_days')}) OVER ({_ACCOUNT_WINDOW_SPEC}) AS played_before",
    ).selectExpr(
        "*",
        f"max({masks.last_date(streak_starts_mask)}) OVER ({_PRIOR_MONTHS_WINDOW_SPEC}) AS earlier_streak_start",
    )

    run_length = masks.first(masks.bits_from("~user_days", "day_in_month"))
    return (
        explode_days(account_months, "run_starts")
        .selectExpr("*", f"datediff(metric_date, {_LAST_PLAYED_EXPR}) - 1 AS pause")
        .selectExpr(
            "account_id",
            "metric_date AS run_start",
            f"date_add(metric_date, {run_length} - 1) AS run_end",
            "pause",
            "IF(pause = 0, earlier_streak_start, metric_date) AS streak_start",
        )
    )


def comebacks(
    ledger: DataFrame,
    window: ReportingWindow,
    inactivity_days: int = CHURN_INACTIVITY_DAYS,
) -> DataFrame:
    """Count weekly reactivations after at least `inactivity_days` without a session, and measure their retention.

    `stayed` counts players who are active on another of the seven days starting at reactivation, and `paid` those
    who pay within those days. Reactivations whose seven days extend past the window are excluded.
    """
    played_before_expr = f"max({masks.last_date('user_days')}) OVER ({_PRIOR_MONTHS_WINDOW_SPEC}) AS played_before"
    return (
        tl.build_timeline(ledger.selectExpr("*", played_before_expr))
        .selectExpr("*", f"datediff(metric_date, {_LAST_PLAYED_EXPR}) - 1 AS days_away")
        .filter(
            f"days_away >= {inactivity_days} AND {tl.in_segment_to_date_expr(USER, DAY)}"
        )
        .filter(f"metric_date <= {dates.literal(window.days_before_end(6))}")
        .groupBy(F.expr(f"{tl.period_start(WEEK)} AS week_start"))
        .agg(
            *exprs(
                "count(*) AS comebacks",
                "percentile(days_away, 0.5) AS median_days_away",
                f"{count_where(f'{masks.size(tl.seven_day_mask(USER))} > 1')} AS stayed",
                f"{count_where(f'{tl.seven_day_mask(PAYER)} != 0')} AS paid",
            )
        )
        .selectExpr("*", f"{safe_divide('stayed', 'comebacks')} AS stay_rate")
    )


def regular_status(ledger: DataFrame, rules: RegularRules = REGULAR_RULES) -> DataFrame:
    """Return each active player's active day count, last active date, and first and last dates as a regular.

    Regular status is determined by the shortest rolling rule, applied to calendar days.
    """
    is_regular = is_rolling_regular_expr(*min(rules.rolling), Basis.CALENDAR)
    return (
        tl.build_timeline(ledger)
        .filter(tl.in_segment_to_date_expr(USER, DAY))
        .groupBy("account_id")
        .agg(
            *exprs(
                "count(*) AS active_days",
                "max(metric_date) AS last_active",
                f"min(metric_date) FILTER (WHERE {is_regular}) AS first_regular",
                f"max(metric_date) FILTER (WHERE {is_regular}) AS last_regular",
            )
        )
    )


def compute_lifetime_counts(
    cohort_members: DataFrame,
    sessions: DataFrame,
    window: ReportingWindow,
    inactivity_days: int = CHURN_INACTIVITY_DAYS,
) -> DataFrame:
    """Count churned and censored (still active after the cutoff) players per monthly cohort and lifetime_days.

    The cutoff is `inactivity_days` before the end of the window. `sessions` is the output of `filter_sessions_in_window`.
    """
    cutoff = dates.literal(window.days_before_end(inactivity_days))
    last_active_dates = sessions.groupBy("account_id").agg(
        F.expr("to_date(max(session_start)) AS last_active")
    )
    return (
        cohort_members.filter(f"cohort_date <= {cutoff}")
        .join(last_active_dates, "account_id")
        .filter("last_active >= cohort_date")
        .groupBy(
            *exprs(
                f"{MONTH.start('cohort_date')} AS cohort_month",
                f"datediff(least(last_active, {cutoff}), cohort_date) + 1 AS lifetime_days",
            )
        )
        .agg(
            *exprs(
                f"{count_where(f'last_active <= {cutoff}')} AS churned",
                f"{count_where(f'last_active > {cutoff}')} AS censored",
            )
        )
    )


def compute_survival_curves(lifetime_counts: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves from the output of `compute_lifetime_counts`."""
    at_risk_spec = (
        "PARTITION BY cohort_month ORDER BY lifetime_days DESC ROWS UNBOUNDED PRECEDING"
    )
    cumulative_spec = Window.partitionBy("cohort_month").orderBy("lifetime_days")
    return lifetime_counts.selectExpr(
        "cohort_month",
        "lifetime_days",
        f"sum(churned + censored) OVER ({at_risk_spec}) AS at_risk",
        "churned",
        "censored",
    ).withColumn(
        "survival", F.product(F.expr("1 - churned / at_risk")).over(cumulative_spec)
    )
