"""Daily metrics, with one row per day on which any player is present. Missing days are not filled in.

Each metric group maps column names to conditions on the timeline. The timeline has one row per account
and day, so a row count equals a distinct account count and all groups can share a single aggregation.
A period-to-date distinct count is the running total of entrants: accounts seen for the first time in the period.
"""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import DataFrame

from playtally.functions import masks
from playtally.functions.dates import (
    DAY,
    GRAINS,
    MONTH,
    PERIOD_GRAINS,
    WEEK,
    Grain,
    literal,
    within,
)
from playtally.functions.expressions import (
    count_where,
    exprs,
    to_money,
    explode_rows,
    quoted,
)
from playtally.operators import timeline as tl
from playtally.operators.calendars import (
    PERIOD_KEY_EXPRS,
    to_running_totals,
    add_prior_period_totals,
    add_running_totals,
)
from playtally.operators.ledger import present_days
from playtally.operators.sessions import explode_days
from playtally.segments import CUSTOMER, SEGMENTS, USER, Segment
from playtally.settings import REGULAR_RULES, RegularRules, ReportingWindow


class Basis(Enum):
    """Lookback semantics for retention and rolling metrics.

    OBSERVED considers only accounts present on the day. The prior day is the account's previous appearance, and
    rolling frames count appearances. Churned players are excluded from denominators, which biases retention upward.

    CALENDAR uses the previous calendar day and day-based frames, and its denominator covers the full prior period.
    """

    OBSERVED = "observed"
    CALENDAR = "calendar"


def active_column(segment: Segment, grain: Grain) -> str:
    return f"{grain.adjective}_{segment.counted}"


def prior_column(segment: Segment, grain: Grain) -> str:
    return f"prior_{grain.name}_{segment.counted}"


def returning_column(segment: Segment, grain: Grain) -> str:
    return f"{grain.letter}_over_{grain.letter}_returning_{segment.name}s"


def entrant_column(segment: Segment, grain: Grain) -> str:
    return (
        active_column(segment, DAY)
        if grain is DAY
        else f"{grain.letter}{segment.initials}_incr"
    )


_NEW_CUSTOMER_CONDITIONS = {"new_customers": "first_purchase_date = metric_date"}
_REVENUE_COLUMNS = (
    f"{to_money('daily_revenue')} AS daily_revenue",
    "coalesce(daily_transactions, 0) AS daily_transactions",
)


def _build_entrant_conditions(*grains: Grain) -> dict[str, str]:
    return {
        entrant_column(segment, grain): tl.is_first_in_period_expr(segment.name, grain)
        for grain in grains
        for segment in SEGMENTS
    }


def _build_returning_conditions(grain: Grain, basis: Basis) -> dict[str, str]:
    conditions = {}
    for segment in SEGMENTS:
        was_in_segment = tl.in_prior_period_expr(segment, grain)
        if basis is Basis.CALENDAR:
            conditions[returning_column(segment, grain)] = (
                f"{was_in_segment} AND {tl.is_first_in_period_expr(segment.name, grain)}"
            )
        else:
            was_in_segment = (
                tl.in_segment_when_last_seen_expr(segment)
                if grain is DAY
                else was_in_segment
            )
            conditions[prior_column(segment, grain)] = was_in_segment
            conditions[returning_column(segment, grain)] = (
                f"{was_in_segment} AND {tl.in_segment_to_date_expr(segment, grain)}"
            )
    return conditions


def is_rolling_regular_expr(frame_size: int, min_days: int, basis: Basis) -> str:
    """Return a predicate for accounts with at least `min_days` active days in the frame and old enough to span it."""
    active_days_expr = (
        tl.active_in_last_days
        if basis is Basis.CALENDAR
        else tl.active_in_last_appearances
    )
    return f"{active_days_expr(frame_size)} >= {min_days} AND datediff(metric_date, first_login_dt) >= {frame_size - 1}"


def _build_rolling_regular_conditions(
    rules: RegularRules, basis: Basis
) -> dict[str, str]:
    return {
        f"d{frame_size}_regulars": is_rolling_regular_expr(frame_size, min_days, basis)
        for frame_size, min_days in rules.rolling
    }


def _build_period_regular_conditions(rules: RegularRules) -> dict[str, str]:
    min_days = {WEEK: rules.week_days, MONTH: rules.month_days("days_in_month")}
    return {
        f"{grain.adjective}_regulars": f"{masks.size(tl.full_period_mask(USER, grain))} >= {min_days[grain]}"
        f" AND first_login_dt < {tl.period_start(grain)}"
        for grain in PERIOD_GRAINS
    }


def count_accounts_by_day(
    account_days: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Count the accounts in `account_days` that meet each condition, per metric_date."""
    count_exprs = (
        f"{count_where(condition)} AS {name}" for name, condition in conditions.items()
    )
    return account_days.groupBy("metric_date").agg(*exprs(*count_exprs))


def _add_period_to_date_actives(daily: DataFrame, grain: Grain) -> DataFrame:
    return add_running_totals(
        daily,
        grain,
        {active_column(s, grain): entrant_column(s, grain) for s in SEGMENTS},
    )


def _apply_calendar_basis(daily: DataFrame, grain: Grain) -> DataFrame:
    """Derive prior counts from the full prior period's entrants, and convert returning counts to running totals."""
    daily = add_prior_period_totals(
        daily,
        grain,
        {prior_column(s, grain): entrant_column(s, grain) for s in SEGMENTS},
    )
    return to_running_totals(
        daily, grain, (returning_column(segment, grain) for segment in SEGMENTS)
    )


def _build_timeline_with_lookback(
    ledger: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Build the timeline for the months in `window`, plus the previous month for the first week and prior periods.

    Metrics have unbounded lookback, but look ahead only to the end of the week.
    """
    start_date = literal(window.start)
    end_date = literal(window.end)
    history = ledger.filter(f"month <= date_add({end_date}, 6)")
    return tl.build_timeline(history).filter(
        f"month BETWEEN {MONTH.shift(MONTH.start(start_date), -1)} AND {end_date}"
    )


def build_reporting_calendar(ledger: DataFrame) -> DataFrame:
    """Return the dates included in the daily tables, with their week and month start dates."""
    monthly_masks = ledger.groupBy("month").agg(
        *exprs("bit_or(present_days) AS present_days")
    )
    return explode_days(monthly_masks, "present_days").selectExpr(
        "metric_date", *PERIOD_KEY_EXPRS
    )


def daily_totals(ledger: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return daily new customers, `revenue_by_day` totals (zero if missing) and segment sizes.

    A new customer is an account that is present on its stored first-purchase date.
    """
    segment_conditions = _build_entrant_conditions(DAY)
    counts = count_accounts_by_day(
        present_days(ledger), _NEW_CUSTOMER_CONDITIONS | segment_conditions
    )
    return counts.join(revenue, "metric_date", "left").selectExpr(
        "metric_date", "new_customers", *_REVENUE_COLUMNS, *segment_conditions
    )


def count_period_entrants(ledger: DataFrame) -> DataFrame:
    """Count, per day, the accounts that are in each segment for the first time that week and that month."""
    conditions = _build_entrant_conditions(*PERIOD_GRAINS)
    return count_accounts_by_day(tl.build_timeline(ledger), conditions).selectExpr(
        "metric_date", *PERIOD_KEY_EXPRS, *conditions
    )


def count_period_to_date_actives(ledger: DataFrame) -> DataFrame:
    """Extend `count_period_entrants` with week-to-date and month-to-date distinct accounts per segment."""
    return _add_period_to_date_actives(
        _add_period_to_date_actives(count_period_entrants(ledger), WEEK), MONTH
    )


def period_actives(ledger: DataFrame) -> DataFrame:
    """Count distinct users and customers by grain and period_start, for each day, week and month with active users."""
    periods_expr = explode_rows(
        {
            "grain": quoted(grain.name),
            "period_start": grain.start("metric_date"),
            **{
                segment.counted: entrant_column(segment, grain)
                for segment in (USER, CUSTOMER)
            },
        }
        for grain in GRAINS
    )
    return (
        count_accounts_by_day(
            tl.build_timeline(ledger), _build_entrant_conditions(*GRAINS)
        )
        .selectExpr(periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            *exprs(
                *(
                    f"sum({segment.counted}) AS {segment.counted}"
                    for segment in (USER, CUSTOMER)
                )
            )
        )
        .filter("active_users > 0")
    )


def count_returning_accounts(
    ledger: DataFrame, *grains: Grain, basis: Basis = Basis.OBSERVED
) -> DataFrame:
    """Count prior-period accounts and how many of them returned, per segment and grain."""
    conditions = _build_entrant_conditions(*grains)
    for grain in grains:
        conditions |= _build_returning_conditions(grain, basis)
    daily = count_accounts_by_day(tl.build_timeline(ledger), conditions)
    if basis is Basis.CALENDAR:
        for grain in grains:
            daily = _apply_calendar_basis(daily, grain)
    name_fns = (prior_column, returning_column)
    return daily.selectExpr(
        "metric_date",
        *(
            name_fn(s, grain)
            for grain in grains
            for s in SEGMENTS
            for name_fn in name_fns
        ),
    )


def count_rolling_regulars(
    ledger: DataFrame,
    rules: RegularRules = REGULAR_RULES,
    basis: Basis = Basis.OBSERVED,
) -> DataFrame:
    """Count accounts present each day that meet the N-day activity threshold and are at least N days old."""
    return count_accounts_by_day(
        tl.build_timeline(ledger), _build_rolling_regular_conditions(rules, basis)
    )


def count_period_regulars(
    ledger: DataFrame, rules: RegularRules = REGULAR_RULES
) -> DataFrame:
    """Count accounts present each day that joined before the week or month and meet its activity threshold.

    Later days in the period also count, so a day's value can increase until the period ends.
    """
    return count_accounts_by_day(
        tl.build_timeline(ledger), _build_period_regular_conditions(rules)
    )


def daily_kpis(
    ledger: DataFrame,
    revenue: DataFrame,
    cohorts: DataFrame,
    basis: Basis = Basis.OBSERVED,
    rules: RegularRules = REGULAR_RULES,
    only: ReportingWindow | None = None,
) -> DataFrame:
    """Compute all metrics in this module in one pass, joined by date with `revenue_by_day` and `cohort_rollup`.

    If `only` is set, compute just those dates, still using the full ledger history for lookback.
    """
    timeline = (
        _build_timeline_with_lookback(ledger, only)
        if only
        else tl.build_timeline(ledger)
    )
    kpis = build_kpis_from_counts(
        count_accounts_by_day(timeline, _build_kpi_conditions(basis, rules)),
        revenue,
        cohorts,
        basis,
        rules,
    )
    return kpis.filter(within("metric_date", only)) if only else kpis


def compute_kpi_counts(
    ledger: DataFrame,
    basis: Basis = Basis.OBSERVED,
    rules: RegularRules = REGULAR_RULES,
) -> DataFrame:
    """Return daily account totals and the underlying KPI counts. Counts are additive across disjoint account sets."""
    return count_accounts_by_day(
        tl.build_timeline(ledger),
        {"accounts": "true", **_build_kpi_conditions(basis, rules)},
    )


def _build_kpi_conditions(basis: Basis, rules: RegularRules) -> dict[str, str]:
    conditions = (
        _NEW_CUSTOMER_CONDITIONS
        | _build_entrant_conditions(*GRAINS)
        | _build_rolling_regular_conditions(rules, basis)
        | _build_period_regular_conditions(rules)
    )
    for grain in GRAINS:
        conditions |= _build_returning_conditions(grain, basis)
    return conditions


def build_kpis_from_counts(
    counts: DataFrame,
    revenue: DataFrame,
    cohorts: DataFrame,
    basis: Basis = Basis.OBSERVED,
    rules: RegularRules = REGULAR_RULES,
) -> DataFrame:
    """Build the daily KPI table from `compute_kpi_counts`, `revenue_by_day` and `cohort_rollup`, all at daily grain."""
    daily = counts
    regular_conditions = _build_rolling_regular_conditions(
        rules, basis
    ) | _build_period_regular_conditions(rules)
    for grain in GRAINS:
        if basis is Basis.CALENDAR:
            daily = _apply_calendar_basis(daily, grain)
        if grain is not DAY:
            daily = _add_period_to_date_actives(daily, grain)

    name_fns = (active_column, prior_column, returning_column)
    daily = daily.join(revenue, "metric_date", "left")
    return daily.join(
        cohorts.withColumnRenamed("cohort_date", "metric_date"), "metric_date", "left"
    ).selectExpr(
        "metric_date",
        "cohort_size AS new_users",
        "new_customers",
        *_REVENUE_COLUMNS,
        *(
            name_fn(segment, grain)
            for grain in GRAINS
            for segment in SEGMENTS
            for name_fn in name_fns
        ),
        *regular_conditions,
        *(column for column in cohorts.columns if column != "cohort_date"),
    )
