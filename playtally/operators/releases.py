"""Infer game release dates from the client versions in the payment log, and compare KPIs before and after each release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates, masks
from playtally.functions.dates import MONTH
from playtally.functions.expressions import (
    explode_values,
    exprs,
    money_sum,
    explode_rows,
    quoted,
    safe_divide,
)
from playtally.operators.accounts import filter_to_players
from playtally.operators.checkouts import PAYMENT_DATE_EXPR, build_validation_checks
from playtally.segments import SEGMENTS
from playtally.settings import CHECKOUT_RULES, CheckoutRules, ReportingWindow

VERSION_HEADER = "client_version"
COMPARISON_WINDOW_DAYS = 14
MEASURES = (*(f"{segment.name}s" for segment in SEGMENTS), "revenue", "new_users")

_RELEASE_EXPR = r"regexp_extract(version, r'\A([0-9]+\.[0-9]+)\.[0-9]+\z') AS release"


def infer_release_dates(
    checkouts: DataFrame,
    players: DataFrame,
    window: ReportingWindow,
    rules: CheckoutRules = CHECKOUT_RULES,
) -> DataFrame:
    """Return (release, release_date): the first day in the window with a player payment from each major.minor version."""
    predicates = (
        dates.within("event_date", window),
        dates.within(PAYMENT_DATE_EXPR, window),
        *build_validation_checks(rules).values(),
    )
    version_expr = f"explode(filter(headers, header -> header.key = {quoted(VERSION_HEADER)}).value) AS version"
    first_use_dates = (
        checkouts.filter(" AND ".join(predicates))
        .selectExpr("account_id", f"{PAYMENT_DATE_EXPR} AS metric_date", version_expr)
        .groupBy(*exprs("account_id", _RELEASE_EXPR))
        .agg(F.expr("min(metric_date) AS first_used"))
        .filter("release != ''")
    )
    return (
        filter_to_players(first_use_dates, players)
        .groupBy("release")
        .agg(F.expr("min(first_used) AS release_date"))
    )


def release_impact(
    releases: DataFrame,
    ledger: DataFrame,
    revenue: DataFrame,
    players: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Compare each measure over the `COMPARISON_WINDOW_DAYS` before a release and as many days starting on its date.

    Release dates fall within the window, so the table of comparison days is bounded in size and safe to broadcast.
    """
    start_date = f"date_sub(release_date, {COMPARISON_WINDOW_DAYS})"
    end_date = f"date_add(release_date, {COMPARISON_WINDOW_DAYS - 1})"
    comparison_days = (
        releases.select("release_date")
        .distinct()
        .selectExpr("*", f"explode(sequence({start_date}, {end_date})) AS metric_date")
        .selectExpr("*", "metric_date >= release_date AS is_after")
    )
    new_users = players.groupBy(F.expr("first_login_dt AS metric_date")).agg(
        F.expr("count(*) AS value")
    )
    additive_measures = new_users.selectExpr("*", "'new_users' AS measure").union(
        revenue.selectExpr("metric_date", "daily_revenue", "'revenue'")
    )
    measure_values = (
        additive_measures.join(F.broadcast(comparison_days), "metric_date")
        .drop("metric_date")
        .unionByName(_count_actives_around_release(ledger, comparison_days))
    )
    period_filters = {"before_value": "NOT is_after", "after_value": "is_after"}
    return (
        releases.selectExpr("*", f"{explode_values(map(quoted, MEASURES))} AS measure")
        .join(measure_values, ["release_date", "measure"], "left")
        .groupBy("release", "measure", "release_date")
        .agg(
            *exprs(
                *(
                    f"{money_sum('value', condition)} AS {name}"
                    for name, condition in period_filters.items()
                )
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide('after_value', 'before_value')} AS ratio",
            f"{dates.within(start_date, window)} AND {dates.within(end_date, window)} AS is_complete",
        )
    )


def _count_actives_around_release(
    ledger: DataFrame, comparison_days: DataFrame
) -> DataFrame:
    """Count distinct accounts per segment before and after each release date, using the ledger's monthly bitmasks."""
    period_keys = ("release_date", "is_after")
    days_by_month = comparison_days.groupBy(
        *exprs(*period_keys, f"{MONTH.start('metric_date')} AS month")
    )
    period_masks = days_by_month.agg(
        F.expr(f"bit_or({masks.day_bit('metric_date')}) AS span")
    )
    return (
        ledger.join(F.broadcast(period_masks), "month")
        .groupBy("account_id", *period_keys)
        .agg(
            *exprs(
                *(
                    f"max(int(({segment.days} & span) != 0)) AS is_{segment.name}"
                    for segment in SEGMENTS
                )
            )
        )
        .groupBy(*period_keys)
        .agg(
            *exprs(
                *(f"sum(is_{segment.name}) AS {segment.name}s" for segment in SEGMENTS)
            )
        )
        .selectExpr(
            *period_keys,
            explode_rows(
                {"measure": f"'{s.name}s'", "value": f"{s.name}s"} for s in SEGMENTS
            ),
        )
    )
