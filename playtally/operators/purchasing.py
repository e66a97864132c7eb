"""Purchase behavior metrics: conversion, repeat purchases and customer dormancy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates, masks
from playtally.functions.dates import MONTH
from playtally.functions.expressions import (
    count_where,
    exprs,
    to_money,
    money_sum,
    safe_divide,
)
from playtally.operators.accounts import filter_to_players
from playtally.operators.checkouts import BUNDLE_EXPR, NORMALIZED_TIMESTAMP_EXPR
from playtally.settings import REGULAR_RULES, RegularRules, ReportingWindow

_COHORT_MONTH_EXPR = f"{MONTH.start('cohort_date')} AS cohort_month"
_PAYER_AND_REVENUE_AGGS = (
    f"{count_where('payer_days != 0')} AS payers",
    f"{money_sum('revenue')} AS revenue",
)


def compute_cohort_value_curve(
    cohort_members: DataFrame, payments: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute cumulative conversions and revenue per monthly cohort and age, over the players who reached that age.

    Each member and payment emits a positive delta at the age at which it starts to count, and a negative delta at
    the first age its account has not reached by the end of the window. Running totals of the deltas give the
    curve, which avoids exploding each account to one row per day of age.
    """
    end_date = dates.literal(window.end)
    first_paying_day = (
        "min(IF(revenue > 0, metric_date, NULL)) OVER (PARTITION BY account_id)"
    )
    payment_events = (
        cohort_members.join(payments, "account_id")
        .filter(f"metric_date BETWEEN cohort_date AND {end_date}")
        .selectExpr(
            "cohort_date",
            "metric_date",
            f"IF(metric_date = {first_paying_day}, 1, 0) AS converted",
            "revenue",
        )
    )
    entry_events = cohort_members.selectExpr(
        "cohort_date", "cohort_date AS metric_date", "1 AS players", "0 AS converted"
    )
    deltas = (
        entry_events.unionByName(payment_events, allowMissingColumns=True)
        .selectExpr("*", "explode(array(1, -1)) AS sign")
        .groupBy(
            *exprs(
                _COHORT_MONTH_EXPR,
                f"datediff(IF(sign = 1, metric_date, date_add({end_date}, 1)), cohort_date) AS age",
            )
        )
        .agg(
            *exprs(
                *(
                    f"sum(sign * {column}) AS {column}"
                    for column in ("players", "converted", "revenue")
                )
            )
        )
    )
    cohort_spec = "PARTITION BY cohort_month ORDER BY age"
    return (
        deltas.selectExpr(
            "cohort_month",
            "age",
            f"lead(age) OVER ({cohort_spec}) AS next_change",
            f"sum(players) OVER ({cohort_spec}) AS mature_players",
            f"sum(converted) OVER ({cohort_spec}) AS converted",
            f"{to_money(f'sum(revenue) OVER ({cohort_spec})')} AS revenue",
        )
        .filter("mature_players > 0")
        .selectExpr(
            "cohort_month",
            "explode(sequence(age, next_change - 1)) AS age_days",
            "mature_players",
            "converted",
            "revenue",
            f"{safe_divide('revenue', 'mature_players')} AS revenue_per_player",
        )
    )


def compute_purchase_funnel(
    cohort_members: DataFrame, monthly_activity: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count the members of each monthly cohort who play, then purchase, then purchase again on a later day.

    The percentiles are exact. Spark keeps one counter per distinct days_to_buy value, not one entry per buyer.
    """
    first_play_expr = f"min({masks.first_date(masks.bits_since_date('user_days', 'cohort_date'))}) AS first_play"
    account_funnel = (
        cohort_members.join(monthly_activity, "account_id", "left")
        .groupBy("account_id", "cohort_date")
        .agg(F.expr(first_play_expr))
        .join(payments.filter("revenue > 0"), "account_id", "left")
        .selectExpr(
            "*",
            "IF(metric_date >= first_play, datediff(metric_date, cohort_date), NULL) AS age",
        )
        .groupBy("account_id", "cohort_date", "first_play")
        .agg(*exprs("min(age) AS days_to_buy", "count(age) AS paying_days"))
    )
    return account_funnel.groupBy(F.expr(_COHORT_MONTH_EXPR)).agg(
        *exprs(
            "count(*) AS players",
            "count(first_play) AS played",
            "count(days_to_buy) AS bought",
            f"{count_where('paying_days > 1')} AS bought_again",
            "percentile(days_to_buy, 0.5) AS median_days_to_buy",
            "percentile(days_to_buy, 0.9) AS p90_days_to_buy",
        )
    )


def compute_repeat_purchase_gaps(
    daily_payments: DataFrame, max_purchase_number: int = 10
) -> DataFrame:
    """Compute the repeat rate and the median gap to the next purchase after a player's n-th paying day.

    Purchase numbers of `max_purchase_number` and above are grouped into a single bucket.
    """
    account_spec = "PARTITION BY account_id ORDER BY metric_date"
    return (
        daily_payments.filter("revenue > 0")
        .selectExpr(
            f"least(row_number() OVER ({account_spec}), {max_purchase_number}) AS purchase_number",
            "revenue",
            f"datediff(lead(metric_date) OVER ({account_spec}), metric_date) AS gap",
        )
        .groupBy("purchase_number")
        .agg(
            *exprs(
                "count(*) AS paying_days",
                f"{money_sum('revenue')} AS revenue",
                "count(gap) AS followed",
                f"{safe_divide('count(gap)', 'count(*)')} AS repeat_rate",
                "percentile(gap, 0.5) AS median_gap_days",
            )
        )
    )


def find_dormant_customers(ledger: DataFrame) -> DataFrame:
    """Return each month's active customers who did not pay that month, with their last payment date and prior revenue."""
    prior_months_spec = "PARTITION BY account_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        ledger.filter("first_purchase_date IS NOT NULL")
        .selectExpr(
            "*",
            f"max({masks.last_date('payer_days')}) OVER ({prior_months_spec}) AS last_paid_date",
            f"{to_money(f'sum(revenue) OVER ({prior_months_spec})')} AS earlier_revenue",
        )
        .filter("customer_days != 0 AND payer_days = 0")
        .selectExpr(
            "month",
            "account_id",
            f"bigint({masks.size('user_days')}) AS active_days",
            "last_paid_date",
            "datediff(month, last_paid_date) AS days_since_paid",
            "earlier_revenue",
        )
    )


def compute_regulars_monetization(
    ledger: DataFrame, rules: RegularRules = REGULAR_RULES
) -> DataFrame:
    """Compute monthly conversion and revenue for newcomers, regulars, occasional players and buyers with no session."""
    meets_regular_threshold = (
        f"{masks.size('user_days')} >= {rules.month_days(dates.days_in_month('month'))}"
    )
    tier_expr = (
        "CASE WHEN user_days = 0 THEN 'absent' WHEN first_login_dt >= month THEN 'newcomer'"
        f" WHEN first_login_dt < month AND {meets_regular_threshold} THEN 'regular' ELSE 'occasional' END AS tier"
    )
    return (
        ledger.groupBy("month", F.expr(tier_expr))
        .agg(*exprs("count(*) AS players", *_PAYER_AND_REVENUE_AGGS))
        .selectExpr(
            "*",
            f"{safe_divide('payers', 'players')} AS conversion",
            f"{safe_divide('revenue', 'players')} AS revenue_per_player",
        )
    )


def compute_engagement_histogram(ledger: DataFrame) -> DataFrame:
    """Aggregate each month's users, payers and revenue by number of active days.

    share_at_least is the share of the month's users with at least that many active days.
    """
    cumulative_players = (
        "sum(players) OVER (PARTITION BY month ORDER BY active_days DESC)"
    )
    return (
        ledger.filter("user_days != 0")
        .groupBy("month", F.expr(f"{masks.size('user_days')} AS active_days"))
        .agg(*exprs("count(*) AS players", *_PAYER_AND_REVENUE_AGGS))
        .selectExpr(
            "*",
            f"{safe_divide(cumulative_players, 'sum(players) OVER (PARTITION BY month)')} AS share_at_least",
        )
    )


def compute_vintage_mix(ledger: DataFrame) -> DataFrame:
    """Aggregate each month's users, payers and revenue by first-login quarter, which is null if unknown."""
    return (
        ledger.groupBy("month", F.expr("trunc(first_login_dt, 'quarter') AS vintage"))
        .agg(
            *exprs(
                f"{count_where('user_days != 0')} AS active_users",
                *_PAYER_AND_REVENUE_AGGS,
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide('revenue', 'sum(revenue) OVER (PARTITION BY month)')} AS revenue_share",
        )
    )


def summarize_first_purchase_bundles(
    purchases: DataFrame, cohort_members: DataFrame
) -> DataFrame:
    """Aggregate repeat buyers, upgrades to a higher price and total revenue by cohort members' first paid bundle.

    Purchases are ordered by `NORMALIZED_TIMESTAMP_EXPR`, and ties within a millisecond go to the smallest bundle.
    A redelivered event does not count as a repeat purchase, but adds revenue as it does in the daily table.
    """
    timestamp_aggs = (
        "min(event_timestamp) AS least_stamp",
        "max(event_timestamp) AS greatest_stamp",
    )
    account_bundles = (
        purchases.filter("amount > 0")
        .groupBy(
            "account_id", F.expr(f"{BUNDLE_EXPR} AS bundle"), F.expr("amount AS price")
        )
        .agg(
            *exprs(
                f"min({NORMALIZED_TIMESTAMP_EXPR}) AS first_at",
                *timestamp_aggs,
                "sum(amount) AS revenue",
            )
        )
    )
    buyer_aggs = exprs(
        "min(struct(first_at, bundle, price)) AS starter",
        "min(least_stamp) < max(greatest_stamp) AS has_bought_again",
        "max(price) AS highest_price",
        "sum(revenue) AS revenue",
    )
    first_bundle_aggs = exprs(
        "count(*) AS buyers",
        f"{count_where('has_bought_again')} AS bought_again",
        f"{count_where('highest_price > starter.price')} AS traded_up",
        f"{money_sum('revenue')} AS revenue",
    )
    return (
        filter_to_players(account_bundles, cohort_members)
        .groupBy("account_id")
        .agg(*buyer_aggs)
        .groupBy(
            *exprs("starter.bundle AS first_bundle", "starter.price AS first_price")
        )
        .agg(*first_bundle_aggs)
        .selectExpr("*", f"{safe_divide('revenue', 'buyers')} AS revenue_per_buyer")
    )
