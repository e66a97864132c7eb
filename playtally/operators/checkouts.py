"""Validate, price and aggregate raw payment messages into revenue per account and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates
from playtally.functions.expressions import exprs, to_money, money_sum, quoted
from playtally.functions.joins import join_lookup
from playtally.settings import CHECKOUT_RULES, CheckoutRules, ReportingWindow

PAYMENT_DATE_EXPR = dates.epoch_millis_to_date("event_timestamp")

# A null premium_credit maps to the bundle of size 0.
BUNDLE_EXPR = "coalesce(premium_credit, 0)"

# Normalized provider name used in reports; null if blank.
PROVIDER_EXPR = "nullif(lower(trim(provider)), '')"


def _plausible_millis_expr(millis: str) -> str:
    return f"IF(datediff(event_date, {dates.epoch_millis_to_date(millis)}) BETWEEN -7 AND 366, {millis}, NULL)"


# Best estimate of the checkout time, in epoch milliseconds. event_date is expected between a week before and a year
# after that time. Out-of-range timestamps are reinterpreted as seconds; if still out of range, event_date is used.
NORMALIZED_TIMESTAMP_EXPR = (
    f"coalesce({_plausible_millis_expr('event_timestamp')}, {_plausible_millis_expr('try_multiply(event_timestamp, 1000)')}, "
    f"unix_date(event_date) * {dates.MILLIS_PER_DAY}L)"
)


def state_in_expr(states: Sequence[str]) -> str:
    return f"request_state IN ({', '.join(map(quoted, states))})" if states else "false"


def build_validation_checks(rules: CheckoutRules = CHECKOUT_RULES) -> dict[str, str]:
    """Return the ordered SQL predicates that a valid purchase must satisfy, keyed by rejection reason.

    A predicate that evaluates to null counts as failed. A message is therefore rejected if a null header, key or
    value makes it impossible to rule out a test marker.
    """
    test_markers = (
        f"array({', '.join(quoted(marker.lower()) for marker in rules.test_markers)})"
    )
    producer_header = f"struct({quoted(rules.producer_header)} AS key, {quoted(rules.producer)} AS value)"
    is_non_test_header = f"header.key != {quoted(rules.environment_header)} OR NOT array_contains({test_markers}, lower(header.value))"
    return {
        "not_successful": state_in_expr(rules.paid_states),
        "wrong_producer": f"array_contains(headers, {producer_header})",
        "test_environment": f"forall(headers, header -> {is_non_test_header})",
        "test_provider": f"array_contains({test_markers}, lower(provider)) IS NOT TRUE",
    }


def valid_checkouts(
    checkouts: DataFrame, window: ReportingWindow, rules: CheckoutRules = CHECKOUT_RULES
) -> DataFrame:
    """Return valid purchases with an event_date in the window, dropping headers. Duplicates are retained."""
    checks = (
        dates.within("event_date", window),
        *build_validation_checks(rules).values(),
    )
    return checkouts.filter(" AND ".join(checks)).drop("headers")


def priced_checkouts(checkouts: DataFrame, credit_prices: DataFrame) -> DataFrame:
    """Add metric_date, amount and is_priced. Unknown or unpriced bundles get an amount of zero.

    metric_date is derived from the timestamp, so it may fall outside the window that contains event_date.
    """
    return _add_usd_amount(checkouts, credit_prices).selectExpr(
        *checkouts.columns,
        f"{PAYMENT_DATE_EXPR} AS metric_date",
        f"{to_money('dollar_amount')} AS amount",
        "dollar_amount IS NOT NULL AS is_priced",
    )


def price_events(events: DataFrame, credit_prices: DataFrame) -> DataFrame:
    amount_expr = f"IF(is_session, NULL, {to_money('dollar_amount')}) AS amount"
    return _add_usd_amount(events, credit_prices).selectExpr(
        *events.columns, amount_expr
    )


def _add_usd_amount(df: DataFrame, credit_prices: DataFrame) -> DataFrame:
    prices = credit_prices.selectExpr("premium_credit AS bundle", "dollar_amount")
    return join_lookup(df.selectExpr("*", f"{BUNDLE_EXPR} AS bundle"), prices, "bundle")


def filter_attributable_checkouts(checkouts: DataFrame) -> DataFrame:
    """Filter to checkouts with a non-null account_id and metric_date."""
    return checkouts.filter("account_id IS NOT NULL AND metric_date IS NOT NULL")


def payment_days(purchases: DataFrame) -> DataFrame:
    """Sum attributed checkouts to (metric_date, account_id, revenue, transactions), with map-side aggregation."""
    return _aggregate_account_totals(purchases, "metric_date")


def aggregate_monthly_payments(purchases: DataFrame) -> DataFrame:
    """Return (month, account_id, revenue, transactions) for account-months with positive revenue."""
    with_month = purchases.selectExpr(
        "*", f"{dates.MONTH.start('metric_date')} AS month"
    )
    return _aggregate_account_totals(with_month, "month").filter("revenue > 0")


def bundle_counts(checkouts: DataFrame) -> DataFrame:
    """Count `messages` in validated checkouts per event_date, metric_date, account_id and premium_credit.

    The KPIs need nothing else from the payment log. The counts are unpriced, so price corrections do not affect them.
    """
    keys_df = checkouts.selectExpr(
        "event_date",
        f"{PAYMENT_DATE_EXPR} AS metric_date",
        "account_id",
        f"{BUNDLE_EXPR} AS premium_credit",
    )
    return (
        filter_attributable_checkouts(keys_df)
        .groupBy(*keys_df.columns)
        .agg(F.expr("count(*) AS messages"))
    )


def aggregate_daily_payments_from_counts(
    counts: DataFrame, credit_prices: DataFrame
) -> DataFrame:
    """Compute the same result as `payment_days` from `bundle_counts` output."""
    priced = _add_usd_amount(counts, credit_prices)
    with_amount = priced.selectExpr(
        "*", f"{to_money('dollar_amount * messages')} AS amount"
    )
    return _aggregate_account_totals(
        with_amount, "metric_date", transactions="sum(messages)"
    )


def _aggregate_account_totals(
    purchases: DataFrame, period_col: str, transactions: str = "count(*)"
) -> DataFrame:
    agg_exprs = exprs(
        f"{money_sum('amount')} AS revenue", f"{transactions} AS transactions"
    )
    # This filter is always true. It keeps column pruning and predicate pushdown identical for all downstream
    # consumers, so that exchange reuse lets them share one scan and one shuffle of the log.
    reuse_filter = f"account_id IS NOT NULL AND {period_col} IS NOT NULL AND (transactions > 0 OR revenue != 0)"
    return (
        purchases.groupBy(period_col, "account_id").agg(*agg_exprs).filter(reuse_filter)
    )


def revenue_by_day(daily_payments: DataFrame) -> DataFrame:
    """(metric_date, daily_revenue, daily_transactions) of each day that has a payment."""
    agg_exprs = exprs(
        f"{money_sum('revenue')} AS daily_revenue",
        "sum(transactions) AS daily_transactions",
    )
    return daily_payments.groupBy("metric_date").agg(*agg_exprs)


def deduplicate_payments(purchases: DataFrame) -> DataFrame:
    """Deduplicate messages to one row per payment, with the message count as `deliveries`.

    Messages with the same account, timestamp and bundle are treated as redeliveries of one payment.
    """
    return purchases.groupBy(
        "account_id",
        "event_timestamp",
        F.expr(f"{BUNDLE_EXPR} AS premium_credit"),
        "metric_date",
        "amount",
    ).agg(F.expr("count(*) AS deliveries"))
