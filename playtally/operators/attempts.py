"""Group pending, paid, failed and refund messages into purchase attempts.

The KPIs count only paid messages. These operators measure revenue lost to unpaid attempts and refunds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import dates
from playtally.functions.dates import MONTH
from playtally.functions.expressions import (
    count_where,
    exprs,
    money_sum,
    quoted,
    safe_divide,
)
from playtally.operators.checkouts import (
    BUNDLE_EXPR,
    NORMALIZED_TIMESTAMP_EXPR,
    PROVIDER_EXPR,
    filter_attributable_checkouts,
    build_validation_checks,
    priced_checkouts,
    state_in_expr,
)
from playtally.settings import CHECKOUT_RULES, CheckoutRules, ReportingWindow


def build_purchase_attempts(
    checkouts: DataFrame,
    credit_prices: DataFrame,
    window: ReportingWindow,
    rules: CheckoutRules = CHECKOUT_RULES,
) -> DataFrame:
    """Return one row per account and attempt, from messages in the window that pass all checks except the state check.

    Messages are grouped by the attempt header, falling back to timestamp and bundle. `amount` is the amount paid,
    or the list price if unpaid. Dates come from `NORMALIZED_TIMESTAMP_EXPR`, so bad timestamps do not map to 1970.
    """
    checks = [
        condition
        for reason, condition in build_validation_checks(rules).items()
        if reason != "not_successful"
    ]
    messages = checkouts.filter(
        " AND ".join([dates.within("event_date", window), *checks])
    )
    attempt_id = f"array_min(filter(headers, header -> header.key = {quoted(rules.attempt_header)}).value)"
    is_paid = state_in_expr(rules.paid_states)
    is_known = state_in_expr(
        rules.paid_states
        + rules.pending_states
        + rules.failed_states
        + rules.refund_states
    )
    return (
        filter_attributable_checkouts(priced_checkouts(messages, credit_prices))
        .withColumn("happened_at", F.expr(NORMALIZED_TIMESTAMP_EXPR))
        .withColumn("metric_date", F.expr(dates.epoch_millis_to_date("happened_at")))
        .groupBy(
            *exprs(
                "account_id",
                f"coalesce({attempt_id}, concat_ws('/', event_timestamp, {BUNDLE_EXPR})) AS attempt",
            )
        )
        .agg(
            *exprs(
                "min(metric_date) AS started_on",
                f"coalesce(min({PROVIDER_EXPR}), 'unknown') AS provider",
                f"coalesce(max(IF({is_paid}, amount, NULL)), max(amount)) AS amount",
                f"min(IF({is_paid}, metric_date, NULL)) AS paid_on",
                f"min(IF({state_in_expr(rules.failed_states)}, metric_date, NULL)) AS failed_on",
                f"min(IF({state_in_expr(rules.refund_states)}, metric_date, NULL)) AS refunded_on",
                f"bool_or(({is_known}) IS NOT TRUE) AS has_unknown_state",
            )
        )
    )


def summarize_attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Count paid, failed and pending attempts and sum the unpaid list value, per month and provider.

    An attempt that is neither paid nor failed is `unrecognised` if any of its messages has a null or unknown state,
    such as a misspelt success state. It may have been paid, so its value is reported separately.
    Refunded attempts with no paid message are excluded: the payment either predates the window or is missing.
    """
    is_open = "paid_on IS NULL AND failed_on IS NULL"
    is_unrecognised = f"({is_open} AND has_unknown_state)"
    return (
        attempts.filter("paid_on IS NOT NULL OR refunded_on IS NULL")
        .groupBy(*exprs(f"{MONTH.start('started_on')} AS month", "provider"))
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count(paid_on) AS paid",
                f"{count_where('paid_on IS NULL AND failed_on IS NOT NULL')} AS failed",
                f"{count_where(f'{is_open} AND NOT has_unknown_state')} AS unfinished",
                f"{count_where(is_unrecognised)} AS unrecognised",
                f"{safe_divide('count(paid_on)', 'count(*)')} AS success_rate",
                f"{money_sum('amount', f'paid_on IS NULL AND NOT {is_unrecognised}')} AS unpaid_value",
                f"{money_sum('amount', is_unrecognised)} AS unrecognised_value",
            )
        )
    )


def net_revenue(attempts: DataFrame) -> DataFrame:
    """Compute revenue net of later refunds per purchase month, counting each paid attempt once."""
    is_refunded = "refunded_on IS NOT NULL"
    return (
        attempts.filter("paid_on IS NOT NULL")
        .groupBy(*exprs(f"{MONTH.start('paid_on')} AS month"))
        .agg(
            *exprs(
                "count(*) AS purchases",
                "count(refunded_on) AS refunds",
                f"{money_sum('amount')} AS gross_revenue",
                f"{money_sum('amount', is_refunded)} AS refunded_revenue",
                f"{money_sum('amount', f'NOT {is_refunded}')} AS net_revenue",
                "percentile(datediff(refunded_on, paid_on), 0.5) AS median_days_to_refund",
            )
        )
    )
