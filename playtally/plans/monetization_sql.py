"""Purchasing and revenue analyses in DuckDB SQL."""

from playtally.plans.preparation_sql import (
    ACCOUNT_DAY_STATE,
    ACTIVE_DAYS,
    COUNTED_CHECKOUTS,
    DAILY_PAYMENTS,
    END,
    IN_WINDOW,
    IS_PLAYER,
    CLASSIFIED_CHECKOUTS,
    COHORT_MEMBERS,
    WINDOW_DAYS,
    with_tables,
)

MONTHLY_SPEND = f"""
SELECT date_trunc('month', metric_date)::DATE AS month, account_id, sum(revenue)::DECIMAL(18, 2) AS spend,
    sum(transactions)::BIGINT AS transactions
FROM ({DAILY_PAYMENTS}) GROUP BY ALL HAVING spend > 0
"""

_PAYING_DAYS = f"SELECT * FROM ({DAILY_PAYMENTS}) WHERE revenue > 0"

_ACCOUNT_MONTHS = f"""
SELECT date_trunc('month', metric_date)::DATE AS month, account_id, first_login_dt,
    count(*) FILTER (is_active_today) AS active_days, bool_or(is_active_customer_today) AS is_customer,
    max(metric_date) FILTER (paid_today) AS paid_on, sum(daily_revenue) AS spend
FROM ({ACCOUNT_DAY_STATE}) GROUP BY ALL
"""

COHORT_VALUE_CURVE = f"""
SELECT cohort_month, age_days, count(DISTINCT m.account_id) AS mature_players,
    count(DISTINCT m.account_id) FILTER (p.revenue > 0) AS converted,
    coalesce(sum(p.revenue), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(p.revenue), 0) / mature_players AS revenue_per_player
FROM (SELECT *, unnest(generate_series(0, {END} - cohort_date))::INT AS age_days FROM ({COHORT_MEMBERS})) m
LEFT JOIN ({DAILY_PAYMENTS}) p
    ON p.account_id = m.account_id AND metric_date BETWEEN cohort_date AND cohort_date + age_days
GROUP BY cohort_month, age_days
"""

PURCHASE_FUNNEL = with_tables(
    """
    SELECT cohort_month, count(*) AS players, count(played_on) AS played, count(bought_on) AS bought,
        count(*) FILTER (EXISTS (FROM paying p WHERE p.account_id = m.account_id AND metric_date > bought_on))
            AS bought_again,
        quantile_cont(bought_on - cohort_date, 0.5) AS median_days_to_buy,
        quantile_cont(bought_on - cohort_date, 0.9) AS p90_days_to_buy
    FROM buyers m GROUP BY cohort_month
    """,
    active=ACTIVE_DAYS,
    paying=_PAYING_DAYS,
    starters=f"""
    SELECT *, (SELECT min(metric_date) FROM active a WHERE a.account_id = m.account_id AND metric_date >= cohort_date)
        AS played_on
    FROM ({COHORT_MEMBERS}) m
    """,
    buyers="""
    SELECT *, (SELECT min(metric_date) FROM paying p WHERE p.account_id = m.account_id AND metric_date >= played_on)
        AS bought_on
    FROM starters m
    """,
)

REPEAT_PURCHASE_GAPS = with_tables(
    """
    SELECT least(n, 10)::INT AS purchase_number, count(*) AS paying_days, sum(revenue)::DECIMAL(18, 2) AS revenue,
        count(gap) AS followed, followed / paying_days AS repeat_rate, median(gap) AS median_gap_days
    FROM numbered GROUP BY purchase_number
    """,
    paying=_PAYING_DAYS,
    numbered="""
    SELECT d.revenue, count(*) FILTER (o.metric_date <= d.metric_date) AS n,
        min(o.metric_date - d.metric_date) FILTER (o.metric_date > d.metric_date) AS gap
    FROM paying d JOIN paying o USING (account_id) GROUP BY account_id, d.metric_date, d.revenue
    """,
)

DORMANT_CUSTOMERS = with_tables(
    """
    SELECT m.month, m.account_id, m.active_days, max(o.paid_on) AS last_paid_date,
        (m.month - last_paid_date)::INT AS days_since_paid, coalesce(sum(o.spend), 0)::DECIMAL(18, 2) AS earlier_revenue
    FROM months m LEFT JOIN months o ON o.account_id = m.account_id AND o.month < m.month
    WHERE m.is_customer AND m.paid_on IS NULL GROUP BY m.month, m.account_id, m.active_days
    """,
    months=_ACCOUNT_MONTHS,
)

REGULARS_MONETIZATION = f"""
SELECT month,
    CASE WHEN active_days = 0 THEN 'absent' WHEN first_login_dt >= month THEN 'newcomer'
        WHEN first_login_dt IS NOT NULL AND 4 * active_days >= 3 * day(last_day(month)) THEN 'regular'
        ELSE 'occasional' END AS tier,
    count(*) AS players, count(paid_on) AS payers, sum(spend)::DECIMAL(18, 2) AS revenue,
    payers / players AS conversion, revenue / players AS revenue_per_player
FROM ({_ACCOUNT_MONTHS}) GROUP BY month, tier
"""

REVENUE_MIX = with_tables(
    """
    SELECT month, dimension, member, count(*) AS transactions, count(*) FILTER (NOT is_priced) AS unpriced,
        sum(amount)::DECIMAL(18, 2) AS revenue, count(DISTINCT account_id) FILTER (amount > 0) AS payers,
        revenue / nullif(any_value(month_total), 0) AS revenue_share
    FROM counted, LATERAL (VALUES
        ('total', 'all'),
        ('provider', CASE WHEN trim(provider, ' ') != '' THEN lower(trim(provider, ' ')) ELSE 'unknown' END),
        ('bundle', coalesce(premium_credit::VARCHAR, '0'))
    ) AS slices(dimension, member)
    GROUP BY month, dimension, member
    """,
    counted=f"""
    SELECT *, date_trunc('month', metric_date)::DATE AS month, sum(amount) OVER (PARTITION BY month) AS month_total
    FROM ({COUNTED_CHECKOUTS})
    """,
)

_REVENUE_BRIDGE_EXPRS = {
    "prior_revenue": "before",
    "new_revenue": "IF(ever = 0, now, 0)",
    "reactivated_revenue": "IF(ever > 0 AND before = 0, now, 0)",
    "expansion": "IF(before > 0, greatest(now - before, 0), 0)",
    "contraction": "IF(now > 0, greatest(before - now, 0), 0)",
    "lost_revenue": "IF(now = 0, before, 0)",
    "revenue": "now",
}
REVENUE_BRIDGE = with_tables(
    f"""
    SELECT month, {', '.join(f'sum({expr})::DECIMAL(18, 2) AS {name}' for name, expr in _REVENUE_BRIDGE_EXPRS.items())}
    FROM standings GROUP BY month
    """,
    months=f"SELECT DISTINCT date_trunc('month', metric_date)::DATE AS month FROM ({WINDOW_DAYS})",
    standings=f"""
    SELECT m.month, sum(IF(s.month = m.month, spend, 0)) AS now, sum(IF(s.month < m.month, spend, 0)) AS ever,
        sum(IF(s.month = m.month - INTERVAL 1 MONTH, spend, 0)) AS before
    FROM months m LEFT JOIN ({MONTHLY_SPEND}) s ON s.month <= m.month GROUP BY m.month, account_id
    """,
)

REVENUE_CONCENTRATION = f"""
SELECT month, n AS payers, sum(spend)::DECIMAL(18, 2) AS revenue, revenue / n AS revenue_per_payer,
    sum(spend) FILTER (i > n - ceil(n / 100)) / revenue AS top_1pct_share,
    sum(spend) FILTER (i > n - ceil(n / 10)) / revenue AS top_10pct_share,
    sum((2 * i - n - 1) * spend) / (n * revenue) AS gini
FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend) AS i, count(*) OVER (PARTITION BY month) AS n
    FROM ({MONTHLY_SPEND})
)
GROUP BY month, n
"""

TOP_SPENDERS = with_tables(
    """
    SELECT s.month, s.place, s.account_id, s.spend AS revenue, s.transactions, o.place AS previous_place
    FROM placed s LEFT JOIN placed o ON o.account_id = s.account_id AND o.month = s.month - INTERVAL 1 MONTH
    WHERE s.place <= 25
    """,
    placed=f"""
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, account_id) AS place FROM ({MONTHLY_SPEND})
    """,
)

_IS_PAID = "request_state IN ('SUCCESS', 'succeeded')"
_NORMALIZED_TIMESTAMP_EXPR = """[
    guess FOR guess IN [event_timestamp::HUGEINT, event_timestamp::HUGEINT * 1000, epoch_ms(event_date)]
    IF guess >= epoch_ms(event_date - 366) AND guess < epoch_ms(event_date + 8)
][1]::BIGINT"""
_PURCHASE_ATTEMPTS = f"""
SELECT min(day) AS started_on, coalesce(min(nullif(lower(trim(provider, ' ')), '')), 'unknown') AS channel,
    coalesce(max(amount) FILTER ({_IS_PAID}), max(amount)) AS price, min(day) FILTER ({_IS_PAID}) AS paid_on,
    CASE WHEN paid_on IS NOT NULL THEN 'paid'
        WHEN bool_or(request_state IN ('FAILED', 'declined', 'canceled')) THEN 'failed'
        WHEN bool_and(request_state IS NOT DISTINCT FROM 'PENDING') THEN 'unfinished'
        ELSE 'unrecognised' END AS outcome,
    min(day) FILTER (request_state = 'REFUNDED') AS refunded_on
FROM (
    SELECT *, list_min([h.value FOR h IN headers IF h.key = 'trace_id']) AS trace, epoch_ms({_NORMALIZED_TIMESTAMP_EXPR})::DATE AS day
    FROM ({CLASSIFIED_CHECKOUTS})
)
WHERE event_date {IN_WINDOW} AND failed_origin IS NULL AND metric_date IS NOT NULL AND {IS_PLAYER}
GROUP BY account_id, trace, IF(trace IS NULL, [event_timestamp, coalesce(premium_credit, 0)], NULL)
"""

PURCHASE_ATTEMPT_OUTCOMES = f"""
SELECT date_trunc('month', started_on)::DATE AS month, channel AS provider, count(*) AS attempts,
    count(paid_on) AS paid, count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'unfinished') AS unfinished, attempts - paid - failed - unfinished AS unrecognised,
    paid / attempts AS success_rate,
    sum(IF(outcome IN ('failed', 'unfinished'), price, 0))::DECIMAL(18, 2) AS unpaid_value,
    sum(IF(outcome = 'unrecognised', price, 0))::DECIMAL(18, 2) AS unrecognised_value
FROM ({_PURCHASE_ATTEMPTS}) WHERE NOT (paid_on IS NULL AND refunded_on IS NOT NULL) GROUP BY month, channel
"""

NET_REVENUE = f"""
SELECT date_trunc('month', paid_on)::DATE AS month, count(*) AS purchases, count(refunded_on) AS refunds,
    sum(price)::DECIMAL(18, 2) AS gross_revenue,
    sum(IF(refunded_on IS NULL, 0, price))::DECIMAL(18, 2) AS refunded_revenue,
    (gross_revenue - refunded_revenue)::DECIMAL(18, 2) AS net_revenue,
    median(refunded_on - paid_on) AS median_days_to_refund
FROM ({_PURCHASE_ATTEMPTS}) WHERE paid_on IS NOT NULL GROUP BY month
"""

_PLAYER_MONTHS = f"""
SELECT date_trunc('month', metric_date)::DATE AS month, account_id, first_login_dt,
    sum(is_active_today::INT)::INT AS active_days, bool_or(paid_today) AS paid, sum(daily_revenue) AS spend
FROM ({ACCOUNT_DAY_STATE}) GROUP BY ALL
"""

ENGAGEMENT_HISTOGRAM = with_tables(
    """
    SELECT *, (
        SELECT avg((other.active_days >= bar.active_days)::INT) FROM users other WHERE other.month = bar.month
    ) AS share_at_least
    FROM bars bar
    """,
    users=f"SELECT * FROM ({_PLAYER_MONTHS}) WHERE active_days > 0",
    bars="""
    SELECT month, active_days, count(*) AS players, count(*) FILTER (paid) AS payers,
        sum(spend)::DECIMAL(18, 2) AS revenue
    FROM users GROUP BY ALL
    """,
)

VINTAGE_MIX = with_tables(
    "SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS revenue_share FROM vintages",
    vintages=f"""
    SELECT month, date_trunc('quarter', first_login_dt)::DATE AS vintage,
        count(*) FILTER (active_days > 0) AS active_users, count(*) FILTER (paid) AS payers,
        sum(spend)::DECIMAL(18, 2) AS revenue
    FROM ({_PLAYER_MONTHS}) GROUP BY ALL
    """,
)

STARTER_BUNDLES = with_tables(
    """
    SELECT first_bundle, first_price, count(DISTINCT account_id) AS buyers,
        count(DISTINCT account_id) FILTER (event_timestamp != first_at) AS bought_again,
        count(DISTINCT account_id) FILTER (amount > first_price) AS traded_up,
        sum(amount)::DECIMAL(18, 2) AS revenue, revenue::DOUBLE / buyers AS revenue_per_buyer
    FROM purchases GROUP BY first_bundle, first_price
    """,
    purchases=f"""
    SELECT *, first_value(coalesce(premium_credit, 0)) OVER in_order AS first_bundle,
        first_value(amount) OVER in_order AS first_price, first_value(event_timestamp) OVER in_order AS first_at
    FROM ({COUNTED_CHECKOUTS}) JOIN ({COHORT_MEMBERS}) USING (account_id) WHERE amount > 0
    WINDOW in_order AS (PARTITION BY account_id ORDER BY {_NORMALIZED_TIMESTAMP_EXPR}, coalesce(premium_credit, 0))
    """,
)
