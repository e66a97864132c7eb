"""Expected output of the streaming jobs after they have processed all input, in DuckDB SQL.

For the account-day panel and the cohort rollup, see `preparation_sql.ACCOUNT_DAY_STATE` and `kpis_sql.COHORT_ROLLUP`.
"""

from playtally.plans.preparation_sql import (
    ACTIVE_DAYS,
    COUNTED_CHECKOUTS,
    DATE_WINDOW,
    END,
    IS_PLAYER,
    with_tables,
)

DISTINCT_PAYMENTS = f"""
SELECT DISTINCT account_id, event_timestamp, coalesce(premium_credit, 0) AS premium_credit, metric_date, amount
FROM ({COUNTED_CHECKOUTS})
"""

REVENUE_BY_PAYMENT_DAY = f"""
SELECT metric_date, sum(amount)::DECIMAL(18, 2) AS daily_revenue, count(*) AS daily_transactions
FROM ({COUNTED_CHECKOUTS}) GROUP BY ALL
"""

PERIOD_ACTIVES = f"""
SELECT grain, date_trunc(grain, metric_date)::DATE AS period_start, count(DISTINCT account_id) AS active_users,
    count(DISTINCT account_id) FILTER (metric_date >= first_spend_dt) AS active_customers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({ACTIVE_DAYS}))
LEFT JOIN lifetime_revenue USING (account_id)
GROUP BY ALL
"""

REGULAR_STATUS = with_tables(
    f"""
    SELECT account_id, count(*) AS active_days, max(metric_date) AS last_active,
        min(metric_date) FILTER (qualifies) AS first_regular,
        bool_or(qualifies AND metric_date = {END}) IS TRUE AS is_regular
    FROM judged GROUP BY account_id
    """,
    judged=f"""
    SELECT *, firstplay_date + 6 <= metric_date
        AND count(*) OVER (PARTITION BY account_id ORDER BY metric_date RANGE INTERVAL 6 DAYS PRECEDING) >= 6
        AS qualifies
    FROM ({ACTIVE_DAYS}) JOIN accounts USING (account_id)
    """,
)

# Assumes rows are processed in load date order. Otherwise more rows count as late because their day is already closed.
PROVISIONAL_KPIS = with_tables(
    """
    SELECT metric_date,
        IF(metric_date + 2 < (SELECT min(clock) FROM clocks HAVING count(clock) = 2), 'closed', 'provisional')
            AS status,
        count(DISTINCT account_id) FILTER (amount IS NULL AND on_time) AS active_users,
        coalesce(sum(amount) FILTER (on_time), 0)::DECIMAL(18, 2) AS revenue,
        count(amount) FILTER (on_time) AS transactions,
        count(DISTINCT account_id) FILTER (amount IS NULL) - active_users AS late_users,
        coalesce(sum(amount) FILTER (NOT on_time), 0)::DECIMAL(18, 2) AS late_revenue,
        count(amount) - transactions AS late_transactions
    FROM (SELECT *, (landed > metric_date + 2) IS NOT TRUE AS on_time FROM arrivals) GROUP BY metric_date
    """,
    arrivals=f"""
    SELECT session_start::DATE AS metric_date, account_id, load_date AS landed, NULL AS amount
    FROM ({DATE_WINDOW}) WHERE {IS_PLAYER}
    UNION ALL SELECT metric_date, account_id, event_date, amount FROM ({COUNTED_CHECKOUTS})
    """,
    clocks="SELECT max(landed) AS clock FROM arrivals GROUP BY amount IS NULL",
)
