"""DuckDB SQL queries for the exact baselines used to validate the approximate metrics."""

from playtally.plans.preparation_sql import (
    ACTIVE_DAYS,
    DATE_WINDOW,
    SEGMENT_MEMBERSHIPS,
    WINDOW_DAYS,
    with_tables,
)

EXACT_PERIOD_ACTIVES = f"""
SELECT segment, grain, date_trunc(grain, metric_date)::DATE AS period_start, count(DISTINCT account_id) AS actives
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM ({SEGMENT_MEMBERSHIPS})) GROUP BY ALL
"""

TRAILING_USERS = f"""
SELECT d.metric_date, frame_days, count(DISTINCT account_id) AS active_users
FROM (SELECT metric_date, unnest([7, 30, 60, 90]) AS frame_days FROM ({WINDOW_DAYS})) d
LEFT JOIN ({ACTIVE_DAYS}) a ON a.metric_date <= d.metric_date AND a.metric_date > d.metric_date - frame_days
GROUP BY ALL
"""

EXACT_MONTH_OVERLAP = with_tables(
    """
    SELECT base.month AS base_month, later.month AS later_month, len(base.ids) AS base_users,
        len(list_intersect(base.ids, later.ids)) AS shared_users, shared_users / base_users AS retention
    FROM audiences base JOIN audiences later ON later.month > base.month
    """,
    audiences=f"""
    SELECT date_trunc('month', metric_date)::DATE AS month, list(DISTINCT account_id) AS ids
    FROM ({ACTIVE_DAYS}) GROUP BY ALL
    """,
)

HEAVY_ACCOUNTS = f"""
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, account_id))::INT AS place, account_id,
    count(*) AS account_sessions, (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_sessions
FROM (SELECT *, date_trunc('month', session_start)::DATE AS month FROM ({DATE_WINDOW}))
WHERE account_id IS NOT NULL GROUP BY month, account_id QUALIFY place <= 10
"""
