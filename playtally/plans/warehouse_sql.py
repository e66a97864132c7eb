"""DuckDB SQL for the catalog load control totals and the lifetime tables."""

from playtally.plans.engagement_sql import GROWTH_ACCOUNTING
from playtally.plans.kpis_sql import COHORT_ACCOUNTS, SUMMARY_KPIS
from playtally.plans.preparation_sql import CLASSIFIED_CHECKOUTS, with_tables
from playtally.plans.quality_sql import CHECKOUT_EXCLUSIONS

_IN_LOG_DATE_RANGE = "BETWEEN DATE '2023-07-13' AND DATE '2025-01-22'"

CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS query_name, count(*) AS row_count, coalesce(sum({column}), 0)::DECIMAL(18, 2) AS control_total
    FROM ({statement})
    """
    for name, column, statement in (
        ("summary_kpis", "daily_revenue", SUMMARY_KPIS),
        ("cohort_accounts", "d90_rev", COHORT_ACCOUNTS),
        ("growth_accounting", "actives", GROWTH_ACCOUNTING),
        ("checkout_exclusion_audit", "messages", CHECKOUT_EXCLUSIONS),
    )
)

ACCOUNT_LIFETIMES = with_tables(
    """
    SELECT account_id, is_player, first_day AS firstplay_date, last_day AS lastplay_date,
        coalesce(days, 0) AS play_days, first_spend_dt, last_spend_dt, coalesce(payments, 0) AS purchases,
        coalesce(spend, 0)::DECIMAL(18, 2) AS revenue
    FROM accounts LEFT JOIN played USING (account_id) LEFT JOIN paid USING (account_id)
    """,
    played=f"""
    SELECT account_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days
    FROM (SELECT account_id, session_start::DATE AS day FROM sessions) WHERE day {_IN_LOG_DATE_RANGE} GROUP BY ALL
    """,
    paid=f"""
    SELECT account_id, min(metric_date) AS first_spend_dt, max(metric_date) AS last_spend_dt, count(*) AS payments,
        sum(amount) AS spend
    FROM (
        SELECT DISTINCT account_id, event_timestamp, coalesce(premium_credit, 0), metric_date, amount
        FROM ({CLASSIFIED_CHECKOUTS})
        WHERE request_state IN ('SUCCESS', 'succeeded') AND failed_origin IS NULL AND amount > 0
            AND metric_date {_IN_LOG_DATE_RANGE}
    )
    GROUP BY ALL
    """,
)
