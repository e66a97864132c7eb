"""DuckDB SQL queries for the chart datasets."""

from playtally.plans.kpis_sql import (
    COHORT_ROLLUP,
    DAILY_TOTALS,
    NEW_USERS,
    REPORTING_CALENDAR,
    SUMMARY_KPIS,
)
from playtally.plans.preparation_sql import ACCOUNT_DAY_STATE, with_tables

RETENTION_SERIES = f"""
SELECT metric_date, segment, grain, retention
FROM ({SUMMARY_KPIS}), LATERAL (VALUES
    ('customer', 'day', dod_customer_retention), ('payer', 'day', dod_payer_retention),
    ('customer', 'week', wow_customer_retention), ('payer', 'week', wow_payer_retention),
    ('customer', 'month', mom_customer_retention), ('payer', 'month', mom_payer_retention)
) AS series(segment, grain, retention)
"""

MONTHLY_ROLLUP = with_tables(
    """
    SELECT month, sum(new_users)::BIGINT AS monthly_new_users, sum(new_customers)::BIGINT AS monthly_new_customers,
        monthly_payers, monthly_active_users, monthly_active_customers, max(earned)::DECIMAL(18, 2) AS monthly_revenue
    FROM days JOIN audiences USING (month) GROUP BY ALL
    """,
    days=f"""
    SELECT *, date_trunc('month', metric_date)::DATE AS month,
        sum(daily_revenue) OVER (PARTITION BY month ORDER BY metric_date) AS earned
    FROM ({DAILY_TOTALS}) LEFT JOIN ({NEW_USERS}) USING (metric_date)
    """,
    audiences=f"""
    SELECT date_trunc('month', metric_date)::DATE AS month,
        count(DISTINCT account_id) FILTER (paid_today) AS monthly_payers,
        count(DISTINCT account_id) FILTER (is_active_today) AS monthly_active_users,
        count(DISTINCT account_id) FILTER (is_active_customer_today) AS monthly_active_customers
    FROM ({ACCOUNT_DAY_STATE}) GROUP BY ALL
    """,
)

CONVERSION_REPORT = f"""
SELECT * EXCLUDE (monthly_active_customers, monthly_revenue),
    monthly_new_customers / nullif(monthly_new_users, 0) AS period_first_time_conversion,
    monthly_payers / nullif(monthly_active_users, 0) AS monthly_conversion
FROM ({MONTHLY_ROLLUP})
"""
FIRST_TIME_CONVERSION = (
    f"SELECT month, period_first_time_conversion FROM ({CONVERSION_REPORT})"
)
PAYER_CONVERSION = f"SELECT month, monthly_conversion FROM ({CONVERSION_REPORT})"

COHORT_CONVERSION = f"""
SELECT cohort_date, cohort_size, cohort_d7_converted AS converted, converted / cohort_size AS conversion
FROM ({COHORT_ROLLUP}) WHERE cohort_date IN (SELECT metric_date FROM ({REPORTING_CALENDAR}))
"""

CUSTOMER_SHARE = f"""
SELECT month, monthly_active_customers AS mac, monthly_active_users AS mau, mac / nullif(mau, 0) AS customers_share
FROM ({MONTHLY_ROLLUP})
"""

PURCHASE_RATE = f"""
SELECT month, monthly_payers, monthly_active_customers AS mac, monthly_payers / nullif(mac, 0) AS purchase_rate
FROM ({MONTHLY_ROLLUP})
"""

_LATEST_MONTH = f"""
SELECT month, monthly_active_customers AS customers, monthly_revenue FROM ({MONTHLY_ROLLUP}) ORDER BY month DESC LIMIT 1
"""

LATEST_ARPMAC = f"SELECT month, customers AS mac, monthly_revenue / greatest(mac, 1) AS arpmac FROM ({_LATEST_MONTH})"


def _round_half_even_expr(numerator: str, denominator: str) -> str:
    """Build SQL for integer division with half-even rounding: round half up, then subtract 1 if a tie rounded to odd."""
    abs_numerator = f"abs({numerator})"
    half_up = f"((2 * {abs_numerator} + {denominator}) // (2 * {denominator}))"
    return f"sign({numerator}) * ({half_up} - (2 * ({abs_numerator} % ({denominator})) = {denominator} AND {half_up} % 2 = 1)::INT)"


RUN_RATE_GRID = with_tables(
    """
    SELECT mac, arpmac, (12 * mac * arpmac)::DECIMAL(18, 2) AS annual_run_rate
    FROM (SELECT arpmac, unnest(list_distinct(list(scaled_mac) OVER ())) AS mac FROM scaled)
    """,
    scenarios=f"""
    SELECT customers, (100 * monthly_revenue)::HUGEINT AS cents, unnest([8, 9, 10, 12, 14, 16]) AS tenths
    FROM ({_LATEST_MONTH})
    """,
    scaled=f"""
    SELECT ({_round_half_even_expr('customers * tenths', '10')})::BIGINT AS scaled_mac,
        (({_round_half_even_expr('cents * tenths', '10 * greatest(customers, 1)')})::BIGINT * 0.01)::DECIMAL(18, 2) AS arpmac
    FROM scenarios
    """,
)

OUTPUT_SIZES = with_tables(
    """
    SELECT unnest(['daily_kpis', 'summary_kpis', 'export_csv']) AS output_name, count(*) AS row_count,
        min(metric_date) AS first_date, max(metric_date) AS last_date FROM reported
    UNION ALL SELECT 'retention_series', 6 * count(*), min(metric_date), max(metric_date) FROM reported
    UNION ALL SELECT unnest(['conversion_report', 'customer_share', 'purchase_rate']), count(DISTINCT month_start),
        min(month_start), max(month_start) FROM reported
    UNION ALL SELECT 'cohort_conversion', count(*), min(cohort_date), max(cohort_date) FROM conversions
    UNION ALL SELECT 'run_rate_grid', count(*), NULL, NULL FROM grid
    """,
    reported=REPORTING_CALENDAR,
    conversions=COHORT_CONVERSION,
    grid=RUN_RATE_GRID,
)
