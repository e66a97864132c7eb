"""DuckDB SQL for the models whose results can be computed exactly."""

from playtally.plans.engagement_sql import SEGMENT_TRANSITIONS
from playtally.plans.kpis_sql import SUMMARY_KPIS
from playtally.plans.preparation_sql import END, START, with_tables

SEGMENT_FORECAST = f"""
WITH RECURSIVE
seen AS (SELECT * FROM ({SEGMENT_TRANSITIONS}) WHERE month <= DATE '2024-12-01'),
chances AS (
    SELECT from_state, to_state, sum(players) / sum(sum(players)) OVER (PARTITION BY from_state) AS chance
    FROM seen GROUP BY from_state, to_state
),
steps(months_ahead, state, players) AS (
    SELECT 0, to_state, players::DOUBLE FROM seen WHERE month = DATE '2024-12-01'
    UNION ALL
    SELECT months_ahead + 1, coalesce(to_state, state), sum(players * coalesce(chance, 1))
    FROM steps LEFT JOIN chances ON from_state = state WHERE months_ahead < 12 GROUP BY ALL
),
cells AS (SELECT range::INT AS months_ahead, unnest(['payer', 'customer', 'user', 'lapsed']) AS state FROM range(13))
SELECT months_ahead, state, coalesce(sum(players), 0) AS expected_players
FROM cells LEFT JOIN steps USING (months_ahead, state) GROUP BY ALL
"""

MONTH_END_PROJECTION = with_tables(
    """
    SELECT metric_date, measure, so_far,
        CASE WHEN metric_date = last_day(metric_date) THEN so_far
            ELSE so_far * median(actual / nullif(so_far, 0)) OVER earlier_months END AS projected,
        actual
    FROM series LEFT JOIN month_ends USING (month_start, measure)
    WINDOW earlier_months AS (
        PARTITION BY measure, day(metric_date) ORDER BY metric_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
    )
    """,
    series=f"""
    SELECT metric_date, month_start, measure, value::DOUBLE AS so_far
    FROM ({SUMMARY_KPIS}), LATERAL (VALUES
        ('monthly_active_users', monthly_active_users), ('monthly_active_customers', monthly_active_customers),
        ('monthly_payers', monthly_payers), ('monthly_revenue', monthly_revenue)
    ) AS measures(measure, value)
    WHERE month_start >= {START} AND metric_date <= {END}
    """,
    month_ends=f"""
    SELECT DISTINCT ON (month_start, measure) month_start, measure, so_far AS actual
    FROM series WHERE last_day(month_start) <= {END} ORDER BY metric_date DESC
    """,
)
