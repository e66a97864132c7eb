"""DuckDB SQL queries for the expected output of the incremental jobs."""

from playtally.plans.kpis_sql import DAILY_KPIS
from playtally.plans.preparation_sql import (
    ACCOUNT_DAY_STATE,
    COUNTED_CHECKOUTS,
    DATE_WINDOW,
    with_tables,
)
from playtally.plans.quality_sql import build_daily_kpis_as_of_query

MERGED_ACCOUNT_DAYS = with_tables(
    f"SELECT * FROM ({ACCOUNT_DAY_STATE}) JOIN batches USING (metric_date, account_id)",
    landings=f"""
    SELECT session_start::DATE AS metric_date, account_id, load_date AS landed FROM ({DATE_WINDOW})
    UNION ALL SELECT metric_date, account_id, event_date FROM ({COUNTED_CHECKOUTS})
    """,
    batches="""
    SELECT metric_date, account_id,
        max(CASE WHEN landed <= DATE '2024-12-31' THEN 1 WHEN landed <= DATE '2025-01-08' THEN 2 ELSE 3 END)
            AS last_batch
    FROM landings GROUP BY ALL
    """,
)

REFRESHED_DAILY_KPIS = with_tables(
    """
    SELECT *, CASE
        WHEN metric_date NOT IN (SELECT metric_date FROM earlier) THEN 'inserted'
        WHEN metric_date IN (SELECT metric_date FROM (FROM latest INTERSECT FROM earlier)) THEN 'unchanged'
        ELSE 'updated' END AS merge_action
    FROM latest
    """,
    earlier=build_daily_kpis_as_of_query(7),
    latest=DAILY_KPIS,
)

BACKFILLED_DAILY_KPIS = f"SELECT *, IF(metric_date <= DATE '2024-03-31', 1, 2) AS run_number FROM ({DAILY_KPIS})"
