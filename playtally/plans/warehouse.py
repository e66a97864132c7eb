"""Jobs that provide the input tables: loading them into a catalog, and deriving the lifetime tables from the logs."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.expressions import to_money, money_sum
from playtally.jobs.lifetime_tables import read_lifetime_table, write_lifetime_tables
from playtally.queries import run_query
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.catalog import load_tables
from playtally.sources.schemas import SCHEMAS
from playtally.sources.storage import create_scratch_folder
from playtally.sources.tables import Source, Tables
from playtally.telemetry import Telemetry

CATALOG_NAMES = {table: f"playtally.raw_{table}" for table in SCHEMAS}

# Queries used to validate a load, each mapped to the column that is summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    "summary_kpis": "daily_revenue",
    "cohort_accounts": "d90_rev",
    "growth_accounting": "actives",
    "checkout_exclusion_audit": "messages",
}

# Date range covered by the logs. Rows dated outside it come from incorrect clocks.
LOG_DATE_RANGE = ReportingWindow(date(2023, 7, 13), date(2025, 1, 22))


def catalog_run(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
    names: Mapping[str, str] = CATALOG_NAMES,
) -> DataFrame:
    """Load the five input tables into the catalog, run the validation queries, and return their control totals."""
    tables = Tables.open(spark, data)
    load_tables(spark, {names[table]: tables[table] for table in SCHEMAS}, output_dir)
    control_totals = (
        run_query(
            spark, query, names, window, create_scratch_folder(spark, query, output_dir)
        ).selectExpr(
            f"'{query}' AS query_name",
            "count(*) AS row_count",
            f"{money_sum(column)} AS control_total",
        )
        for query, column in CONTROL_TOTAL_COLUMNS.items()
    )
    return reduce(DataFrame.union, control_totals)


def lifetime_tables_build(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = LOG_DATE_RANGE,
    output_dir: str | None = None,
    catalog_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build and write the per-account lifetime engagement and spend tables from the full logs; return them joined."""
    output_dir = output_dir or create_scratch_folder(spark, "lifetime-tables")
    write_lifetime_tables(
        Telemetry.read(spark, data, window), output_dir, catalog_names
    )
    engagement, spend = (
        read_lifetime_table(spark, output_dir, table)
        for table in ("accounts", "lifetime_revenue")
    )
    return engagement.join(spend, "account_id", "left").selectExpr(
        "* EXCEPT (purchases, revenue)",
        "coalesce(purchases, 0) AS purchases",
        f"{to_money('revenue')} AS revenue",
    )
