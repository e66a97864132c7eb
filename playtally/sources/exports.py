"""Export reports as SQL views and CSV files.

These helpers are intended for reports with a few rows per day, which stay small regardless of input volume.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources.storage import Folder

DAILY_VIEW = "df_daily"
SUMMARY_VIEW = "summary_kpis"
EXPORT_FILE = "summary_kpis.csv"

_CSV_OPTIONS = {"header": True, "nullValue": "NA"}

log = logging.getLogger(__name__)


def in_order(report_df: DataFrame) -> DataFrame:
    """Return the report as a single partition sorted by its first column (the date column, if it has one)."""
    return report_df.repartition(1).sortWithinPartitions(report_df.columns[0])


def publish_view(report_df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view of the report, sorted by date. The view is cached on first read."""
    sorted_df = in_order(report_df)
    sorted_df.createOrReplaceTempView(name)
    # Unpersist first: an identical plan may have a stale cache entry from before its source files changed.
    return sorted_df.unpersist().persist()


def report_row_count(spark: SparkSession, view: str) -> int:
    row_count = spark.table(view).count()
    log.info("%s has %d rows", view, row_count)
    return row_count


def build_row_counts(daily_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return a single row with the counts `df_daily_rows` and `summary_rows`."""
    tagged_df = daily_df.selectExpr("true AS is_daily").union(
        summary_df.selectExpr("false AS is_daily")
    )
    return tagged_df.selectExpr(
        "count_if(is_daily) AS df_daily_rows", "count_if(NOT is_daily) AS summary_rows"
    )


def write_csv(report_df: DataFrame, path: str) -> None:
    """Write a report to the new folder `path` as a single CSV file with a header, using NA for nulls."""
    in_order(report_df).write.csv(path, **_CSV_OPTIONS)


def update_latest(spark: SparkSession, path: str, output_dir: str, name: str) -> None:
    """Copy the single part file in `path` to `<output_dir>/latest/<name>`, a stable path for downstream tools."""
    report_dir = Folder(spark, path)
    (part_file,) = (file for file in report_dir.names() if file.startswith("part-"))
    report_dir.copy(part_file, f"{output_dir}/latest/{name}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by `write_csv`, failing if the header or any value does not match `schema`."""
    return spark.read.csv(
        path, schema, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
