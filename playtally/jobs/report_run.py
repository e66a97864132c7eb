"""End-to-end reporting job: read raw tables and write the daily table, the summary, six reports and a CSV export."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import reports
from playtally.operators.daily import Basis
from playtally.operators.summary import summary_kpis
from playtally.session import tune_shuffle_partitions
from playtally.settings import LAUNCH_DATE, ReportingWindow, utc_today
from playtally.sources.exports import (
    DAILY_VIEW,
    EXPORT_FILE,
    SUMMARY_VIEW,
    in_order,
    publish_view,
    read_csv,
    update_latest,
    write_csv,
)
from playtally.sources.storage import (
    publishing,
    require_published,
    run_concurrently,
    stored,
)
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry

CSV_OUTPUT = "export_csv"
_DATE_COLUMNS = ("metric_date", "cohort_date", "month")


def run_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    start: date = LAUNCH_DATE,
    end: date | None = None,
    basis: Basis = Basis.OBSERVED,
) -> DataFrame:
    """Tune shuffle partitions for the `source` tables and run `write_reports`. The window ends today by default."""
    telemetry = Telemetry.read(
        spark, source, ReportingWindow(start, end or utc_today())
    )
    tune_shuffle_partitions(spark, telemetry.tables)
    return write_reports(telemetry, output_dir, basis)


def write_reports(
    telemetry: Telemetry, output_dir: str, basis: Basis = Basis.OBSERVED
) -> DataFrame:
    """Write all nine outputs and return the row count and date range of each, as read back from storage.

    Only the daily table is computed from the logs. The summary is derived from the persisted daily table, and the
    rest from the persisted summary. Once all nine are written, they replace the previous run's outputs together.
    They are then copied to stable paths: `latest/<name>.parquet` and `latest/summary_kpis.csv`.
    """
    spark = telemetry.players.sparkSession
    with publishing(spark, output_dir) as run_dir:

        def write_output(name: str, df: DataFrame) -> DataFrame:
            path = f"{run_dir}/{name}"
            if name == CSV_OUTPUT:
                write_csv(df, path)
                return read_csv(spark, path, df.schema)
            return stored(in_order(df), path)

        daily = write_output("daily_kpis", telemetry.daily_kpis(basis))
        summary = write_output("summary_kpis", summary_kpis(daily))
        monthly = reports.compute_monthly_rollup(summary)
        derived = {
            "retention_series": reports.retention_series(summary),
            "conversion_report": reports.conversion_report(monthly),
            "cohort_conversion": reports.cohort_conversion(summary),
            "customer_share": reports.customer_share(monthly),
            "purchase_rate": reports.purchase_rate(monthly),
            "run_rate_grid": reports.run_rate_grid(monthly),
            CSV_OUTPUT: summary,
        }
        outputs = {"daily_kpis": daily, "summary_kpis": summary}
        outputs |= run_concurrently(
            spark, lambda name: write_output(name, derived[name]), derived
        )
    for name in outputs:
        update_latest(
            spark,
            f"{run_dir}/{name}",
            output_dir,
            EXPORT_FILE if name == CSV_OUTPUT else f"{name}.parquet",
        )
    return reduce(
        DataFrame.union, (_summarize_output(name, df) for name, df in outputs.items())
    )


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the named output of the latest completed run."""
    run_dir = require_published(spark, output_dir)
    if name == CSV_OUTPUT:
        return read_csv(
            spark,
            f"{run_dir}/{name}",
            spark.read.parquet(f"{run_dir}/summary_kpis").schema,
        )
    return spark.read.parquet(f"{run_dir}/{name}")


def register_temp_views(daily: DataFrame) -> None:
    """Register the daily table and its summary as the temp views df_daily and summary_kpis, cached on first read."""
    publish_view(summary_kpis(publish_view(daily, DAILY_VIEW)), SUMMARY_VIEW)


def _summarize_output(name: str, df: DataFrame) -> DataFrame:
    date_expr = next(
        (column for column in _DATE_COLUMNS if column in df.columns),
        "CAST(NULL AS DATE)",
    )
    return df.selectExpr(
        f"'{name}' AS output_name",
        "count(*) AS row_count",
        f"min({date_expr}) AS first_date",
        f"max({date_expr}) AS last_date",
    )
