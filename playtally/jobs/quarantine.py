"""Data quality jobs that quarantine invalid rows and report on them. The input tables are never modified."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audits, validation
from playtally.sources.exports import in_order
from playtally.sources.schemas import INGESTION_DATE_COLUMNS
from playtally.sources.storage import publishing, require_published, stored
from playtally.sources.tables import Source, Tables, validate_file_schemas
from playtally.telemetry import Telemetry


class RepeatedKeyError(ValueError):
    """Raised when a table that requires unique keys has duplicates, which would inflate revenue and counts."""

    def __init__(self, table_names: list[str], report_df: DataFrame):
        super().__init__(f"repeated keys in {', '.join(table_names)}")
        self.report = report_df


def validate_inputs(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Run `validate_rows` on `source`. A file schema mismatch raises `SchemaError` before any rows are read."""
    if isinstance(source, str):
        validate_file_schemas(spark, source)
    return validate_rows(Tables.open(spark, source), output_dir)


def validate_rows(tables: Tables, output_dir: str) -> DataFrame:
    """Quarantine the rows of the five input tables that fail validation, and return the validation report.

    If there are duplicate keys, raises `RepeatedKeyError` after the results are written.
    """
    with publishing(tables["accounts"].sparkSession, output_dir) as run_dir:
        profile_df = stored(validation.profile_logs(tables), f"{run_dir}/census")
        unknown_accounts_df = stored(
            validation.unknown_accounts(tables, profile_df),
            f"{run_dir}/unknown_accounts",
        )
        candidate_dfs = {
            log: stored(
                validation.find_candidate_violations(
                    log, tables, profile_df, unknown_accounts_df
                ),
                f"{run_dir}/suspect_{log}",
            )
            for log in INGESTION_DATE_COLUMNS
        }
        violations_df = stored(
            validation.find_violations(tables, candidate_dfs, unknown_accounts_df),
            f"{run_dir}/quarantine",
        )
        report_df = stored(
            in_order(
                validation.build_validation_report(tables, profile_df, violations_df)
            ),
            f"{run_dir}/report",
        )
    failed_key_checks = report_df.filter(
        "rule = 'repeated_key' AND bad_rows > 0"
    ).collect()
    if failed_key_checks:
        raise RepeatedKeyError([row.table_name for row in failed_key_checks], report_df)
    return report_df


def audit_checkouts(game: Telemetry, output_dir: str) -> DataFrame:
    """Quarantine, in full, the payment messages excluded from reports, and summarize all messages by outcome."""
    checkouts_df = game.tables["checkouts"]
    prices_df = game.tables["credit_prices"]
    with publishing(checkouts_df.sparkSession, output_dir) as run_dir:
        non_players_df = stored(
            audits.outside_senders(checkouts_df, game.players),
            f"{run_dir}/outside_senders",
        )
        classified_df = audits.classify_checkouts(
            checkouts_df, non_players_df, prices_df, game.window, game.rules
        )
        excluded_df = stored(
            classified_df.filter("outcome != 'counted'"), f"{run_dir}/quarantine"
        )
    return audits.summarize_exclusions(excluded_df, game.daily_payments)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows quarantined by the latest run of either job."""
    return spark.read.parquet(f"{require_published(spark, output_dir)}/quarantine")
