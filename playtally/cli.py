"""The command line: `python -m playtally COMMAND ...`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.account_days import AccountDayTable
from playtally.jobs.backfill import KpiBackfill
from playtally.jobs.quarantine import RepeatedKeyError, validate_rows
from playtally.jobs.refresh import DailyKpiTable
from playtally.jobs.report_run import register_temp_views, write_reports
from playtally.operators.daily import Basis
from playtally.queries import get_builtin_queries, run_query
from playtally.session import build_session, tune_shuffle_partitions
from playtally.settings import LAUNCH_DATE, ReportingWindow, utc_today
from playtally.sources.schemas import SCHEMAS, SchemaError
from playtally.sources.storage import SettingsChangedError, pin_settings
from playtally.sources.tables import Tables, validate_file_schemas
from playtally.streaming.activity import AccountDays, PeriodActives, RegularStatus
from playtally.streaming.base import Feed
from playtally.streaming.payments import CheckoutIngest, CohortRollup, DailyRevenue
from playtally.streaming.provisional import ProvisionalKpis
from playtally.telemetry import Telemetry

MAX_DISPLAY_ROWS = 40

STREAM_JOBS = {
    "checkout_ingest": CheckoutIngest,
    "daily_revenue": DailyRevenue,
    "cohort_rollup": CohortRollup,
    "period_actives": PeriodActives,
    "regular_status": RegularStatus,
    "account_days": AccountDays,
    "provisional_kpis": ProvisionalKpis,
}

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the inputs are missing or unfit, or do not fit the output folder."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.end < options.start:
        parser.error(f"--end {options.end} is before --start {options.start}")
    if (
        options.command == "query"
        and options.table
        and options.name.startswith("stream_")
    ):
        parser.error(f"{options.name} follows log files, so it needs --data-dir")
    if options.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig()
    logging.getLogger("playtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        tables = _load_validated_tables(spark, options)
        tune_shuffle_partitions(spark, tables)
        result = options.run(
            spark,
            Telemetry(tables, ReportingWindow(options.start, options.end)),
            options,
        )
    except (
        AnalysisException,
        SchemaError,
        RepeatedKeyError,
        SettingsChangedError,
    ) as problem:
        print(f"playtally: {problem}", file=sys.stderr)
        return 1
    if options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _load_validated_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.data_dir is None:
        return Tables.from_catalog(spark, dict(options.table))
    validate_file_schemas(spark, options.data_dir)
    return Tables.from_files(spark, options.data_dir)


def _validate(
    spark: SparkSession, game: Telemetry, options: argparse.Namespace
) -> DataFrame:
    """Check the five raw tables and set offending rows aside."""
    return validate_rows(game.tables, options.output_dir)


def _report(
    spark: SparkSession, game: Telemetry, options: argparse.Namespace
) -> DataFrame:
    """Store the daily table, the summary, six reports and the CSV export."""
    return write_reports(game, options.output_dir, Basis(options.basis))


def _refresh(
    spark: SparkSession, game: Telemetry, options: argparse.Namespace
) -> DataFrame:
    """Advance the stored daily table to the end date."""
    table = DailyKpiTable(spark, options.output_dir, options.overlap_days)
    table.refresh(game)
    return table.read().groupBy("merge_action").count()


def _backfill(
    spark: SparkSession, game: Telemetry, options: argparse.Namespace
) -> None:
    """Store the months of the daily table that are still missing."""
    months = KpiBackfill(game, options.output_dir).run(options.stop_after)
    print(f"stored {len(months)} months:", *(f"{month:%Y-%m}" for month in months))


def _upsert(spark: SparkSession, game: Telemetry, options: argparse.Namespace) -> None:
    """Merge one batch of newly landed log rows into the stored account-day table."""
    pin_settings(spark, options.output_dir, window=game.window, rules=game.rules)
    batch = game.landed(options.landed_after, options.landed_through)
    AccountDayTable(spark, options.output_dir, game.tables.id_type).add(
        batch.ledger, options.batch
    )


def _stream(
    spark: SparkSession, game: Telemetry, options: argparse.Namespace
) -> DataFrame:
    """Fold newly landed log files into a stored table, once or for as long as the job is left running."""
    job = STREAM_JOBS[options.job](
        Feed(spark, options.data_dir, game.window), options.output_dir
    )
    job.start(options.every).awaitTermination()
    return job.read()


def _sql(
    spark: SparkSession, game: Telemetry, options: argparse.Namespace
) -> DataFrame:
    """Run a SQL statement over the views df_daily and summary_kpis."""
    register_temp_views(game.daily_kpis(Basis(options.basis)))
    return spark.sql(options.statement)


def _query(
    spark: SparkSession, game: Telemetry, options: argparse.Namespace
) -> DataFrame:
    """Run any ready-made query, models included."""
    return run_query(
        spark,
        options.name,
        options.data_dir or dict(options.table),
        game.window,
        options.output_dir,
    )


def _catalog_name(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if table not in SCHEMAS or not name:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=NAME, where INPUT is one of {', '.join(SCHEMAS)}"
        )
    return table, name


def _build_option_parser(flag: str, **spec) -> argparse.ArgumentParser:
    """An option that several commands share."""
    holder = argparse.ArgumentParser(add_help=False)
    holder.add_argument(flag, **spec)
    return holder


def _build_source_parser() -> argparse.ArgumentParser:
    holder = argparse.ArgumentParser(add_help=False)
    source = holder.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder with the five Parquet tables")
    source.add_argument(
        "--table",
        action="append",
        type=_catalog_name,
        metavar="INPUT=NAME",
        help="read from the catalog instead; repeat for each input that has another name there",
    )
    return holder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally", description="Engagement and revenue analytics for games."
    )
    parser.set_defaults(start=LAUNCH_DATE, end=date.max, save=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    inputs = _build_source_parser()
    files = _build_option_parser(
        "--data-dir", required=True, help="folder with the five Parquet tables"
    )
    output = _build_option_parser(
        "--output-dir", required=True, help="folder that the job keeps its tables in"
    )
    start = _build_option_parser(
        "--start",
        default=LAUNCH_DATE,
        help=f"first day (default {LAUNCH_DATE})",
        **_DATE_ARG_KWARGS,
    )
    end = _build_option_parser(
        "--end",
        default=utc_today(),
        help="last day (default today, in UTC)",
        **_DATE_ARG_KWARGS,
    )
    basis = _build_option_parser(
        "--basis",
        choices=[choice.value for choice in Basis],
        default=Basis.OBSERVED.value,
    )
    save = _build_option_parser(
        "--save",
        metavar="NEW_FOLDER",
        help="write all rows as Parquet instead of showing the first",
    )
    master = _build_option_parser(
        "--master", help="Spark master, if spark-submit does not set it"
    )

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=[*shared, master]
        )
        added.set_defaults(run=run)
        return added

    command(_validate, inputs, output)
    command(_report, inputs, output, start, end, basis)

    refresh = command(_refresh, inputs, output, start, end)
    refresh.add_argument(
        "--overlap-days",
        type=int,
        default=1,
        help="landing days before the last run to read again",
    )

    backfill = command(_backfill, inputs, output, start, end)
    backfill.add_argument(
        "--stop-after", help="stop once this day's month is stored", **_DATE_ARG_KWARGS
    )

    # The next two see each row only once, so their window has no end that could cut one off.
    upsert = command(_upsert, inputs, output, start)
    upsert.add_argument(
        "--batch",
        type=int,
        required=True,
        help="the batch's number; a repeated one is skipped",
    )
    upsert.add_argument("--landed-after", **_DATE_ARG_KWARGS)
    upsert.add_argument("--landed-through", **_DATE_ARG_KWARGS)

    stream = command(_stream, files, output, start)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )

    sql = command(_sql, inputs, start, end, basis, save)
    sql.add_argument("statement")

    query = command(_query, inputs, start, end, save)
    query.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="NAME",
        help="a name shown by `list`",
    )
    query.add_argument(
        "--output-dir", help="folder for what the query stores, if not a new one"
    )
    return parser
