"""Replay the incremental jobs over previously ingested logs.

In production, a scheduler would call the classes in `playtally.jobs` once per batch. These replays process the same
rows in ingestion order, which rebuilds a table from scratch and shows that the result matches a full recomputation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.account_days import AccountDayTable
from playtally.jobs.backfill import KpiBackfill
from playtally.jobs.refresh import DailyKpiTable
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.storage import cached, create_scratch_folder
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def account_days_upsert(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 12, 31), date(2025, 1, 8)),
    deliveries: Sequence[int] = (1, 2, 2, 3),
) -> DataFrame:
    """Upsert the logs into a persisted account-day table in batches, and return the table.

    `cuts` holds each batch's inclusive ingestion cutoff date; one final batch contains the remaining rows.
    `deliveries` lists the 1-based batch IDs in submission order; resubmitting a batch is idempotent.
    """
    telemetry = Telemetry.read(spark, data, window)
    table = AccountDayTable(
        spark, output_dir or create_scratch_folder(spark, "account-days")
    )
    boundaries = [None, *cuts, None]
    # Every batch joins to the same player lifetime dates, so cache them to read and shuffle them only once.
    with cached(telemetry.lifetime_dates):
        for batch_id in deliveries:
            table.add(
                telemetry.landed(
                    after=boundaries[batch_id - 1], through=boundaries[batch_id]
                ).ledger,
                batch_id,
            )
    return table.read()


def daily_kpis_refresh(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
    days_ago: int = 7,
) -> DataFrame:
    """Write the daily table as of `days_ago`, refresh it to the window end, and return it with each merge action."""
    telemetry = Telemetry.read(spark, data, window)
    table = DailyKpiTable(
        spark, output_dir or create_scratch_folder(spark, "daily-kpis")
    )
    table.refresh(telemetry.as_of(window.days_before_end(days_ago)))
    table.refresh(telemetry)
    return table.read().drop("run_date")


def daily_kpis_backfill(
    spark: SparkSession,
    data: Source,
    window: ReportingWindow = DEFAULT_WINDOW,
    output_dir: str | None = None,
    pause_after: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill the daily table through the month of `pause_after`, resume for the remaining months, and return it."""
    backfill = KpiBackfill(
        Telemetry.read(spark, data, window),
        output_dir or create_scratch_folder(spark, "backfill"),
    )
    backfill.run(stop_after=pause_after)
    backfill.run()
    return backfill.read()
