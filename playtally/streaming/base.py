"""The file source and checkpointed base class shared by the streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.session import tune_batch_shuffle_partitions
from playtally.settings import CHECKOUT_RULES, CheckoutRules, ReportingWindow
from playtally.sources.schemas import INGESTION_DATE_COLUMNS, SCHEMAS
from playtally.sources.storage import Folder, pin_settings
from playtally.sources.tables import Tables, get_table_path
from playtally.telemetry import Telemetry


@dataclass(frozen=True)
class Feed:
    """The tables under `data_dir`, with the session and checkout logs read as Parquet file streams.

    A micro-batch is limited per log by `files_per_batch` if set, otherwise by `bytes_per_batch`, otherwise not at all.
    Each file is read only once, so a job's window cannot change later. Use an end of `date.max` to run indefinitely.
    """

    spark: SparkSession
    data_dir: str
    window: ReportingWindow
    rules: CheckoutRules = CHECKOUT_RULES
    files_per_batch: int | None = None
    bytes_per_batch: int | None = 16 * 1024**3

    def snapshot(self) -> Telemetry:
        """Return a static view of the current tables. Call it per batch to pick up new accounts and prices."""
        return Telemetry(
            Tables.from_files(self.spark, self.data_dir), self.window, self.rules
        )

    def live(self) -> Telemetry:
        """Return telemetry whose row-level attributes, such as `sessions` and `events`, are streaming DataFrames."""
        static_tables = self.snapshot().tables
        tables = Tables(
            lambda table: (
                self._stream(table)
                if table in INGESTION_DATE_COLUMNS
                else static_tables[table]
            )
        )
        return Telemetry(tables, self.window, self.rules)

    def _stream(self, table: str) -> DataFrame:
        # By default, Spark skips files modified more than a week before the newest file.
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        path = get_table_path(self.data_dir, table)
        # Spark can only stream a single-file table if its path is a glob pattern.
        return reader.parquet(
            path if Folder(self.spark, path).exists() else f"{path[:-1]}[{path[-1]}]"
        )


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables under `folder`, which also holds the checkpoint.

    Rows may arrive weeks late and must still count, so a watermark could never evict per-account state. State is
    kept in date-partitioned stored tables instead, and a batch reads only the partitions it affects. Spark replays
    an unfinished batch with the same ID and tables skip IDs they have committed, so each row counts exactly once.
    """

    def __init__(self, source: Feed, folder: str):
        self.feed = source
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, using `every` as the trigger interval. If it is omitted, stop once caught up."""
        pin_settings(
            self.feed.spark, self.folder, window=self.feed.window, rules=self.feed.rules
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream().writeStream.foreachBatch(self._run_batch).trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process every file that has landed since the last run, and return the result."""
        self.start().awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Tune shuffle partitions and apply the batch, which may hold anything from a minute to years of logs."""
        tune_batch_shuffle_partitions(self.feed.spark, batch_df)
        self.apply(batch_df, batch_id)
