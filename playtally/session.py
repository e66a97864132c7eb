"""SparkSession setup and performance tuning. None of these settings affect query results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.joins import estimate_size_bytes
from playtally.sources.schemas import INGESTION_DATE_COLUMNS
from playtally.sources.tables import Tables

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single daily KPI plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams and cached plans run in cloned sessions, which share the codegen cache only when isolation is disabled.
    "spark.sql.artifact.isolation.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each ledger row explodes into about ten daily rows, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow adaptive query execution (AQE) to coalesce and split the partitions of cached micro-batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Compressed log rows expand up to 6x during aggregation, so this keeps each task well under 1 GB.
LOG_BYTES_PER_PARTITION = 128 * 1024**2
MOST_PARTITIONS = 50_000

# Merging a micro-batch into stored tables is a row-level operation that needs about 20x its compressed size.
BATCH_BYTES_PER_PARTITION = 16 * 1024**2

# Spark estimates the size of a table without statistics at several exabytes.
_UNKNOWN_SIZE_THRESHOLD = 2**60
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` and spark-submit configs override the recommended settings."""
    builder_conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("playtally").config(map=builder_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    submit_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in builder_conf and not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, tables: Tables) -> None:
    """Increase the initial shuffle partition count to fit the larger log table, unless it is already configured.

    AQE coalesces small partitions, but never splits large partitions in an aggregation.
    """
    log_bytes = max(
        estimate_size_bytes(tables[table]) for table in INGESTION_DATE_COLUMNS
    )
    if log_bytes >= _UNKNOWN_SIZE_THRESHOLD or spark.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ):
        return
    num_partitions = min(log_bytes // LOG_BYTES_PER_PARTITION, MOST_PARTITIONS)
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, str(num_partitions))


def tune_batch_shuffle_partitions(spark: SparkSession, batch_df: DataFrame) -> None:
    """Bound the shuffle partition size for a micro-batch, using at least the partition count configured on `spark`.

    A stream runs in its own clone of `spark`, and only that clone is modified. The advisory partition size is also
    set so that AQE does not coalesce the partitions into larger ones, unless `spark` already configures a size.
    """
    batch_bytes = estimate_size_bytes(batch_df)
    required_count = (
        min(batch_bytes // BATCH_BYTES_PER_PARTITION + 1, MOST_PARTITIONS)
        if batch_bytes < _UNKNOWN_SIZE_THRESHOLD
        else 0
    )
    default_count = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    batch_conf = batch_df.sparkSession.conf
    for key in (_SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY):
        batch_conf.set(key, str(max(required_count, default_count)))
    batch_conf.set(
        _ADVISORY_SIZE_KEY,
        spark.conf.get(_ADVISORY_SIZE_KEY, None) or str(BATCH_BYTES_PER_PARTITION),
    )
