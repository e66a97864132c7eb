"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.expressions import exprs
from playtally.functions.joins import join_lookup
from playtally.sources.storage import create_scratch_folder, stored

# Join key for documents. It is never null, and distinguishes different texts with the same id or a null id.
DOCUMENT_KEY = ["doc", "variant"]
DOCUMENT_KEY_SQL = (
    "coalesce(CAST(doc_id AS BIGINT), 0) AS doc",
    "hash(doc_id IS NULL, text) AS variant",
)

TEXT_BYTES_SQL = "CAST(coalesce(text, '') AS BINARY)"


def checkpoint_to_storage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table in the cluster's shared scratch folder and read it back."""
    return stored(df, create_scratch_folder(df.sparkSession, name))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join on `key` without a broadcast, salting by the `spread_by` column to spread skewed keys over all partitions.

    Each row of `lookup_df` is replicated only for the salts that occur with its key. `df` is read twice.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df)))
    )
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def add_row_number(df: DataFrame, within: str, order: str) -> DataFrame:
    """Add a zero-based row number, `place`, partitioned by the `within` column and ordered by the `order` column.

    Unlike a window function, this spreads a large group over many tasks. Each task numbers one range, which is then
    offset by the sizes of the preceding ranges. Ties are split by input partition id, which is stable across retries.
    """
    partitioned_df = df.withColumn("part", F.spark_partition_id()).repartitionByRange(
        within, order, "part"
    )
    run_sql = f"struct({within}, spark_partition_id() AS part) AS run"
    runs_df = partitioned_df.sortWithinPartitions(within, order).selectExpr(
        *df.columns, run_sql
    )
    runs_df = checkpoint_to_storage(
        runs_df.withColumn("place", F.monotonically_increasing_id()), "sorted-runs"
    )
    run_sizes_df = runs_df.groupBy("run").agg(
        *exprs("count(*) AS size", "min(place) AS first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(f"run.{within}").orderBy("run.part")
    ) - F.col("size")
    offsets_df = run_sizes_df.select(
        "run", (preceding_count - F.col("first")).alias("shift")
    )
    return join_lookup(runs_df, offsets_df, "run").selectExpr(
        *df.columns, "place + shift AS place"
    )


def leading_rows(
    df: DataFrame, order: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Return the top `max_rows` rows by `order`. The merge runs on executors, so a collect fetches only these rows."""
    return (
        checkpoint_to_storage(df.orderBy(*order).limit(max_rows), "leading-rows")
        .coalesce(1)
        .sortWithinPartitions(*order)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows, sampled and ordered by a hash of the `key` column so the result is deterministic."""
    stride = max(1, df.count() // (2 * max_rows))
    sampled_df = df.filter(F.pmod(F.xxhash64(key), F.lit(stride)) == 0)
    return leading_rows(
        sampled_df, [F.xxhash64(key), F.xxhash64(*df.columns)], max_rows
    )


def downsample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample one row in n by a hash of the unique `key` column, raising n from 1 until at most `max_rows` remain."""
    sampled_df, stride = df, 1
    while (count := sampled_df.count()) > max_rows:
        stride = ceil(stride * count / max_rows)
        sampled_df = df.filter(F.pmod(F.xxhash64(key), F.lit(stride)) == 0)
    return sampled_df


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans (document key, `start`, `end`) into one `spans` array per document.

    With starts and ends sorted separately, there is a gap wherever a start is greater than the previous end.
    """
    collected_df = spans_df.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    bounds_df = collected_df.selectExpr(
        *DOCUMENT_KEY,
        "sort_array(found.start) AS starts",
        "sort_array(found.end) AS ends",
    )
    starts_sql = "filter(starts, (at, i) -> coalesce(at > get(ends, i - 1), true))"
    ends_sql = "filter(ends, (at, i) -> coalesce(at < get(starts, i + 1), true))"
    span_sql = "(low, high) -> named_struct('start', low, 'end', high)"
    return bounds_df.selectExpr(
        *DOCUMENT_KEY, f"zip_with({starts_sql}, {ends_sql}, {span_sql}) AS spans"
    )


def total_span_length(spans_sql: str) -> str:
    """Return a SQL expression for the total length of an array of disjoint spans."""
    return f"aggregate({spans_sql}, 0L, (total, span) -> total + span.end - span.start)"
