"""Skew-aware lookup joins, for the few cases where log rows cannot be aggregated before joining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup has a key and one small value. Broadcast it up to the row limit, skipping the count if within the byte limit.
BROADCAST_LIMIT_ROWS = 1_000_000
BROADCAST_LIMIT_BYTES = 1024**2

# Number of most frequent keys to broadcast join. Any other key accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For file sources it is based on file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `lookup_df`, which must be unique on `key`, handling key skew in `df`.

    A small lookup is broadcast in full. For a large one, only the hot keys are broadcast, so their rows avoid
    a shuffle; the remaining rows use a shuffle join. Null is treated like any other key when detecting skew.
    """
    if (
        estimate_size_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES
        or lookup_df.count() <= BROADCAST_LIMIT_ROWS
    ):
        return df.join(F.broadcast(lookup_df), key, "left")

    key_counts_df = (
        df.groupBy(F.col(key).alias("hot_key"))
        .count()
        .orderBy(F.desc("count"), "hot_key")
    )
    hot_keys_df = F.broadcast(key_counts_df.limit(HOT_KEYS).select("hot_key"))
    is_hot = F.expr(f"{key} <=> hot_key")
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    skewed_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, key, "left"
    )
    non_skewed_df = df.join(hot_keys_df, is_hot, "left_anti").join(
        lookup_df, key, "left"
    )
    return skewed_df.unionByName(non_skewed_df)
