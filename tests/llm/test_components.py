from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa

from playtally.llm.batches import rebatch_by_key
from playtally.llm.components import EDGE_SCHEMA, connected_components
from playtally.llm.frames import salted_join
from playtally.llm.tiles import assign_tiles, iter_candidate_pairs


def test_connected_components_handles_long_chain_and_large_star_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = Random(1).sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(-5, 300)),
        (7000, 7000),
    ]
    actual = connected_components(session.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert sorted(actual) == [(node, -5) for node in [*range(-4, 300), 500]] + [
        (n, 1000) for n in range(1001, 1100)
    ]


def test_each_pair_in_cell_is_generated_once_except_within_clique(spark):
    entries = [(0, n, None) for n in range(90)] + [
        (1, n, None) for n in range(100, 104)
    ]
    entries += [(2, n, 7 if n >= 205 else None) for n in range(200, 300)] + [
        (3, n, 7) for n in range(400, 450)
    ]
    tiled_df = assign_tiles(
        spark.createDataFrame(entries, "cell long, node long, crowd int"), 10, "crowd"
    )
    table = tiled_df.toArrow().sort_by("tile")
    nodes = table["node"].to_numpy()
    pairs = (
        pair
        for left, right in iter_candidate_pairs(table)
        for pair in zip(nodes[left], nodes[right])
    )
    pair_counts = Counter(tuple(sorted(pair)) for pair in pairs)
    assert pair_counts == {
        (a[1], b[1]): 1
        for a, b in combinations(entries, 2)
        if a[0] == b[0] and None in (a[2], b[2])
    }
    assert max(Counter(table["tile"].to_pylist()).values()) < 40


def test_rebatch_by_key_does_not_split_groups():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [4])
    )
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 2, 2, 3],
        [4],
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4000).selectExpr("id", "IF(id < 3990, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, session.sql("SELECT 0L AS key, 'hot' AS value"), "key", "id"
    )
    partition_counts = Counter(
        joined_df.selectExpr("spark_partition_id()", "value").collect()
    )
    assert (
        sum(partition_counts.values()) == 4000 and max(partition_counts.values()) < 2000
    )
    assert (
        sum(count for (_, value), count in partition_counts.items() if value == "hot")
        == 3990
    )
