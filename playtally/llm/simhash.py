"""Near-duplicate grouping with SimHash, using a similarity join on the popcounts of fingerprint segments.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one bit moves the
point by one, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.
Points within distance d differ on at most d axes. The axes are therefore assigned round-robin to groups, and a grid
is built for every combination of all but d groups, so nearby points share a cell in at least one grid. Within a cell,
the Manhattan distance prunes most pairs and the Hamming distance verifies the rest. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playtally.llm.batches import Batches, map_batches, slice_batches, rebatch_by_key
from playtally.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from playtally.llm.frames import TEXT_BYTES_SQL, checkpoint_to_storage, salted_join
from playtally.llm.tiles import assign_tiles, iter_candidate_pairs

HASH_SEED = 42

# Popcounts of wider segments cluster around their mean. With 8 bits, 1 in 1,000 random pairs is within distance 3.
SEGMENT_BITS = 2
NUM_SEGMENTS = 64 // SEGMENT_BITS

# Cost model: the probability that two random segments have equal popcounts, and the cost of shuffling one row,
# measured in comparisons.
_EQUAL_COUNT_PROBABILITY = comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
_COMPARISONS_PER_ROW = 200


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text. A bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than `shingle_words` words
    forms a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates. Reads `doc_id` and `text`; returns `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is identified by its
    smallest id. Null and blank texts have fingerprint 0 and are linked like any other. Long texts are never truncated.
    See `group_fingerprints` for how null and duplicate ids are handled. Empty input produces empty output.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS id", f"{TEXT_BYTES_SQL} AS bytes"
    )
    fingerprints = map_batches(
        texts,
        partial(_compute_fingerprints, shingle_words),
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(
        checkpoint_to_storage(fingerprints, "fingerprints"), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 2048
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. A task compares two blocks of `block_rows` points.

    Fingerprints are deduplicated before the join. Rows that share an id count as one document and get the same
    component. A row with a null id adds no edges; it takes the component of an identical fingerprint that has an id,
    or null if there is none.
    """
    with_ids = fingerprints.filter("doc_id IS NOT NULL")
    distinct = checkpoint_to_storage(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    members = checkpoint_to_storage(
        salted_join(fingerprints, distinct, "fingerprint", spread_by="doc_id"),
        "fingerprint-members",
    )

    masks = _grid_masks(distinct.count(), max_distance)
    cells_sql = ", ".join(f"xxhash64({mask}L, point & {mask}L)" for mask in masks)
    points = distinct.selectExpr("*", f"{_segment_counts_sql('fingerprint')} AS point")
    tiled = assign_tiles(
        points.selectExpr("*", f"explode(array({cells_sql})) AS cell"), block_rows
    )
    similarity_edges = map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile"),
        partial(_link_near_duplicates, max_distance),
        EDGE_SCHEMA,
    )

    conflicting_ids = (
        with_ids.groupBy("doc_id")
        .agg(F.expr("min(fingerprint) < max(fingerprint) AS differ"))
        .filter("differ")
    )
    same_id_edges = members.join(conflicting_ids, "doc_id", "left_semi").selectExpr(
        "doc_id AS node", "node AS parent"
    )
    with_roots = salted_join(
        members,
        connected_components(similarity_edges.union(same_id_edges)),
        "node",
        spread_by="doc_id",
    )
    return with_roots.selectExpr(
        "doc_id", "fingerprint", "coalesce(root, node) AS component_id"
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield batch["id"], [
            fingerprint(text, shingle_words) for text in batch["bytes"].to_pylist()
        ]


def _segment_counts_sql(column: str) -> str:
    """Build the SQL that maps a fingerprint to its point by replacing each segment with its popcount in unary.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    coordinates = []
    for shift in range(0, 64, SEGMENT_BITS):
        popcount = (
            f"bit_count(shiftrightunsigned({column}, {shift}) & {2**SEGMENT_BITS - 1})"
        )
        coordinates.append(f"shiftleft(shiftleft(1L, {popcount}) - 1, {shift})")
    return " | ".join(coordinates)


def _grid_masks(num_points: int, distance: int) -> list[int]:
    """Return a signed bitmask of each grid's axes.

    More groups mean more grids but fewer points per cell, so the group count with the lowest estimated cost is used.
    """
    if not 0 <= distance < NUM_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {NUM_SEGMENTS - 1}")

    def estimate_cost(num_groups: int) -> float:
        points_per_cell = num_points * _EQUAL_COUNT_PROBABILITY ** (
            NUM_SEGMENTS * (num_groups - distance) / num_groups
        )
        return comb(num_groups, distance) * (_COMPARISONS_PER_ROW + points_per_cell / 2)

    num_groups = min(range(distance + 1, NUM_SEGMENTS + 1), key=estimate_cost)
    masks = [
        sum(
            (2**SEGMENT_BITS - 1) << axis * SEGMENT_BITS
            for axis in range(NUM_SEGMENTS)
            if axis % num_groups not in excluded
        )
        for excluded in combinations(range(num_groups), distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_near_duplicates(distance: int, batches: Batches) -> Iterator[tuple]:
    for table in rebatch_by_key(batches, "tile"):
        points, fingerprints = (
            table[column].to_numpy().view(np.uint64)
            for column in ("point", "fingerprint")
        )
        union_find = UnionFind(table["node"].to_numpy())
        for left, right in iter_candidate_pairs(table):
            in_range = np.bitwise_count(points[left] ^ points[right]) <= distance
            left, right = left[in_range], right[in_range]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
            )
            union_find.link(left[is_match], right[is_match])
        yield union_find.links()
