"""Group near-duplicate embeddings: generate candidate pairs from binary codes, then verify them by exact cosine.

Vectors that collide in any of the hash tables are reranked only in the first such table, so each link is counted
once. Tasks return link counts and a spanning forest, never the pairs. Two optimisations keep large groups cheap.
Identical vectors are deduplicated before indexing. And all vectors within half the threshold angle of a centroid are
linked to each other, so links inside such a *dense cluster* (the `crowd` column) are counted without comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.expressions import exprs
from playtally.llm.batches import Batches, map_batches, slice_batches, rebatch_by_key
from playtally.llm.binary_codes import Quantiser, fit_quantiser, pad_or_truncate
from playtally.llm.components import UnionFind, connected_components
from playtally.llm.frames import bounded_sample, checkpoint_to_storage, salted_join
from playtally.llm.tiles import assign_tiles, iter_candidate_pairs

# A vector with at least `_LEAST_CROWD` neighbours among the first `_CROWD_PROBES` samples seeds a dense cluster.
_CROWD_PROBES, _LEAST_CROWD = 2000, 20

_IS_VALID_VECTOR_SQL = (
    "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
)
_VECTOR_HASH_SQL = (
    "struct(xxhash64(label, embedding) AS low, xxhash64(1, embedding, label) AS high)"
)


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 0.001,
    sample_size: int = 10_000,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and a cosine similarity of at least `threshold`.

    Returns each row's `vec_id`, `n_links` and `component_id`, the smallest id in its connected component. Pairs below
    the threshold are never linked; about `miss_rate` of those exactly at it are missed. The quantiser is fitted on
    `sample_size` vectors, the only ones collected to the driver, but every vector is indexed. Tasks compare blocks of
    `block_rows` by `block_rows` vectors.

    A row has no links if its id or label is null, or its vector is null, empty or zero or has a null or non-finite
    component. Vectors of different dimensions are not compared. Duplicate rows link to each other, and different
    vectors with the same id are linked independently. Empty input produces empty output.
    """
    hashed_df = vectors_df.selectExpr(
        "CAST(vec_id AS BIGINT) AS id",
        f"IF({_IS_VALID_VECTOR_SQL}, {_VECTOR_HASH_SQL}, NULL) AS identity",
        "label",
        "embedding",
    )
    by_vector = hashed_df.filter("identity IS NOT NULL").groupBy(
        "identity", "label", "embedding"
    )
    distinct_df = by_vector.agg(*exprs("min(id) AS first_id", "count(*) AS copies"))
    distinct_df = checkpoint_to_storage(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    # Use about 16 times more hash keys than vectors to keep random collisions rare.
    max_label_count = (
        distinct_df.groupBy("label")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    sample = bounded_sample(
        distinct_df.select("identity", "embedding"), "identity", sample_size
    ).toArrow()
    quantiser, centres = _fit_quantiser_and_centroids(
        sample, threshold, min(max_label_count.bit_length() + 4, 48), miss_rate, seed
    )
    encode = partial(_encode_vectors, quantiser, centres, threshold)
    encoded_df = map_batches(
        distinct_df,
        encode,
        f"{distinct_df.schema.toDDL()}, keys array<long>, crowd int",
    )
    encoded_df = checkpoint_to_storage(encoded_df, "binary-codes")

    entries_df = encoded_df.selectExpr(
        "node", "crowd", "label", "posexplode(keys) AS (table, key)"
    )
    buckets_df = entries_df.selectExpr(
        "xxhash64(label, table, key) AS cell", "node", "table", "crowd"
    )
    # A tile with one entry, or with entries on one side only, has no pairs, so drop it before joining the vectors.
    has_pairs_sql = "count(*) OVER (PARTITION BY tile) > greatest(abs(sum(side) OVER (PARTITION BY tile)), 1) AS has_pairs"
    tiled_df = assign_tiles(buckets_df, block_rows, "crowd").selectExpr(
        "*", has_pairs_sql
    )
    candidates_df = (
        tiled_df.filter("has_pairs")
        .drop("has_pairs", "crowd")
        .join(encoded_df.drop("identity"), "node")
    )
    partitioned_df = candidates_df.repartition("tile").sortWithinPartitions("tile")
    links_df = map_batches(
        partitioned_df,
        partial(_rerank_candidates, threshold),
        "node long, links long, parent long",
    )
    links_df = checkpoint_to_storage(links_df, "vector-links")

    members_df = encoded_df.filter("crowd >= 0").selectExpr(
        "struct(label, crowd) AS clique", "node", "first_id", "copies"
    )
    cliques_df = members_df.groupBy("clique").agg(
        *exprs("sum(copies) AS members", "min(first_id) AS parent")
    )
    clustered_df = checkpoint_to_storage(
        salted_join(members_df, cliques_df, "clique", spread_by="node"), "crowds"
    )

    link_counts_df = (
        links_df.filter("links > 0")
        .select("node", "links")
        .union(clustered_df.selectExpr("node", "members - copies"))
    )
    edges_df = (
        links_df.filter("parent IS NOT NULL")
        .select("node", "parent")
        .union(clustered_df.select("first_id", "parent"))
    )
    components_df = (
        encoded_df.join(
            link_counts_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            connected_components(edges_df).toDF("first_id", "root"), "first_id", "left"
        )
        .selectExpr(
            "identity",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(root, first_id) AS root",
        )
    )
    return salted_join(
        hashed_df.select("id", "identity"), components_df, "identity", spread_by="id"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
    )


def _group_by_dimension(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows of each dimension with their float64 vectors, scaled by a power of two to prevent overflow."""
    dims = pc.list_value_length(table["embedding"])
    for dim in pc.unique(dims).to_pylist():
        rows = table.filter(pc.equal(dims, dim))
        matrix = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
            -1, dim
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def _fit_quantiser_and_centroids(
    sample: pa.Table, threshold: float, key_bits: int, miss_rate: float, seed: int
) -> tuple[Quantiser, np.ndarray]:
    """Fit the quantiser and the dense cluster centroids on the sampled vectors of the most common dimension."""
    unit_vectors = _l2_normalise(
        max(
            (matrix for _, matrix in _group_by_dimension(sample)),
            key=len,
            default=np.eye(2),
        )
    )
    probes = unit_vectors[:_CROWD_PROBES]
    centres = np.zeros((0, unit_vectors.shape[1]))
    adjacency = probes @ probes.T >= threshold
    while (
        neighbours := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _LEAST_CROWD:
        centres = np.vstack([centres, _l2_normalise(probes[neighbours].sum(axis=0))])
        adjacency[neighbours] = adjacency[:, neighbours] = False
    # Replace each dense cluster with its centroid, or the codes would be balanced around it instead of the other vectors.
    training_vectors = np.vstack(
        [
            unit_vectors[_assign_dense_clusters(unit_vectors, centres, threshold) < 0],
            centres,
        ]
    )
    return (
        fit_quantiser(training_vectors, threshold, key_bits, miss_rate, seed),
        centres,
    )


def _assign_dense_clusters(
    unit_vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of each vector's nearest centroid within half the threshold angle, or -1 if there is none."""
    min_cosine = np.full((len(unit_vectors), 1), np.sqrt((1 + threshold) / 2) + 1e-9)
    cosines = (
        pad_or_truncate(unit_vectors, centres.shape[1])
        @ centres.T
        * (unit_vectors.shape[1] == centres.shape[1])
    )
    return np.hstack([min_cosine, cosines]).argmax(axis=1) - 1


def _encode_vectors(
    quantiser: Quantiser, centres: np.ndarray, threshold: float, batches: Batches
) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        for rows, matrix in _group_by_dimension(batch):
            unit_vectors = _l2_normalise(matrix)
            cluster_ids = _assign_dense_clusters(unit_vectors, centres, threshold)
            yield *rows.columns, list(quantiser.keys(unit_vectors)), pa.array(
                cluster_ids, mask=cluster_ids < 0
            )


def _rerank_candidates(threshold: float, batches: Batches) -> Iterator[tuple]:
    """Verify candidate pairs, yielding link counts as (node, count, null) and forest edges as (id, null, parent id)."""
    for rows, matrix in (
        group
        for tiles in rebatch_by_key(batches, "tile")
        for group in _group_by_dimension(tiles)
    ):
        keys = pc.list_flatten(rows["keys"]).to_numpy().reshape(len(rows), -1)
        labels, table_ids, copies = (
            rows[column].to_numpy() for column in ("label", "table", "copies")
        )
        cluster_ids = rows["crowd"].fill_null(-1).to_numpy()
        norms = np.linalg.norm(matrix, axis=1)
        link_counts = np.zeros(len(rows), np.int64)
        forest = UnionFind(rows["first_id"].to_numpy())
        for left, right in iter_candidate_pairs(rows):
            needs_check = (labels[left] == labels[right]) & (
                (cluster_ids[left] != cluster_ids[right]) | (cluster_ids[left] < 0)
            )
            left = left[needs_check]
            right = right[needs_check]
            is_first_collision = (keys[left] == keys[right]).argmax(
                axis=1
            ) == table_ids[left]
            left = left[is_first_collision]
            right = right[is_first_collision]
            is_similar = (
                np.vecdot(matrix[left], matrix[right]) / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[is_similar], right[is_similar]
            link_counts[left] += copies[right]
            link_counts[right] += copies[left]
            forest.link(left, right)
        children, parents = forest.links()
        yield rows["node"].to_numpy()[link_counts > 0], link_counts[
            link_counts > 0
        ], pa.nulls(np.count_nonzero(link_counts))
        yield children, pa.nulls(len(children)), parents
