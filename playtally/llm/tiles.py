"""Tiled pairwise comparison within the cells of an index, with bounded task size even for skewed cells.

Pairs exist only as array indices inside a task. They are never shuffled as rows.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.expressions import exprs
from playtally.functions.joins import join_lookup
from playtally.llm.frames import checkpoint_to_storage

# Cell sizes are estimated from about this many samples per block, so a block of twice the target size is very unlikely.
SAMPLES_PER_BLOCK = 32


def assign_tiles(
    entries: DataFrame, block_rows: int, clique_sql: str = "CAST(NULL AS INT)"
) -> DataFrame:
    """Replace each entry's `cell` with a `tile` and a `side`, so that each pair in a cell is compared in one tile.

    A cell with at most `block_rows` entries is a single tile. A larger cell is hash-partitioned into blocks by `node`
    and gets one tile per pair of blocks. Entries with the same value of `clique_sql` are already known to be linked,
    so the members of a skewed cell's largest clique go into separate blocks that are not compared with each other.
    """
    with_block_counts = join_lookup(
        entries,
        checkpoint_to_storage(
            _find_skewed_cells(entries, block_rows, clique_sql), "crowded-cells"
        ),
        "cell",
    )
    with_block_counts = with_block_counts.fillna({"open_blocks": 1, "known_blocks": 0})

    in_clique = f"{clique_sql} = known_clique"
    hash_sql = "xxhash64(cell, node)"
    with_blocks = with_block_counts.selectExpr(
        *entries.columns,
        f"IF({in_clique}, open_blocks + pmod({hash_sql}, known_blocks), pmod({hash_sql}, open_blocks)) AS block",
        f"open_blocks + IF({in_clique}, 0, known_blocks) AS partners",
    )
    replicated = with_blocks.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    )
    return replicated.selectExpr(
        "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile",
        "CAST(sign(block - partner) AS TINYINT) AS side",
        *(column for column in entries.columns if column != "cell"),
    )


def iter_candidate_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare in a table sorted by `tile`, in batches smaller than the table."""
    tiles = table["tile"].to_numpy()
    sides = table["side"].to_numpy()
    left = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - left - 1
    for offset in count(1):
        left = left[remaining_in_tile[left] >= offset]
        if not len(left):
            return
        candidates = left[sides[left] == -sides[left + offset]]
        yield candidates, candidates + offset


def _find_skewed_cells(
    entries: DataFrame, block_rows: int, clique_sql: str
) -> DataFrame:
    """Estimate block counts for cells that need several blocks. Errors affect task size but never drop a pair."""
    stride = max(block_rows // SAMPLES_PER_BLOCK, 1)
    sampled = entries.filter(f"pmod(xxhash64(node, cell), {stride}) = 0").selectExpr(
        "cell", f"{clique_sql} AS clique"
    )
    clique_sizes = sampled.groupBy("cell", "clique").agg(
        F.expr(f"count(*) * {stride} AS size")
    )
    clique_size_sql = "IF(clique IS NULL, 0, size)"
    size_aggs = exprs(
        "sum(size) AS members",
        f"max({clique_size_sql}) AS known",
        f"max_by(clique, {clique_size_sql}) AS known_clique",
    )
    skewed_cells = (
        clique_sizes.groupBy("cell").agg(*size_aggs).filter(f"members > {block_rows}")
    )
    return skewed_cells.selectExpr(
        "cell",
        "known_clique",
        f"greatest(ceil((members - known) / {block_rows}), 1) AS open_blocks",
        f"ceil(known / {block_rows}) AS known_blocks",
    )
