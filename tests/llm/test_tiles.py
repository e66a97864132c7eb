from collections import Counter
from itertools import combinations

from playtally.llm.tiles import assign_tiles, iter_candidate_pairs

BLOCK_ROWS = 128


def test_each_candidate_pair_is_generated_once_with_bounded_tile_size(spark):
    cliques = {
        1: [None] * 500,
        2: [7] * 600 + [8] * 40 + [None] * 30,
        3: [7] * 400 + [None],
        4: [None] * 3,
        5: [None],
    }
    cells = {
        cell: list(enumerate(members, 1000 * cell)) for cell, members in cliques.items()
    }
    rows = [(cell, *member) for cell, members in cells.items() for member in members]
    entries_df = spark.createDataFrame(rows, "cell long, node long, crowd int")
    tiled_table = (
        assign_tiles(entries_df, BLOCK_ROWS, "crowd").toArrow().sort_by("tile")
    )

    nodes = tiled_table["node"].to_numpy()
    pair_counts = Counter(
        frozenset(pair)
        for left, right in iter_candidate_pairs(tiled_table)
        for pair in zip(nodes[left], nodes[right])
    )
    all_pairs = (
        zip(*pair) for members in cells.values() for pair in combinations(members, 2)
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair, clique_ids in all_pairs if clique_ids != (7, 7)
    )
    assert max(Counter(tiled_table["tile"].to_pylist()).values()) <= 3 * BLOCK_ROWS
