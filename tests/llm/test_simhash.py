import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from playtally.llm import queries, simhash
from tests.llm.corpora import documents, prose, read_sample_rows, normalize_rows


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, distance=3):
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        while frontier:
            component_ids.update(dict.fromkeys(frontier, root))
            neighbours = (
                candidate
                for candidate in fingerprints
                for node in frontier
                if (fingerprints[candidate] ^ fingerprints[node]).bit_count()
                <= distance
            )
            frontier = list(set(neighbours) - component_ids.keys())
    return component_ids


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance, points_for_grids", [(3, 0), (3, 10**9), (1, 0)])
def test_clusters_match_brute_force_with_skewed_cells_and_finer_grids(
    spark, monkeypatch, distance, points_for_grids
):
    grid_masks = simhash._grid_masks(points_for_grids, distance)
    monkeypatch.setattr(simhash, "_grid_masks", lambda *_: grid_masks)
    rng = Random(distance)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        values.append(
            (values[0] if rng.random() < 0.4 else rng.choice(values)) ^ flip_mask
        )
    fingerprints = dict(zip(rng.sample(range(-200, 2000), len(values)), values))
    fingerprints_df = spark.createDataFrame(
        [(i, to_signed_int64(value)) for i, value in fingerprints.items()],
        "doc_id long, fingerprint long",
    )
    actual = simhash.group_fingerprints(
        fingerprints_df, distance, block_rows=16
    ).collect()
    assert sorted((row.doc_id, row.component_id) for row in actual) == sorted(
        brute_force_clusters(fingerprints, distance).items()
    )


def test_edge_case_rows(spark):
    long_text = prose(20_000, 1)
    rows = [
        *[
            (5, None, 3),
            (3, "", 3),
            (4, " \t\n", 3),
            (6, "One", 6),
            (7, "oNE", 6),
            (8, "É a", 8),
            (9, "é a", 9),
        ],
        *[
            (10, "a\xa0b c", 10),
            (11, long_text, 11),
            (12, long_text + " end", 11),
            (12, long_text + " end", 11),
        ],
        *[
            (20, prose(30, 2), 20),
            (21, prose(30, 3), 20),
            (22, prose(30, 2), 20),
            (22, prose(30, 3), 20),
        ],
        *[(None, "one", 6), (None, prose(30, 4), None)],
    ]
    actual = simhash.group_by_simhash(
        documents(spark, [row[:2] for row in rows])
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        (i, to_signed_int64(compute_reference_fingerprint(text)), component_id)
        for i, text, component_id in rows
    )


def test_empty_input(spark):
    assert simhash.group_by_simhash(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        i: compute_reference_fingerprint(text)
        for i, text in read_sample_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in brute_force_clusters(fingerprints).items()
    ]
    assert normalize_rows(
        queries.simhash_duplicates(spark, medium_dir).collect()
    ) == normalize_rows(expected)
