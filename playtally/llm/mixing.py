"""Mix sources to target weights using whole documents, matching word targets exactly where document lengths allow.

A source's target is met by full passes over it plus a subset for the remainder. The subset is computed from a
histogram of exact document lengths, which stays small at any scale: each length gets a proportional quota, and a
bounded knapsack fills the remaining gap. A seeded hash then selects the documents of each length.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.frames import checkpoint_to_storage, add_row_number

WORD_COUNT_SQL = (
    r"CAST(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) AS BIGINT)"
)

# Number of words in a budget reserved for the knapsack, whose DP table has about twice as many entries.
KNAPSACK_WORDS = 2**16
# Number of hash buckets (stripes) in which documents of the same source and length are ranked independently.
NUM_STRIPES = 256

# Wrapping the source in a struct makes it a null-safe join key.
_SOURCE_KEY_SQL = "struct(source) AS origin"
_QUOTA_SCHEMA = "origin struct<source: string>, size long, source_size long, target double, passes int, quota long"


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each distinct `source` a `weight` by cycling through `weights`, in code-point order with nulls last."""
    sources_df = docs_df.selectExpr(
        "0 AS corpus", "struct(source IS NULL AS is_null, source) AS name"
    ).distinct()
    weight = F.lit(list(map(float, weights)))[
        F.expr(f"CAST(place % {len(weights)} AS INT)")
    ]
    return add_row_number(sources_df, within="corpus", order="name").select(
        "name.source", weight.alias("weight")
    )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.0,
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs_df` (`doc_id`, `text`, `source`) to include in the mix.

    `budget` times the total word count is split among the sources by their `weight` in `weights_df`. Each target is
    capped at `most_passes` times the source's size, and the excess is redistributed to the other sources. Returns
    `doc_id`, `source`, `size` (words), `source_size`, `target`, `copies`, and the original row as `document`. The
    selection is deterministic for a given input and `seed`.

    Null or blank text has size 0 and no copies; long texts are counted in full. A null source is treated like any
    other, and a source without a weight contributes nothing. Every row is a separate document, even if its id is
    null or duplicated. Empty input produces empty output.
    """
    sized_df = docs_df.selectExpr(
        "doc_id",
        _SOURCE_KEY_SQL,
        f"{WORD_COUNT_SQL} AS size",
        f"xxhash64({seed}, doc_id, text) AS draw",
        "struct(*) AS document",
    ).selectExpr("*", f"pmod(draw, {NUM_STRIPES}) AS stripe")
    stripe_counts_df = checkpoint_to_storage(
        sized_df.groupBy("origin", "size", "stripe").count(), "document-lengths"
    )
    length_counts_df = stripe_counts_df.groupBy("origin", "size").agg(
        F.sum("count").alias("count")
    )

    source_weights_df = weights_df.groupBy(F.expr(_SOURCE_KEY_SQL)).agg(
        F.expr("CAST(max(weight) AS DOUBLE) AS weight")
    )
    source_sizes_df = length_counts_df.groupBy("origin").agg(
        F.expr("sum(size * count) AS source_size")
    )
    sources_df = checkpoint_to_storage(
        source_sizes_df.join(source_weights_df, "origin", "left").fillna(
            {"weight": 0.0}
        ),
        "source-sizes",
    )
    targets_df = sources_df.select(
        "origin",
        "source_size",
        _compute_target_words(sources_df, budget, most_passes).alias("target"),
    )
    by_source = length_counts_df.join(targets_df, "origin").groupBy("origin")
    quotas_df = by_source.applyInArrow(
        lambda histogram: _allocate_source_quotas(histogram, seed), _QUOTA_SCHEMA
    )

    preceding_count_sql = "sum(count) OVER (PARTITION BY origin, size ORDER BY xxhash64(size, stripe), stripe) - count"
    stripe_quotas_df = stripe_counts_df.join(quotas_df, ["origin", "size"]).withColumn(
        "quota", F.expr(f"quota - ({preceding_count_sql})")
    )
    is_selected_sql = "row_number() OVER (PARTITION BY origin, size, stripe ORDER BY draw, doc_id) <= quota"
    return sized_df.join(stripe_quotas_df, ["origin", "size", "stripe"]).selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        f"IF(size > 0, passes + CAST({is_selected_sql} AS INT), 0) AS copies",
        "document",
    )


def build_mixed_corpus(plan_df: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per document copy, adding or replacing a zero-based `epoch` column."""
    exploded_df = plan_df.filter("copies > 0").selectExpr(
        "document", "explode(sequence(0, copies - 1)) AS epoch"
    )
    return exploded_df.select(
        F.col("document").withField("epoch", F.col("epoch")).alias("copy")
    ).select("copy.*")


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the `counts` documents of each length fill `budget` words. `lengths` must be positive and ascending."""
    quotas, remainder = np.zeros_like(counts), 0.0
    fraction = max(budget - KNAPSACK_WORDS, 0) / max(int(lengths @ counts), 1)
    for i in reversed(range(len(lengths))):
        remainder += fraction * lengths[i] * counts[i]
        quotas[i] = min(counts[i], remainder // lengths[i])
        remainder -= quotas[i] * lengths[i]
    return quotas + nearest_subset_sum(
        lengths, counts - quotas, budget - int(lengths @ quotas), seed
    )


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return counts, capped at `counts`, whose word total is nearest to `budget`. Ties go to the smaller total.

    Each count is split into bundles of 1, 2, 4 and so on, which reduces the bounded knapsack to a 0/1 knapsack.
    Bundles are tried in a seeded random order to avoid bias towards any length.
    """
    bundles = []
    for i, max_count in enumerate(np.minimum(counts, 2 * budget // lengths).tolist()):
        bundles += [
            (i, min(2**power, max_count + 1 - 2**power))
            for power in range(max_count.bit_length())
        ]

    reachable = np.arange(2 * budget + 1) == 0
    last_bundle = np.zeros(2 * budget + 1, np.int32)
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        i, num_docs = bundles[bundle_index]
        num_words = lengths[i] * num_docs
        totals = (
            np.flatnonzero(reachable[:-num_words] & ~reachable[num_words:]) + num_words
        )
        reachable[totals], last_bundle[totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        i, num_docs = bundles[last_bundle[total]]
        selected_counts[i] += num_docs
        total -= lengths[i] * num_docs
    return selected_counts


def _compute_target_words(
    sources_df: DataFrame, budget: float, most_passes: int
) -> Column:
    """Compute each source's word target, raising the words per unit of weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(most_passes)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while words_per_weight < inf:
        is_capped = cap <= words_per_weight * weight
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped:
            break
        prev_num_capped = num_capped
        words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else inf
        )
    return F.when(weight > 0, F.least(cap, words_per_weight * weight)).otherwise(0.0)


def _allocate_source_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    passes, remainder = divmod(
        round(histogram["target"][0].as_py()),
        max(histogram["source_size"][0].as_py(), 1),
    )
    quotas = np.zeros_like(counts)
    has_words = lengths > 0
    quotas[has_words] = select_counts_for_budget(
        lengths[has_words], counts[has_words], remainder, seed
    )
    with_passes = histogram.drop_columns("count").append_column(
        "passes", [np.full(len(histogram), passes, np.int32)]
    )
    return with_passes.append_column("quota", [quotas])
