"""Build a training corpus: filter toxic text, remove near-duplicates, decontaminate, redact secrets and mix sources.

Each stage takes the session, the previous stage's output, and the data directory containing `labels` and `benchmark`.
Stages preserve all input columns, regardless of name, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.decontamination import find_contamination
from playtally.llm.frames import checkpoint_to_storage
from playtally.llm.mixing import build_mixed_corpus
from playtally.llm.queries import (
    read_table,
    plan_default_mix,
    fit_default_toxicity_model,
)
from playtally.llm.secret_scan import fit_secret_tagger, redact_secrets
from playtally.llm.simhash import group_by_simhash
from playtally.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on `sf_dir`. Null and empty texts are kept."""
    scored_df = score_toxicity(
        docs.selectExpr("text", "struct(*) AS document"),
        fit_default_toxicity_model(spark, sf_dir),
    )
    return scored_df.filter("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ID and breaking ties by the smallest text.

    Texts with no words form a single group. Rows with a null ID are not grouped and are always kept.
    """
    canonical_ids_df = (
        group_by_simhash(docs, shingle_words=3, max_distance=3)
        .selectExpr("component_id AS doc_id")
        .distinct()
    )
    canonical_df = docs.selectExpr("doc_id", "struct(*) AS document").join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    ranked_df = canonical_df.selectExpr(
        "document",
        "row_number() OVER (PARTITION BY doc_id ORDER BY document.text) AS place",
    )
    return (
        ranked_df.filter("place = 1")
        .select("document.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an n-gram from a benchmark item. Rows sharing an ID, even null, are dropped together."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    leaked_ids_df = (
        contamination_df.filter("n_hit > 0")
        .select(F.col("doc_id").alias("leaked_id"))
        .distinct()
    )
    return docs.join(
        leaked_ids_df,
        docs["doc_id"].eqNullSafe(leaked_ids_df["leaked_id"]),
        "left_anti",
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` (0 for null text). No rows are dropped."""
    redacted_df = redact_secrets(docs, fit_secret_tagger(docs))
    return redacted_df.withColumn(
        "n_chars", F.expr("CAST(coalesce(length(text), 0) AS BIGINT)")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the default mix: one row per document copy, numbered by `epoch`. Texts with no words are excluded."""
    return build_mixed_corpus(plan_default_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
