"""Report queries that run each corpus operator on a full table of a data directory, with one row per input row."""

from pyspark.sql import DataFrame, SparkSession

from playtally.llm import (
    decontamination,
    embeddings,
    main_text,
    mixing,
    repeats,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from playtally.llm.frames import total_span_length
from playtally.sources.storage import create_scratch_folder
from playtally.sources.tables import get_table_path

# Hold out a quarter of the labels from training so that the toxicity model's accuracy can be measured.
IS_HOLDOUT_SQL = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def fit_default_toxicity_model(
    spark: SparkSession, data_dir: str, max_labels: int = toxicity.MAX_LABELS
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents in `data_dir`, using up to `max_labels` non-holdout labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT_SQL}")
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), train_labels, max_labels
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 3, 1 and 2 and at most two epochs."""
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, (3, 1, 2)),
        budget=1.5,
        most_passes=2,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing all repeated substrings of at least 200 bytes."""
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{total_span_length('spans')} AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_labels: int = toxicity.MAX_LABELS
) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_default_toxicity_model(spark, data_dir, max_labels)
    scored = toxicity.score_toxicity(
        docs.select("doc_id", "text"), model, threshold=0.3
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HOLDOUT_SQL} AS held_out", "score", "predicted"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles and its group at a Hamming distance of up to 3."""
    groups = simhash.group_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item, and which items match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        docs, benchmark, window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in a new `output_dir`, then look up every URL and report the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output_dir or create_scratch_folder(spark, "web-archive")
    warc.write_archive(pages, archive_dir, least_revisit_bytes=100)
    records = warc.read_archive(pages, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the full regex matches, plus the spans of all findings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    matches = f"filter(secrets, span -> span.kind != '{secret_scan.TAGGED_KIND}')"
    kinds = secret_scan.PATTERNS
    counts = (
        f"CAST(size(filter(secrets, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in kinds
    )
    return secret_scan.find_secrets(
        docs, secret_scan.fit_secret_tagger(docs), whole_matches=True
    ).selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans_sql(matches)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix takes from each document, along with its source's size and target."""
    plan = plan_default_mix(read_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of each web page as plain text."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count, its group and whether it is the group's representative.

    Vectors with the same label are linked at a cosine similarity threshold of 0.98.
    """
    groups = embeddings.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return groups.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )
