"""Toxicity scoring based on the difference between two compressed lengths.

One zstandard dictionary is trained on words characteristic of toxic documents, another on words from non-toxic
documents. Every window of a text is compressed with both, and its *gain* is the number of bytes that the toxic
dictionary saves over the other. A logistic regression is fitted on the labelled documents, using the number of
windows in a text's most toxic passage that reach each gain threshold.

A window is one word, or a chunk of a very long one. Toxic text consists mostly of non-toxic words, and in longer
windows the noise from their random matches outweighs the two or three bytes that a toxic word saves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.expressions import exprs
from playtally.llm.batches import Batches, map_batches, iter_rows
from playtally.llm.frames import checkpoint_to_storage, leading_rows, downsample

MAX_LABELS = 1_000_000

WINDOW_PATTERN = re.compile(r"\w{1,24}")
PASSAGE_WINDOWS = 1000
# Counts are pooled across words with the same prefix, which captures rare variants of a toxic word.
STEM_LENGTH = 6
# Text that matches neither dictionary, such as another script, has zero gain and reaches no threshold.
GAIN_THRESHOLDS = np.arange(1, 9)
# The most toxic passage of a text is the one with the largest total gain above this baseline.
BASELINE_GAIN = 1

_COMPRESSION_LEVEL = 6
_WINDOW_CACHE_SIZE = 2**18
# Without compressible padding, zstandard would store a short window uncompressed and show no gain.
_TAIL_PADDING = b"\x01" * 32
_FEATURE_COUNT = 1 + 2 * len(GAIN_THRESHOLDS)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and regression coefficients. The default model is empty and scores every text near 0."""

    toxic_dictionary: bytes = b""
    ordinary_dictionary: bytes = b""
    weights: tuple[float, ...] = (0.0,) * _FEATURE_COUNT
    intercept: float = -20.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_labels: int = MAX_LABELS,
    max_dictionary_words: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the rows of `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Up to `most_labels` labels are sampled by a hash of the id. This bounds the broadcast size, so the corpus is read
    once and never shuffled. Each dictionary is trained on at most `max_dictionary_words` words, which is the only
    text collected to the driver. Exact duplicates and most near-duplicates are removed, so that a large group of
    them cannot make all of its words appear toxic.

    Rows with a null id, label or text are ignored, and an id with both labels is treated as toxic. Returns the
    default model if no word is significantly toxic, e.g. when the input is empty or has only one class.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = downsample(valid_labels.dropna(), "doc_id", most_labels)
    labelled_docs = checkpoint_to_storage(
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id"),
        "labelled-texts",
    )
    sketch_expr = "slice(sort_array(array_distinct(transform(split(text, ' '), word -> xxhash64(word)))), 1, 6) AS sketch"
    duplicate_groups = labelled_docs.groupBy(F.expr(sketch_expr), "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_ids = checkpoint_to_storage(
        duplicate_groups.select("doc_id").distinct(), "toxicity-examples"
    )
    training_df = labelled_docs.join(
        F.broadcast(deduplicated_ids), "doc_id", "left_semi"
    ).select("text", "toxic")

    toxic_words, ordinary_words = _select_dictionary_words(
        training_df, max_dictionary_words
    )
    if not toxic_words or not ordinary_words:
        return ToxicityModel()
    model = ToxicityModel(
        _train_dictionary(toxic_words), _train_dictionary(ordinary_words)
    )

    features_df = training_df.select(
        _build_feature_column(docs.sparkSession, model).alias("features"), "toxic"
    )
    features_df = checkpoint_to_storage(features_df, "toxicity-features").dropna()
    estimator = LogisticRegression(
        labelCol="toxic",
        regParam=0.3 / features_df.count(),
        standardization=False,
        tol=1e-4,
    )
    lr_model = estimator.fit(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return replace(
        model,
        weights=tuple(lr_model.coefficients.toArray().tolist()),
        intercept=lr_model.intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score `text`, adding or replacing `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`, else 0).

    Every window is compressed, regardless of text length. Null text and text without words score 0. Rows are scored
    independently without a shuffle, so duplicate rows get equal scores and empty input gives empty output.
    """
    weighted_features = F.zip_with(
        _build_feature_column(docs.sparkSession, model),
        F.lit(list(model.weights)),
        lambda x, weight: x * weight,
    )
    log_odds = F.aggregate(
        weighted_features, F.lit(model.intercept), lambda acc, x: acc + x
    )
    scored_df = docs.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_dictionary_words(
    training_df: DataFrame, max_words: int
) -> tuple[list[str], list[str]]:
    """Return the words significantly overrepresented in toxic documents, and the most frequent remaining words."""
    partial_counts = map_batches(
        training_df,
        _count_document_frequencies,
        "word string, toxic long, ordinary long",
    )
    sum_exprs = exprs("sum(toxic) AS toxic", "sum(ordinary) AS ordinary")
    word_counts = checkpoint_to_storage(
        partial_counts.groupBy("word").agg(*sum_exprs), "word-counts"
    )
    toxic_total, ordinary_total, num_candidates = word_counts.agg(
        *sum_exprs, F.expr("count_if(toxic > 0)")
    ).first()
    if not toxic_total or not ordinary_total:
        return [], []

    # The log-likelihood ratio against independence of word and label must be significant after correcting for
    # the number of words tested.
    llr_expr = " + ".join(
        f"IF({column} > 0, {column} * ln({column} / (toxic + ordinary) / {total / (toxic_total + ordinary_total)}D), 0)"
        for column, total in (("toxic", toxic_total), ("ordinary", ordinary_total))
    )
    is_overrepresented = f"toxic >= {16 * toxic_total / ordinary_total}D * ordinary"
    is_significant = f"{llr_expr} >= {0.75 * log(num_candidates + 1)}D"
    stemmed_df = word_counts.selectExpr("*", f"left(word, {STEM_LENGTH}) AS stem")
    toxic_stems = (
        stemmed_df.groupBy("stem")
        .agg(*sum_exprs)
        .filter(f"{is_overrepresented} AND {is_significant}")
    )
    toxic_stems = leading_rows(
        toxic_stems, [F.expr(llr_expr).desc(), "stem"], max_words
    ).selectExpr("stem", "true AS stem_stands_out")
    flagged_df = stemmed_df.join(F.broadcast(toxic_stems), "stem", "left")

    is_toxic_word = F.expr(
        f"{is_overrepresented} AND ({is_significant} OR stem_stands_out IS NOT NULL)"
    )
    toxic_df = leading_rows(
        flagged_df.filter(is_toxic_word), [F.expr(llr_expr).desc(), "word"], max_words
    )
    ordinary_df = leading_rows(
        flagged_df.filter(~is_toxic_word).filter("ordinary > 0"),
        [F.desc("ordinary"), "word"],
        max_words,
    )
    return tuple(
        df.select("word").toArrow()["word"].to_pylist()
        for df in (toxic_df, ordinary_df)
    )


def _count_document_frequencies(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        ordinary_counts, toxic_counts = counts_by_label = Counter(), Counter()
        for text, label in iter_rows([batch]):
            counts_by_label[label].update(set(WINDOW_PATTERN.findall(text.lower())))
        words = list(toxic_counts.keys() | ordinary_counts.keys())
        yield words, [toxic_counts[word] for word in words], [
            ordinary_counts[word] for word in words
        ]


def _encode_window(window: str) -> bytes:
    """Pad a window with spaces and encode it as UTF-16, so each matched letter affects the length in whole bytes."""
    return f" {window} ".encode("utf-16-le")


def _train_dictionary(words: list[str]) -> bytes:
    samples = [_encode_window(word) for word in words]
    dict_size = 1024 + sum(map(len, samples)) * 3 // 2
    # The trainer keeps only repeated content and needs a few hundred samples.
    repeated_samples = samples * (2 + 256 // len(samples))
    return zstandard.train_dictionary(
        dict_size,
        repeated_samples,
        k=256,
        d=8,
        f=20,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


def _build_compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content. Entropy tables would score letter frequencies, not words."""
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=256,
        dict_size=len(dictionary_bytes),
        min_match=6,
        write_content_size=False,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_gain_function(
    toxic_dictionary: bytes, ordinary_dictionary: bytes
) -> Callable[[str], int]:
    """Return a cached function that computes a window's compression gain.

    A window that the toxic dictionary does not shorten has zero gain, so the second compression is skipped.
    """
    compress_toxic = _build_compressor(toxic_dictionary).compress
    compress_ordinary = _build_compressor(ordinary_dictionary).compress
    baseline_lengths = [
        len(compress_toxic(bytes(range(128, 128 + size)) + _TAIL_PADDING))
        for size in range(128)
    ]

    @lru_cache(_WINDOW_CACHE_SIZE)
    def compute_gain(window: str) -> int:
        encoded = _encode_window(window)
        toxic_length = len(compress_toxic(encoded + _TAIL_PADDING))
        return (
            len(compress_ordinary(encoded + _TAIL_PADDING)) - toxic_length
            if toxic_length < baseline_lengths[len(encoded)]
            else 0
        )

    return compute_gain


def _build_feature_column(spark: SparkSession, model: ToxicityModel) -> Column:
    """Build features for the most toxic passage of `text`: length, and window count and fraction per threshold."""
    broadcast_dictionaries = spark.sparkContext.broadcast(
        (model.toxic_dictionary, model.ordinary_dictionary)
    )

    @F.arrow_udf("array<double>")
    def compression_gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_gain = _build_gain_function(*broadcast_dictionaries.value)
        for texts in batches:
            windows_per_text = (
                WINDOW_PATTERN.findall((text.as_py() or "").lower()) for text in texts
            )
            features = [
                _worst_passage_features(np.fromiter(map(compute_gain, windows), int))
                for windows in windows_per_text
            ]
            yield pa.array(features, pa.list_(pa.float64()))

    return compression_gains("text")


def _worst_passage_features(gains: np.ndarray) -> np.ndarray | None:
    if not len(gains):
        return None
    if len(gains) > PASSAGE_WINDOWS:
        cumulative_excess = np.r_[
            0, np.cumsum(gains.clip(BASELINE_GAIN, GAIN_THRESHOLDS[-1]) - BASELINE_GAIN)
        ]
        start = np.argmax(
            cumulative_excess[PASSAGE_WINDOWS:] - cumulative_excess[:-PASSAGE_WINDOWS]
        )
        gains = gains[start : start + PASSAGE_WINDOWS]
    threshold_counts = (gains >= GAIN_THRESHOLDS[:, None]).sum(axis=1)
    return np.concatenate(
        [
            [np.log1p(len(gains))],
            np.log1p(threshold_counts),
            10 * np.sqrt(threshold_counts / (len(gains) + 1)),
        ]
    )
