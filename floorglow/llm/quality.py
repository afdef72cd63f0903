"""Document quality classifier that scores surface-level text features with an additive model of lookup tables."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from floorglow.llm.additive_model import AdditiveModel, BoostingConfig, fit
from floorglow.llm.arrays import (
    binary_array,
    parent_indices,
    find_runs,
    find_true_runs,
    unpack_binary,
)
from floorglow.llm.frames import select_id_and_text
from floorglow.llm.text import (
    ngram_hashes,
    span_hashes,
    split_words,
    text_bytes,
    chunk_texts,
    translate_bytes,
)

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3

# Byte categories whose relative frequencies are used as features. Unlisted bytes fall under "symbol".
_BYTE_KINDS = {
    "symbol": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t\v\f\r",
    "line_feed": b"\n",
    "stop": b".,;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_KIND_OF_BYTE = bytes(
    max(kind * (byte in members) for kind, members in enumerate(_BYTE_KINDS.values()))
    for byte in range(256)
)
_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)

# Order matters: model terms refer to features by their index in this tuple.
FEATURES = (
    *(f"{kind}_share" for kind in _BYTE_KINDS),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

    At most ``training_rows`` examples are sampled by hash, which bounds the data that is broadcast and collected. Null
    ids and other label values are ignored, duplicate rows count once, and a document with both labels is an example of
    both classes. With no examples, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_order = [xxhash64("doc_id"), "doc_id", "label"]
    examples = select_id_and_text(docs).join(
        broadcast(valid_labels.orderBy(*sample_order).limit(training_rows)), "doc_id"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed_features = binary_array(
                text_features(batch["text"]), np.arange(len(batch) + 1)
            )
            yield batch.select(["doc_id", "label"]).append_column(
                "features", packed_features
            )

    labelled_features = examples.mapInArrow(
        extract_features, "doc_id long, label int, features binary"
    ).distinct()
    sample = (
        labelled_features.orderBy(*sample_order, "features")
        .limit(training_rows)
        .toArrow()
    )
    feature_matrix = unpack_binary(sample["features"], np.float32)[0].reshape(
        -1, len(FEATURES)
    )
    return fit(np.asfortranarray(feature_matrix), sample["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: str | Column = "text") -> Column:
    """Return the predicted probability of label 1, based only on each row's full text. Null is scored as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_features(texts)))

    return score(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, with all columns. Rows are scored independently."""
    return docs.filter(quality_score(model) >= min_score)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute the feature matrix, with one row per text and columns in ``FEATURES`` order."""
    feature_matrix = np.empty((len(texts), len(FEATURES)), np.float32)
    for chunk in chunk_texts(texts):
        feature_columns = _compute_feature_columns(texts[chunk])
        feature_matrix[chunk] = np.column_stack(
            [feature_columns[name] for name in FEATURES]
        )
    return feature_matrix


def _compute_feature_columns(texts: pa.Array) -> dict[str, np.ndarray]:
    def mean_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(parent_indices(counts), values, len(texts)) / np.maximum(
            counts, 1
        )

    data, bounds = text_bytes(texts, after=b"\n")
    byte_kinds = translate_bytes(data, _KIND_OF_BYTE)
    features = {
        f"{name}_share": np.add.reduceat(
            byte_kinds == kind, bounds[:-1], dtype=np.int32
        )
        / np.diff(bounds)
        for kind, name in enumerate(_BYTE_KINDS)
    }

    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    features["log_words"] = np.log1p(word_counts)
    features["mean_word_length"] = mean_per_text(words.lengths, word_counts)
    features["short_word_share"] = mean_per_text(words.lengths <= 3, word_counts)
    features["long_word_share"] = mean_per_text(words.lengths > 15, word_counts)
    features["repeated_word_share"], features["top_word_share"] = (
        _compute_repetition_ratios(words.hashes, word_counts)
    )
    features["repeated_trigram_share"], features["top_trigram_share"] = (
        _compute_repetition_ratios(*ngram_hashes(words, 3))
    )

    line_starts, line_lengths = find_true_runs(data != ord("\n"))
    line_counts = np.diff(np.searchsorted(line_starts, bounds))
    features["log_words_per_line"] = np.log1p(word_counts / np.maximum(line_counts, 1))
    features["repeated_line_share"], _ = _compute_repetition_ratios(
        span_hashes(data, line_starts, line_lengths), line_counts
    )
    features["finished_line_share"] = mean_per_text(
        np.isin(data[line_starts + line_lengths - 1], _SENTENCE_ENDS), line_counts
    )
    return features


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the most frequent item's fraction."""
    packed_keys = np.sort(parent_indices(counts) << 40 | (hashes >> 24).view(np.int64))
    run_starts, frequencies = find_runs(packed_keys)
    text_idx = packed_keys[run_starts] >> 40
    max_frequency = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequency, text_idx, frequencies)
    return np.bincount(text_idx, frequencies - 1, len(counts)) / np.maximum(
        counts, 1
    ), max_frequency / np.maximum(counts, 1)
