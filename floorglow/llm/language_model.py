"""Document-level language-model scoring with a byte-level context-tree model and a word-level unigram baseline.

Both models are built from counts over the full training corpus and remain distributed tables. Each block of documents
looks up only the entries it needs, so neither model is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit

from floorglow.llm.arrays import lengths_to_bounds, mix, concat_ranges, find_runs
from floorglow.llm.blocks import BLOCK_BYTES, TextBlocks, decode_responses
from floorglow.llm.context_tree import (
    DEFAULT_DEPTH,
    SUPPORTED_DEPTHS,
    gram_log_probabilities,
)
from floorglow.llm.frames import select_id_and_text, checkpoint_table
from floorglow.llm.text import (
    sliding_uint64,
    lower_ascii,
    split_batches_by_bytes,
    split_words,
    text_bytes,
    chunk_texts,
)

# This byte never occurs in valid UTF-8. It left-pads the context and serves as the end-of-text marker.
BOUNDARY = b"\xff"

_END_TOKEN = 0
_MAX_PENDING_COUNTS = 2_000_000

# Maps an array of texts to their concatenated ``uint64`` symbols and the number of symbols per text.
_SymbolExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = DEFAULT_DEPTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``training`` is true and score every row. ASCII letters are lowercased first.

    Each output row contains ``doc_id``, ``training`` and:

    * ``score``, the log10 probability of the text's bytes and end marker under the context-tree model, using contexts
      of up to ``depth`` bytes; ``n_bytes``; and ``bits_per_byte``, the code length divided by ``n_bytes + 1``.
    * ``base_score``, the log10 probability under an add-one smoothed unigram model with one extra entry for unknown
      tokens. Texts are split on ASCII whitespace and an end token is appended. ``n_tokens`` is the token count,
      ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the total over all training rows.

    A null text is treated as empty, so only its end marker is scored. A null ``training`` is treated as false.
    Duplicate rows are each counted and returned. With no training rows, every byte costs eight bits. Other columns are
    ignored, and empty input produces empty output.
    """
    if depth not in SUPPORTED_DEPTHS:
        raise ValueError(
            f"depth must be from {SUPPORTED_DEPTHS[0]} to {SUPPORTED_DEPTHS[-1]}, not {depth}"
        )
    grams_of = partial(_extract_ngrams, depth=depth)
    texts = select_id_and_text(docs, coalesce(training, lit(False)).alias("training"))
    vocabulary = checkpoint_table(
        _count_training_symbols(texts.filter("training"), _extract_tokens).toDF(
            "key", "value"
        ),
        "vocabulary",
    )
    train_tokens, vocab_size = (
        vocabulary.agg(F.sum("value"), count("*")).fillna(0).first()
    )

    @arrow_udf("long")
    def hash_ngrams(ngrams: pa.Array) -> pa.Array:
        return pa.array(mix(ngrams.to_numpy()).view(np.int64))

    blocks = TextBlocks.of(texts, block_bytes)
    ngram_model = gram_log_probabilities(
        _count_training_symbols(texts, grams_of).toDF("gram", "count"),
        depth,
        least_groups=blocks.count,
    )
    ngram_model = checkpoint_table(
        ngram_model.select(
            hash_ngrams("gram").alias("key"), col("log10").alias("value")
        ),
        "context-tree",
    )

    ngram_responses = blocks.look_up(
        lambda block: np.sort(mix(_get_distinct_symbols(block, grams_of))), ngram_model
    )
    token_responses = blocks.look_up(
        lambda block: _get_distinct_symbols(block, _extract_tokens), vocabulary
    )
    responses = ngram_responses.withColumn("of_grams", lit(True)).union(
        token_responses.withColumn("of_grams", lit(False))
    )
    doc_scores = blocks.map_with(
        responses,
        partial(_sum_scores, grams_of=grams_of),
        "doc_id long, training boolean, n_bytes long, score double, n_tokens long, n_known long, log_counts double",
    )
    log_denominator = math.log10(train_tokens + vocab_size + 1)
    derived_columns = {
        "bits_per_byte": -col("score") * math.log2(10) / (col("n_bytes") + 1),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": col("log_counts") - col("n_tokens") * log_denominator,
    }
    return doc_scores.withColumns(derived_columns).drop("log_counts")


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts, before=BOUNDARY * depth, after=BOUNDARY)
    ngrams = sliding_uint64(lower_ascii(data)) & np.uint64(256 ** (depth + 1) - 1)
    return (
        np.delete(
            ngrams, concat_ranges(bounds[1:] - depth, np.full(len(texts), depth))
        ),
        np.diff(bounds) - depth,
    )


def _extract_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return (
        np.insert(words.hashes, words.bounds[1:], _END_TOKEN),
        np.diff(words.bounds) + 1,
    )


def _count_unique(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_symbols = np.sort(symbols)
    run_starts, counts = find_runs(sorted_symbols)
    return sorted_symbols[run_starts], counts


def _count_training_symbols(
    texts: DataFrame, extract_symbols: _SymbolExtractor
) -> DataFrame:
    """Return every distinct symbol in ``texts`` with its count in the training rows, which may be zero."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = (
            pa.concat_tables(tables)
            .group_by("symbol", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return grouped.rename_columns(["symbol", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
            for is_training in (True, False):
                text_subset = batch["text"].filter(
                    pc.equal(batch["training"], is_training)
                )
                symbols, counts = _count_unique(extract_symbols(text_subset)[0])
                pending.append(
                    pa.table(
                        {
                            "symbol": symbols.view(np.int64),
                            "count": counts * is_training,
                        }
                    )
                )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending).to_batches()
                pending = []
        if pending:
            yield from merge_counts(pending).to_batches()

    return (
        texts.mapInArrow(count_partition, "symbol long, count long")
        .groupBy("symbol")
        .agg(F.sum("count"))
    )


def _count_symbols_in_chunks(
    block: pa.Table, extract_symbols: _SymbolExtractor
) -> tuple[np.ndarray, np.ndarray]:
    texts = block["text"]
    symbols, counts = map(
        np.concatenate,
        zip(*(extract_symbols(texts[chunk]) for chunk in chunk_texts(texts))),
    )
    return symbols, counts


def _get_distinct_symbols(
    block: pa.Table, extract_symbols: _SymbolExtractor
) -> np.ndarray:
    return _count_unique(_count_symbols_in_chunks(block, extract_symbols)[0])[0]


def _sum_scores(
    block: pa.Table, answers: pa.Table, grams_of: _SymbolExtractor
) -> pa.Table:
    def look_up_values(
        extract_symbols: _SymbolExtractor, key_fn, is_ngram: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the value of each distinct symbol, each occurrence's index into them, and the symbol count per text."""
        symbols, counts = _count_symbols_in_chunks(block, extract_symbols)
        encoded = pa.array(symbols).dictionary_encode()
        values = np.empty(len(encoded.dictionary))
        model_responses = answers.filter(pc.equal(answers["of_grams"], is_ngram))
        values[np.argsort(key_fn(encoded.dictionary.to_numpy()))] = decode_responses(
            model_responses, np.float64
        )
        return values, encoded.indices.to_numpy(), counts

    columns = {"doc_id": block["doc_id"], "training": block["training"]}
    log_probs, indices, counts = look_up_values(grams_of, mix, True)
    columns |= {
        "n_bytes": counts - 1,
        "score": np.add.reduceat(log_probs[indices], lengths_to_bounds(counts)[:-1]),
    }
    train_counts, indices, counts = look_up_values(_extract_tokens, np.asarray, False)
    starts = lengths_to_bounds(counts)[:-1]
    columns["n_tokens"] = counts
    columns["n_known"] = np.add.reduceat(
        (train_counts > 0)[indices], starts, dtype=np.int64
    )
    columns["log_counts"] = np.add.reduceat(np.log10(train_counts + 1)[indices], starts)
    return pa.table(columns)
