"""Benchmark decontamination using greedy string tiling, which also detects items whose passages were reordered.

Every tile is made of *seeds*: word n-grams of the minimum tile length shared by a document and a benchmark item. A
single corpus scan extracts each document's *excerpt*: the words covered by seeds that pass a Bloom filter built from
the benchmark. The filter has no false negatives, and its size is bounded regardless of benchmark size. Excerpts and
items are then joined on their seeds, and candidate pairs with enough shared seeds are tiled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from floorglow.llm.arrays import lengths_to_bounds, list_array, concat_ranges, find_runs
from floorglow.llm.frames import (
    broadcast_if_small,
    checkpoint_table,
    unique_column_name,
)
from floorglow.llm.text import Words, ngram_hashes, split_batches_by_bytes, split_words
from floorglow.llm.tiling import greedy_tiles
from floorglow.session import repartition_across_cores

MAX_FILTER_BITS = 1 << 27

_FILTER_BITS_PER_SEED = 1024
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Latin-1 symbols and the Unicode General Punctuation block (dashes, curly quotes and spaces).
_WIDE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}]"

_DOCUMENT = "document struct<doc_id: long, content: long>"
_TILE = pa.struct([(name, pa.int32()) for name in ("item_word", "doc_word", "length")])


@dataclass(frozen=True)
class OverlapConfig:
    """A document is contaminated if tiles of at least ``min_tile`` words cover at least ``min_coverage`` of an item.

    Words are lowercased alphanumeric runs, so matching ignores case, whitespace and punctuation.
    """

    min_tile: int = 5
    min_coverage: float = 0.5


def benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per ``document`` (``doc_id`` and text hash) and benchmark item (``item_id``) contaminating it.

    ``coverage`` is the fraction of the item's words covered by ``tiles`` (zero-based ``item_word`` and ``doc_word``,
    and ``length``). Null text is treated as empty, null IDs are valid IDs, and both inputs are deduplicated. Items
    shorter than ``min_tile`` words never match. Extra columns are ignored, and an empty input produces no matches.
    """
    size = config.min_tile
    items_df = checkpoint_table(
        _prepare_benchmark_items(benchmark_df, size), "benchmark-items"
    )
    item_seeds_df = items_df.select(
        "item",
        F.size("item_words").alias("item_length"),
        explode("seeds").alias("seed"),
    )
    excerpts_df = checkpoint_table(
        _extract_candidate_excerpts(
            docs_df, _build_bloom_filter(item_seeds_df), size
        ).dropDuplicates(["document"]),
        "excerpts",
    )

    candidates_df = (
        excerpts_df.select("document", explode(array_distinct("seeds")).alias("seed"))
        .join(item_seeds_df.groupBy("item", "item_length", "seed").count(), "seed")
        .groupBy("document", "item", "item_length")
        .agg(F.sum("count").alias("seeds_hit"))
        .filter(col("seeds_hit") * size / col("item_length") >= config.min_coverage)
    )
    pairs_df = candidates_df.join(items_df.drop("seeds"), "item").join(
        excerpts_df.drop("seeds"), "document"
    )

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["item_words"], batch["words"], batch["positions"])
            tiles = [
                _tile_excerpt(*(values.as_py() for values in row), size) for row in rows
            ]
            output_batch = batch.select(["document", "item_id", "item_length"])
            yield output_batch.append_column("tiles", pa.array(tiles, pa.list_(_TILE)))

    tiles_type = "array<struct<item_word: int, doc_word: int, length: int>>"
    tiled_df = repartition_across_cores(pairs_df, "document", "item").mapInArrow(
        compute_tiles, f"{_DOCUMENT}, item_id long, item_length int, tiles {tiles_type}"
    )
    coverage = aggregate(
        "tiles.length", lit(0), lambda total, length: total + length
    ) / col("item_length")
    matches_df = tiled_df.select(
        "document", "item_id", coverage.alias("coverage"), "tiles"
    )
    return checkpoint_table(
        matches_df.filter(col("coverage") >= config.min_coverage), "benchmark-matches"
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each input row's ``doc_id`` and a ``contaminated`` flag based on ``benchmark_matches``.

    For contaminated rows, ``item_id`` and ``coverage`` describe the highest-coverage item; ties go to the lowest ID.
    """
    matches_df = benchmark_matches(docs_df, benchmark_df, config)
    top_match_df = matches_df.groupBy("document").agg(
        F.min(struct(-col("coverage"), "item_id", "coverage")).alias("worst")
    )
    flagged_df = docs_df.select(_document_key().alias("document")).join(
        broadcast_if_small(top_match_df), "document", "left"
    )
    return flagged_df.select(
        "document.doc_id",
        col("worst").isNotNull().alias("contaminated"),
        "worst.item_id",
        "worst.coverage",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that have no match in ``benchmark_matches``, preserving all columns."""
    key_col = unique_column_name(docs_df, "document")
    contaminated_df = (
        benchmark_matches(docs_df, benchmark_df, config)
        .select(col("document").alias(key_col))
        .distinct()
    )
    return docs_df.join(
        broadcast_if_small(contaminated_df),
        _document_key() == col(key_col),
        "left_anti",
    )


def _document_key() -> Column:
    """Build a composite key of ID and text hash that distinguishes documents with duplicate or null IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("content")
    )


def _valid_text() -> Column:
    return make_valid_utf8("text").alias("text")


def _tokenize_words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "),
        _WORD_BYTES,
    )


def _prepare_benchmark_items(benchmark_df: DataFrame, size: int) -> DataFrame:
    """Deduplicate and tokenize the benchmark, returning ``item``, ``item_id``, ``item_words`` and ``seeds``."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = _tokenize_words(batch["text"])
            seeds, counts = ngram_hashes(words, size)
            batch = batch.append_column(
                "item_words", list_array(words.hashes.view(np.int64), words.bounds)
            )
            yield batch.append_column(
                "seeds", list_array(seeds.view(np.int64), lengths_to_bounds(counts))
            ).drop_columns("text")

    item_id = col("item_id").cast("long").alias("item_id")
    distinct_df = benchmark_df.select(
        xxhash64("item_id", "text").alias("item"), item_id, _valid_text()
    ).distinct()
    return distinct_df.mapInArrow(
        tokenize_items,
        "item long, item_id long, item_words array<long>, seeds array<long>",
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    num_words = (
        1 + min(seeds.count() * _FILTER_BITS_PER_SEED, MAX_FILTER_BITS - 1) // 64
    )
    word_idx = shiftrightunsigned(shiftrightunsigned("seed", 32) * num_words, 32)
    bit_mask = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    nonzero_words = (
        seeds.groupBy(word_idx.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_words, np.uint64)
    bloom[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bloom


def _bloom_might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    word = bloom[((seeds >> 32) * np.uint64(len(bloom)) >> 32).view(np.int64)]
    return (word >> (seeds & 63) & word >> (seeds >> 6 & 63) & 1).astype(bool)


def _extract_candidate_excerpts(
    docs_df: DataFrame, bloom: np.ndarray, size: int
) -> DataFrame:
    """Return the matching ``seeds``, covered ``words`` and their ``positions`` per document with a Bloom filter hit."""
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(bloom)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = _tokenize_words(batch["text"])
            seeds, counts = ngram_hashes(words, size)
            hits = np.flatnonzero(_bloom_might_contain(bloom_broadcast.value, seeds))
            seed_bounds = lengths_to_bounds(counts)
            hit_rows = np.searchsorted(seed_bounds, hits, "right") - 1
            covered = np.unique(
                concat_ranges(
                    words.bounds[hit_rows] + hits - seed_bounds[hit_rows],
                    np.full(len(hits), size),
                )
            )
            first_hits, _ = find_runs(hit_rows)
            matched_rows = hit_rows[first_hits]
            bounds = np.append(
                np.searchsorted(covered, words.bounds[matched_rows]), len(covered)
            )
            columns = {
                "document": batch["document"].take(matched_rows),
                "seeds": list_array(
                    seeds[hits].view(np.int64), np.append(first_hits, len(hits))
                ),
                "words": list_array(words.hashes[covered].view(np.int64), bounds),
                "positions": list_array(
                    covered - np.repeat(words.bounds[matched_rows], np.diff(bounds)),
                    bounds,
                ),
            }
            yield pa.record_batch(columns)

    texts_df = docs_df.select(_document_key().alias("document"), _valid_text())
    return texts_df.mapInArrow(
        extract_excerpts,
        f"{_DOCUMENT}, seeds array<long>, words array<long>, positions array<long>",
    )


def _tile_excerpt(
    item_words: list[int], words: list[int], positions: list[int], size: int
) -> list[tuple[int, int, int]]:
    """Tile an excerpt, inserting a sentinel at each gap, and map the tiles back to positions in the full document."""
    excerpt, doc_positions = [], []
    for word, position in zip(words, positions):
        if doc_positions and position > doc_positions[-1] + 1:
            excerpt.append(None)
            doc_positions.append(position - 1)
        excerpt.append(word)
        doc_positions.append(position)
    return [
        (item_start, doc_positions[excerpt_start], length)
        for item_start, excerpt_start, length in greedy_tiles(item_words, excerpt, size)
    ]
