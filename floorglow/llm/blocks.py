"""Hash-partition a corpus into blocks of a few megabytes and compute corpus-wide values for each block's keys.

Several operators need a statistic for every shingle, word or byte context of every text. Joining one row per
occurrence would shuffle many times the corpus size and skew tasks on frequent keys. Instead, a block requests each
of its distinct keys once, so even the most frequent key costs one entry per block. Entries are packed into one row
per block and key range, and responses are returned in request order, without the keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, shiftrightunsigned, xxhash64
from pyspark.sql.group import GroupedData

from floorglow.llm.arrays import binary_array, find_runs, unpack_binary
from floorglow.llm.frames import replicate_rows
from floorglow.session import parallelism

BLOCK_BYTES = 4 << 20

_ROW_BYTES = 64
_GROUPS_PER_TASK = 128
# A key range holds about a million keys, so truncating to 40 bits makes about one key in a million collide.
_SHORT_KEY_BYTES = 5
_RESPONSE_SCHEMA = "block int, key_range int, answers binary"


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column, a ``row`` hash and a ``block`` ID in ``[0, count)`` derived from that hash.

    Block assignment and row order depend only on row content, so task retries and later passes see the same block.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, block_bytes: int = BLOCK_BYTES, fill_cluster: bool = True
    ) -> TextBlocks:
        """Split ``df`` into blocks based on its size. With ``fill_cluster``, create at least one block per core."""
        row_hash = xxhash64(*df.columns)
        total_bytes, max_duplicate_bytes, max_copies = (
            df.groupBy(row_hash)
            .agg(
                F.count("*").alias("copies"),
                F.max(octet_length("text") + _ROW_BYTES).alias("size"),
            )
            .selectExpr("sum(copies * size)", "max((copies - 1) * size)", "max(copies)")
            .fillna(0)
            .first()
        )
        if max_duplicate_bytes > block_bytes:
            # Exact duplicates share a hash and would overflow a block, so salt the hash with the copy index.
            counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
            row_hash = xxhash64(row_hash, "copy")
            source_df = replicate_rows(counts_df, col("copies"), "copy", max_copies)
        else:
            source_df = df
        min_blocks = parallelism(df.sparkSession) if fill_cluster else 1
        num_blocks = max(min_blocks, math.ceil(total_bytes / block_bytes))
        blocks_df = source_df.select(
            *df.columns,
            row_hash.alias("row"),
            pmod(row_hash, num_blocks).cast("int").alias("block"),
        )
        return cls(blocks_df, num_blocks)

    def grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group ``df`` by ``id_col``, an integer in ``[0, count)``, distributing the groups evenly across tasks."""
        num_partitions = min(
            self.count,
            max(parallelism(df.sparkSession), self.count // _GROUPS_PER_TASK),
        )
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.grouped(self.rows, "block").applyInArrow(
            lambda block: func(_prepare_block(block)), schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on the ``block`` column and apply ``func`` to each pair of groups."""
        cogrouped = self.grouped(self.rows, "block").cogroup(
            self.grouped(other_df, "block")
        )
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(_prepare_block(block), other_rows), schema
        )

    def tally(
        self,
        map_func: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        reduce_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
        full_keys: bool = False,
    ) -> DataFrame:
        """Aggregate values by key across all blocks and return each result to every block that emitted the key.

        ``map_func`` returns a block's sorted distinct hashes and a row of ``int32`` values for each. ``reduce_func``
        receives those rows sorted by key, plus each key's start offset, and returns one ``int64`` per key. Keys are
        truncated for the shuffle unless ``full_keys`` is set.
        """
        num_ranges = self.count
        key_bytes = 8 if full_keys else _SHORT_KEY_BYTES

        def emit_requests(block):
            keys, values = map_func(block)
            requests, bounds = _build_requests(block, keys, num_ranges, key_bytes)
            return requests.append_column(
                "figures", binary_array(values.astype(np.int32), bounds)
            )

        def aggregate_requests(requests):
            keys, bounds = _decode_request_keys(requests, key_bytes)
            values = unpack_binary(requests["figures"], np.int32)[0].reshape(
                len(keys), -1
            )
            order = np.argsort(keys)
            starts, lengths = find_runs(keys[order])
            results = np.empty(len(keys), np.int64)
            results[order] = np.repeat(
                reduce_func(values.take(order, axis=0), starts), lengths
            )
            return _build_responses(requests, results, bounds)

        requests_df = self.map(
            emit_requests, "block int, key_range int, keys binary, figures binary"
        )
        return self.grouped(requests_df, "key_range").applyInArrow(
            aggregate_requests, _RESPONSE_SCHEMA
        )

    def look_up(
        self, key_func: Callable[[pa.Table], np.ndarray], lookup_df: DataFrame
    ) -> DataFrame:
        """Look up each block's keys in the ``key`` column of ``lookup_df`` and return their ``value`` as a double.

        ``key_func`` must return a block's sorted distinct hashes. Keys missing from ``lookup_df`` default to 0.
        """
        num_ranges = self.count

        def resolve_requests(requests, entries):
            keys, bounds = _decode_request_keys(requests, 8)
            indices = pc.index_in(
                keys.view(np.int64), value_set=entries["key"].combine_chunks()
            )
            return _build_responses(
                requests, entries["value"].take(indices).fill_null(0).to_numpy(), bounds
            )

        requests_df = self.map(
            lambda block: _build_requests(block, key_func(block), num_ranges, 8)[0],
            "block int, key_range int, keys binary",
        )
        key_range = shiftrightunsigned(
            shiftrightunsigned("key", 32) * num_ranges, 32
        ).cast("int")
        entries_df = lookup_df.select(
            "key",
            col("value").cast("double").alias("value"),
            key_range.alias("key_range"),
        )
        cogrouped = self.grouped(requests_df, "key_range").cogroup(
            self.grouped(entries_df, "key_range")
        )
        return cogrouped.applyInArrow(resolve_requests, _RESPONSE_SCHEMA)


def decode_responses(responses: pa.Table, dtype) -> np.ndarray:
    """Decode a block's ``tally`` or ``look_up`` responses into an array aligned with the block's sorted keys."""
    return unpack_binary(responses.sort_by("key_range")["answers"], dtype)[0]


def _prepare_block(block: pa.Table) -> pa.Table:
    """Sort the block by row hash, first releasing unused Arrow pool memory that NumPy could not otherwise reuse."""
    pa.default_memory_pool().release_unused()
    return block.sort_by("row")


def _build_requests(
    block: pa.Table, keys: np.ndarray, num_ranges: int, key_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Pack the low ``key_bytes`` bytes of each key into one row per non-empty key range; return rows and bounds."""
    key_range = ((keys >> 32) * np.uint64(num_ranges) >> 32).astype(np.int32)
    starts, _ = find_runs(key_range)
    bounds = np.append(starts, len(keys))
    columns = {
        "block": pa.repeat(block["block"][0], len(starts)),
        "key_range": key_range[starts],
        "keys": binary_array(
            keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes], bounds
        ),
    }
    return pa.table(columns), bounds


def _decode_request_keys(
    requests: pa.Table, key_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = unpack_binary(requests["keys"])
    keys = np.zeros((len(data) // key_bytes, 8), np.uint8)
    keys[:, :key_bytes] = data.reshape(-1, key_bytes)
    return keys.view("<u8").reshape(-1), bounds // key_bytes


def _build_responses(
    requests: pa.Table, values: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return requests.select(["block", "key_range"]).append_column(
        "answers", binary_array(values, bounds)
    )
