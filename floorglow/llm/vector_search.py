"""Exact top-k search by integer inner product, on a bit-sliced index.

The index is a table of row blocks. Queries are hash-partitioned into batches and blocks into groups. Each (batch,
group) pair, or *cell*, is scored separately, so neither side is ever broadcast or fully loaded into memory. Each block
contributes only its local top ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from floorglow.llm.arrays import parent_indices, concat_ranges, find_runs
from floorglow.llm.bit_slices import (
    pack_bitmaps,
    to_bit_slices,
    select_top_k_rows,
    gather_values,
    weighted_sums,
)
from floorglow.llm.frames import checkpoint_table
from floorglow.session import parallelism

SCALE = 256
BLOCK_ROWS = 2048
BATCH_QUERIES = 2048

_BLOCKS_PER_GROUP = 32
# Below this squared norm, the inner product of any two vectors fits in a long.
_MAX_SQUARED_LENGTH = 2.0**62

_INDEX_SCHEMA = "ids binary, slices binary, slice_count int, longest double"
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "query_hash", "vec_id", "score")]
)


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each component ``x`` of ``embedding``.

    Drops rows with a null id, and vectors that are null, contain a null or non-finite component, or have a norm so
    large (``2**31`` after scaling) that their scores could overflow. Other columns are ignored.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack quantised vectors into blocks, each with sorted ``ids``, bit ``slices`` and its maximum norm (``longest``)."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), block_rows):
                block = batch[offset : offset + block_rows].sort_by("vec_id")
                matrix = _to_matrix(block["vector"])
                slices = to_bit_slices(matrix)
                columns = {
                    "ids": [block["vec_id"].to_numpy().tobytes()],
                    "slices": [slices.tobytes()],
                    "slice_count": pa.array([len(slices)], pa.int32()),
                    "longest": [_max_norm(matrix)],
                }
                yield pa.record_batch(columns)

    return checkpoint_table(
        vectors.select("vec_id", "vector").mapInArrow(pack_blocks, _INDEX_SCHEMA),
        "bit-sliced-index",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, batch_queries: int = BATCH_QUERIES
) -> DataFrame:
    """Return each quantised query's top ``k`` by inner product: ``query_id``, one-based ``rank``, ``vec_id``, ``score``.

    Rows with the query's own id are excluded, and ties are broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. Vectors with fewer dimensions are zero-padded. Queries are deduplicated but index rows
    are not, and different vectors with the same id are ranked separately. If either input is empty, so is the result.
    """
    spark = index.sparkSession
    queries = checkpoint_table(
        queries.select(
            "vec_id", "vector", xxhash64("vector").alias("query_hash")
        ).distinct(),
        "queries",
    )
    num_batches = max(1, math.ceil(queries.count() / batch_queries))
    num_blocks = index.count()
    num_groups = max(
        1,
        math.ceil(num_blocks / _BLOCKS_PER_GROUP),
        min(num_blocks, 2 * spark.sparkContext.defaultParallelism // num_batches),
    )
    num_tasks = min(
        num_batches * num_groups,
        max(parallelism(spark), num_batches * num_groups // 16),
    )

    def group_by_cell(df: DataFrame, cells):
        replicated = df.withColumn("cell", explode(cells)).withColumn(
            "task", (col("cell") % num_tasks).cast("int")
        )
        return replicated.repartitionById(num_tasks, "task").groupBy("task", "cell")

    first_cell = pmod(xxhash64("vec_id", "query_hash"), num_batches) * num_groups
    group_id = pmod(xxhash64("ids"), num_groups)
    grouped_queries = group_by_cell(
        queries, sequence(first_cell, first_cell + num_groups - 1)
    )
    grouped_blocks = group_by_cell(
        index, sequence(group_id, lit(num_batches * num_groups - 1), lit(num_groups))
    )
    hits = grouped_queries.cogroup(grouped_blocks).applyInArrow(
        lambda batch, blocks: _search_block_group(batch, blocks, k),
        ", ".join(f"{name} long" for name in _HIT_SCHEMA.names),
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(np.float64), axis=1).max())


def _search_block_group(queries: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits within the given blocks."""
    if not len(queries) or not len(blocks):
        return _HIT_SCHEMA.empty_table()
    weights = _to_matrix(queries["vector"])
    query_ids = queries["vec_id"].to_numpy()
    candidates = []
    for block in blocks.to_pylist():
        ids = np.frombuffer(block["ids"], np.int64)
        slices = np.frombuffer(block["slices"], np.uint64).reshape(
            block["slice_count"], -1, math.ceil(len(ids) / 64)
        )
        # Upper bound on the scores by the Cauchy-Schwarz inequality; the margin covers rounding error.
        score_bound = int(1.001 * block["longest"] * _max_norm(weights))
        scores = weighted_sums(slices, weights, score_bound.bit_length() + 1)
        query_index, row_index = select_top_k_rows(
            scores, pack_bitmaps(query_ids[:, None] != ids), k
        )
        candidates.append(
            (query_index, ids[row_index], gather_values(scores, query_index, row_index))
        )
    query_index, vec_id, score = map(np.concatenate, zip(*candidates))
    order = np.lexsort((vec_id, -score, query_index))
    top_k = order[concat_ranges(0, find_runs(query_index[order])[1]) < k]
    hit_queries = queries.take(query_index[top_k])
    return pa.table(
        [hit_queries["vec_id"], hit_queries["query_hash"], vec_id[top_k], score[top_k]],
        schema=_HIT_SCHEMA,
    )
