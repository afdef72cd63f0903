"""DataFrame helpers shared by the corpus operators, implemented with built-in Spark SQL functions only."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from floorglow.session import (
    new_scratch_path,
    session_settings,
    repartition_across_cores,
)
from floorglow.sources.folders import Folder

BROADCAST_THRESHOLD_BYTES = 8 << 20

_COPIES_PER_TASK = 1024


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name based on ``candidate`` that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 digest of ``text``, treating null as an empty string."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared scratch directory so that it survives executor loss."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


def load_or_compute_table(
    spark: SparkSession, base_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load table ``name`` from ``base_dir`` if this or an earlier application completed it; otherwise ``compute`` it.

    Each attempt writes to a unique path, recorded in a marker file on success, so partial output is never read.
    """
    folder = Folder(spark, base_dir)
    marker_file = f"{name}.done"
    if folder.exists(marker_file):
        return spark.read.parquet(f"{base_dir}/{folder.read_text(marker_file)}")
    attempt_dir = f"{name}-{uuid.uuid4().hex[:12]}"
    df = _write_and_reload(compute(), f"{base_dir}/{attempt_dir}")
    folder.publish_text(marker_file, attempt_dir)
    return df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Small row groups limit writer and reader buffer sizes when individual values are large.
    options = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
    with eager_shuffle_cleanup(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its JSON-serialized size is at most ``max_bytes``.

    Larger inputs fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def replicate_rows(
    df: DataFrame, num_copies: Column, index_col: str, max_copies: int
) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a zero-based copy index in ``index_col``.

    ``max_copies`` is an upper bound on ``num_copies``. To avoid skew, large copy counts are split into chunks and
    repartitioned across tasks before being exploded.
    """
    df = df.filter(num_copies > 0)
    if max_copies <= _COPIES_PER_TASK:
        return df.withColumn(index_col, explode(sequence(lit(0), num_copies - 1)))
    start_col = unique_column_name(df, "first_copy")
    chunks_df = df.withColumn(
        start_col, explode(sequence(lit(0), num_copies - 1, lit(_COPIES_PER_TASK)))
    )
    copy_indices = sequence(
        start_col, least(col(start_col) + _COPIES_PER_TASK, num_copies) - 1
    )
    partition_key = to_json(struct(*map(named, chunks_df.columns)))
    return (
        repartition_across_cores(chunks_df, partition_key)
        .withColumn(index_col, explode(copy_indices))
        .drop(start_col)
    )


def with_cumulative_offsets(
    df: DataFrame, group_cols: list[str], order_col: str, bucket_width: int = 4096
) -> DataFrame:
    """Add ``offset``: the exclusive prefix sum of ``size`` within each ``group_cols`` group, ordered by ``order_col``.

    ``order_col`` must be an integer column. Sums are computed within buckets of ``bucket_width`` consecutive values
    and then across bucket totals, so no window partition has to hold an entire group.
    """

    def exclusive_prefix_sum(partition_cols: list[str], sort_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(sort_col)
        ) - col("size")

    bucket_keys = [*group_cols, "stretch"]
    df = df.withColumn("stretch", floor(col(order_col) / bucket_width))
    bucket_offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(*bucket_keys, exclusive_prefix_sum(group_cols, "stretch").alias("base"))
    )
    return (
        df.join(bucket_offsets_df, bucket_keys)
        .withColumn(
            "offset", col("base") + exclusive_prefix_sum(bucket_keys, order_col)
        )
        .drop("stretch", "base")
    )
