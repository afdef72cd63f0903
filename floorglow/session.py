"""SparkSession configuration, shared scratch storage, and checkpointing and partitioning helpers."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming jobs would otherwise accumulate checkpoints from past micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so cache and reuse generated code and skip per-column call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster configuration or the caller.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Collected lists and sketches are small, so avoid falling back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Rows are narrow and compress well, so even a few megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.ui.explainMode": "simple",
}

# Measurements take a few bytes per row in files and shuffles, but over 100 in a task's hash table or sort buffer.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

_SETTINGS_LOCK = threading.RLock()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "floorglow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings. They only affect performance, so any other session also works."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(DEFAULT_SETTINGS)
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    spark_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="floorglow-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate, log and return a unique path in the shared directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    logger.info("Writing %s to %s", prefix, path)
    return path


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    # toDF assigns new attribute IDs, which avoids ambiguous columns when joining the result back to its source.
    return df.toDF(*df.columns).checkpoint()


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but write Parquet, which is much smaller than a checkpoint for many narrow rows."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for queries started inside the block and restore the previous values on exit.

    A lock is held for the whole block, so only one thread can apply overrides at a time.
    """
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in wanted}
        try:
            for name, value in wanted.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use all cores.

    A cluster may scale up later, so its shuffle partition count is used as a lower bound.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_across_cores(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition ``df`` across all cores before a step that is CPU-intensive per row.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such small rows into a few tasks.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(scanned: DataFrame) -> int:
    """Estimate how many partitions are needed for each to hold a few megabytes of the input files of ``scanned``."""
    spark = scanned.sparkSession
    with session_settings(spark, _SMALL_TASK_SETTINGS):
        num_splits = scanned.select().rdd.getNumPartitions()
    return max(num_splits, get_shuffle_partitions(spark))


def repartition_by_scan_size(
    df: DataFrame, *keys: str, scanned: DataFrame | None = None
) -> DataFrame:
    """Hash-partition ``df``, scaling the partition count with the input size of ``scanned`` (``df`` by default)."""
    return df.repartition(
        estimate_partition_count(df if scanned is None else scanned), *keys
    )


@contextmanager
def bounded_tasks(scanned: DataFrame) -> Iterator[None]:
    """Limit task size inside the block by scaling the partition count with the input size of ``scanned``."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(estimate_partition_count(scanned))
    }
    with session_settings(
        scanned.sparkSession, _SMALL_TASK_SETTINGS | shuffle_settings
    ):
        yield


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins inside the block skip the shuffle when both sides are co-partitioned on a subset of the join keys."""
    with session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        yield
