"""File sources for the streaming jobs, and helpers to replay archived data through them."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floorglow.functions.clock import timestamp_ntz_literal
from floorglow.operators.readings import SITE
from floorglow.session import parallelism, session_settings, repartition_across_cores
from floorglow.sources.extract_lines import TEXT_FILE_SCHEMA
from floorglow.sources.folders import Folder
from floorglow.sources.tables import SCHEMAS

REPLAY_BATCHES = 3
LINES_PER_FILE = 10_000

_MAX_STAGING_DELIVERIES = 2

# Use RocksDB for state that is never evicted by a watermark and would outgrow executor memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

StartJob = Callable[[DataFrame], list[StreamingQuery]]


def measurement_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Stream measurements from Parquet files anywhere under ``landing``."""
    return (
        spark.readStream.schema(SCHEMAS["measurements"])
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def extract_file_feed(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from extract files in ``<landing>/id_campaign=<site>/``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(TEXT_FILE_SCHEMA)
        .options(**options)
        .text(landing, lineSep="\n")
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
    use_rocksdb: bool = False,
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint_dir``. Without an ``interval``, use the ``availableNow`` trigger."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = {
        "spark.sql.shuffle.partitions": str(parallelism(spark)),
        # Merge sessions within each partition first, so a high-volume device does not skew the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Changelog checkpointing speeds up commits, but an availableNow query would replay the log on every start.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": (
            "true" if interval else "false"
        ),
    }
    with session_settings(
        spark, settings | (_ROCKSDB_STATE_SETTINGS if use_rocksdb else {})
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Poll the queries until they all terminate. If one fails, stop the rest."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def replay_measurements(
    measurements_df: DataFrame,
    landing: str,
    start_job: StartJob,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job by replaying archived measurements unchanged, in arrival order.

    The job is started once per batch and stops when it has caught up, so it never reads a partial batch. Later
    batches are staged concurrently in hidden directories, which the file source ignores.
    """
    spark = measurements_df.sparkSession
    min_loaded_at, max_loaded_at = measurements_df.agg(
        F.min("loaded_at"), F.max("loaded_at")
    ).first()
    if min_loaded_at is None:
        return
    batch_duration = (
        max_loaded_at - min_loaded_at + timedelta(seconds=1)
    ) / num_batches
    bounds = [
        timestamp_ntz_literal(min_loaded_at + batch_duration * index)
        for index in range(num_batches + 1)
    ]

    def stage_batch(index: int) -> None:
        batch_df = measurements_df.filter(
            (col("loaded_at") >= bounds[index]) & (col("loaded_at") < bounds[index + 1])
        )
        batch_df.write.parquet(f"{landing}/_{index}")

    with ThreadPoolExecutor(_MAX_STAGING_DELIVERIES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage_batch), index)
            for index in range(num_batches)
        ]
        for index, future in enumerate(futures):
            future.result()
            Folder(spark, landing).move(f"_{index}", str(index))
            await_all(start_job(measurement_feed(spark, landing)))


def replay_extract_lines(
    lines_df: DataFrame,
    landing: str,
    start_job: StartJob,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job from archived extract lines, written as text files partitioned by site."""
    output_df = repartition_across_cores(
        lines_df, *SITE, floor(col("line_no") / LINES_PER_FILE)
    ).select("raw_line", *SITE)
    output_df.write.partitionBy(*SITE).text(landing, lineSep="\n")
    files_per_batch = math.ceil(
        Folder(lines_df.sparkSession, landing).file_count() / num_batches
    )
    await_all(
        start_job(extract_file_feed(lines_df.sparkSession, landing, files_per_batch))
    )
