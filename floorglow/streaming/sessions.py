"""Sessionise the live feed into visits using session windows.

Readings may arrive up to an hour late. This bound lets a watermark close visits, so each is written once and the
state holds only devices detected in the last 90 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    session_window,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from floorglow.functions.clock import HOUR, from_epoch_seconds
from floorglow.operators.audits import is_late_arrival
from floorglow.operators.readings import DEVICE, readings
from floorglow.operators.visits import VISIT_GAP
from floorglow.sources.folders import Folder
from floorglow.sources.partitions import empty_table
from floorglow.streaming.feeds import start

VISIT_SCHEMA = (
    "id_campaign bigint, mac_address string, first_seen timestamp_ntz, last_seen timestamp_ntz, readings bigint, "
    "max_rssi int, day date"
)

# Truncating timestamps to whole seconds can make an accepted reading lag by almost one more second.
_WATERMARK_DELAY = f"{HOUR + 2} seconds"
# Add half a second so a gap of exactly VISIT_GAP extends the session and one second more starts a new one.
_SESSION_GAP = f"{VISIT_GAP}.5 seconds"


def _sessions_to_visits(sessions_df: DataFrame) -> DataFrame:
    """Convert sessions to the visit schema. Aggregates must be named ``count`` and ``max``, as in the state store."""
    return sessions_df.select(
        *DEVICE,
        from_epoch_seconds(unix_seconds("session_window.start")).alias("first_seen"),
        from_epoch_seconds(unix_seconds("session_window.end") - VISIT_GAP).alias(
            "last_seen"
        ),
        col("count").alias("readings"),
        col("max").alias("max_rssi"),
        "day",
    )


def start_visit_sessions(
    feed: DataFrame, out: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Write closed visits to ``visits/`` and quarantine late or future-dated readings in ``set_aside/``.

    The feed must deliver rows in ``loaded_at`` order.
    """
    readings_df = readings(feed)
    is_late_or_future = is_late_arrival() | (col("loaded_at") < col("date_time"))
    sessions_df = (
        readings_df.filter(~is_late_or_future)
        .withColumn("event_time", timestamp_seconds("second"))
        .withWatermark("event_time", _WATERMARK_DELAY)
        .groupBy(*DEVICE, "day", session_window("event_time", _SESSION_GAP))
        .agg(count("*").alias("count"), F.max("rssi").alias("max"))
    )
    visits_writer = (
        _sessions_to_visits(sessions_df)
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("path", f"{out}/visits")
    )
    quarantine_df = readings_df.filter(is_late_or_future).select(feed.columns)
    quarantine_writer = quarantine_df.writeStream.format("parquet").option(
        "path", f"{out}/set_aside"
    )
    writers = {"visits": visits_writer, "set_aside": quarantine_writer}
    return [
        start(feed.sparkSession, writer, f"{out}/progress/{name}", interval)
        for name, writer in writers.items()
    ]


def read_visit_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Read all visits of a caught-up job: closed visits from its output and open visits from its state store."""
    if not Folder(spark, f"{out}/progress/visits/commits").names():
        return empty_table(spark, VISIT_SCHEMA)
    closed_visits_df = spark.read.schema(VISIT_SCHEMA).parquet(f"{out}/visits")
    # If the application has not run a stream yet, accessing spark.streams initialises what the state reader needs.
    _ = spark.streams
    open_sessions_df = (
        spark.read.format("statestore").load(f"{out}/progress/visits").select("value.*")
    )
    return closed_visits_df.unionByName(_sessions_to_visits(open_sessions_df))
