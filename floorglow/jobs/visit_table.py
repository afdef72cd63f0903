"""Incremental updates to the visit table from daily loads, including arbitrarily late-arriving rows."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date

from floorglow.functions.clock import to_epoch_seconds, from_epoch_seconds
from floorglow.jobs.scope import Period
from floorglow.operators.readings import DEVICE, readings
from floorglow.operators.visits import merge_into_visits, aggregate_intervals
from floorglow.session import new_scratch_path
from floorglow.sources.tables import Tables
from floorglow.sources.versioned import VersionedTable

VISIT_SCHEMA = (
    "id_campaign bigint, mac_address string, day date, visit bigint, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, readings bigint, last_load date"
)

_INTERVAL_KEYS = [*DEVICE, "last_load", "slot"]


def visit_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the visit table. Its tags map each merged load to the checkpoint directory of its merged intervals."""
    return VersionedTable(spark, path, VISIT_SCHEMA, day_column="day")


def build_load_intervals(measurements: DataFrame) -> DataFrame:
    """Aggregate readings into half-hour intervals per device and load date (``last_load``)."""
    df = readings(measurements).withColumn("last_load", to_date("loaded_at"))
    return aggregate_intervals(df, [*DEVICE, "last_load"], count("*").alias("readings"))


def merge_intervals_into_visits(
    visits: DataFrame, new_intervals: DataFrame
) -> DataFrame:
    """Merge new intervals into existing visits, which they may extend, bridge or precede.

    A stored visit contains no long inactivity gap, so it can be treated as one interval in place of its readings.
    """
    existing = visits.withColumns(
        {
            "first_second": to_epoch_seconds("first_seen"),
            "last_second": to_epoch_seconds("last_seen"),
        }
    )
    aggs = [F.sum("readings").alias("readings"), F.max("last_load").alias("last_load")]
    return merge_into_visits(
        new_intervals.unionByName(existing.select(new_intervals.columns)), DEVICE, *aggs
    ).select(
        *DEVICE,
        "day",
        "visit",
        from_epoch_seconds("first_second").alias("first_seen"),
        from_epoch_seconds("last_second").alias("last_seen"),
        "readings",
        "last_load",
    )


def _with_new_reading_counts(
    intervals: DataFrame, checkpoint_paths: Sequence[str]
) -> DataFrame:
    """Add ``gain``, the number of new readings in each interval since the given checkpoints were written."""
    if not checkpoint_paths:
        return intervals.withColumn("gain", col("readings"))
    checkpointed = intervals.sparkSession.read.option(
        "recursiveFileLookup", True
    ).parquet(*checkpoint_paths)
    joined = intervals.join(
        checkpointed.select(*_INTERVAL_KEYS, col("readings").alias("merged")),
        _INTERVAL_KEYS,
        "left",
    )
    return joined.select(
        *intervals.columns, (col("readings") - coalesce("merged", lit(0))).alias("gain")
    )


def run_visit_merge(
    tables: Tables,
    out: str,
    last_load: date | None = None,
    first_load: date | None = None,
) -> DataFrame:
    """Incrementally merge the loads up to ``last_load``, oldest first, and return the visit table.

    A load is one day of ``loaded_at`` and may still be receiving rows. Each merge rewrites only the affected days and
    checkpoints the load's intervals in the same commit. The next run starts from the latest merged load, or from
    ``first_load``, and merges only the delta, so an interrupted run can resume and each row is counted exactly once.
    """
    spark = tables.spark
    table = visit_table(tables.spark, out)
    checkpoints = {
        date.fromisoformat(load): path for load, path in table.tags().items()
    }
    first_load = first_load or max(checkpoints, default=None)
    if first_load and last_load and first_load > last_load:
        return table.read()

    # Scan the measurements once for all loads; each merge then reads only its own staging partition.
    intervals = build_load_intervals(
        Period.of_days(first_load, last_load).measurements(tables, "loaded_at")
    )
    checkpoint_paths = [
        f"{out}/{path}" for load, path in checkpoints.items() if load >= first_load
    ]
    incoming = _with_new_reading_counts(intervals, checkpoint_paths).withColumn(
        "load", col("last_load")
    )
    staging_path = new_scratch_path(spark, "loads")
    incoming.write.partitionBy("load").parquet(staging_path)
    staged = spark.read.schema(incoming.schema).parquet(staging_path)
    deltas = staged.filter(col("gain") > 0).withColumn("readings", col("gain"))
    days_by_load = defaultdict(list)
    for load, day in deltas.select("load", "day").distinct().collect():
        days_by_load[load].append(day)

    checkpoint_dir = f"loads/{uuid.uuid4().hex}"
    if days_by_load:
        staged.select(*_INTERVAL_KEYS, "readings", "load").write.partitionBy(
            "load"
        ).parquet(f"{out}/{checkpoint_dir}")
    for load, days in sorted(days_by_load.items()):
        visits = merge_intervals_into_visits(
            table.read(days),
            deltas.filter(col("load") == load).drop("load", "slot", "gain"),
        )
        table.replace(visits, days, {str(load): f"{checkpoint_dir}/load={load}"})
    return table.read()
