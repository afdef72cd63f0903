"""Daily audience sketches that contain no MAC addresses and can therefore be retained indefinitely."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorglow.jobs.scope import Period
from floorglow.operators.readings import readings
from floorglow.operators.sketches import (
    DAILY_SKETCH_SCHEMA,
    REACH_DAYS,
    build_daily_device_sketches,
    estimate_rolling_reach,
)
from floorglow.sources.partitions import read_partitions, replace_partitions
from floorglow.sources.tables import Tables


def run_reach_summaries(
    tables: Tables,
    out: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Write one device sketch per site and day in a date range, overwriting only those days' partitions."""
    measurements_df = Period.of_days(first_day, last_day).measurements(tables)
    replace_partitions(
        build_daily_device_sketches(readings(measurements_df)), out, ["day"]
    )


def read_rolling_reach(
    spark: SparkSession, sketches_path: str, window_days: int = REACH_DAYS
) -> DataFrame:
    """Estimate each site's distinct devices over a rolling window of ``window_days`` ending on each stored day."""
    return estimate_rolling_reach(
        read_partitions(spark, sketches_path, DAILY_SKETCH_SCHEMA), window_days
    )
