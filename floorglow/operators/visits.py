"""Sessionise each device's daily readings into visits.

A visit is a sequence of readings with no inactivity gap above a limit; it never crosses midnight. Readings are first
aggregated into *intervals*, time buckets too short to contain such a gap. This happens map-side, so the
window that numbers visits sorts at most 48 rows per device and day, however often a device transmits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    shiftleft,
    struct,
    when,
)

from floorglow.functions.clock import (
    MINUTE,
    floor_to_interval,
    second_of_day,
    from_epoch_seconds,
)
from floorglow.operators.readings import DEVICE, SENSOR
from floorglow.session import repartition_by_scan_size

VISIT_GAP = 1800
SENSOR_VISIT_GAP = 119
SENSOR_DEVICE_KEYS = [*SENSOR, "mac_address"]


def span_seconds() -> Column:
    """Return the duration of an interval or visit in seconds."""
    return col("last_second") - col("first_second")


def device_days(keys: Sequence[str], *extra_keys: str) -> WindowSpec:
    """Return a window partitioned by key and day. ``mac_address`` comes first as it decides most sort comparisons."""
    return Window.partitionBy(
        *sorted(keys, key=lambda key: key != "mac_address"), "day", *extra_keys
    )


def aggregate_intervals(
    df: DataFrame, keys: Sequence[str], *aggregations: Column, width: int = VISIT_GAP
) -> DataFrame:
    """Aggregate rows by key, day and ``slot`` of ``width`` seconds, keeping the first and last second observed."""
    return df.groupBy(
        *keys, "day", floor_to_interval("second", width).alias("slot")
    ).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *aggregations,
    )


def assign_visit_numbers(
    intervals: DataFrame, keys: Sequence[str], max_gap: int | Column = VISIT_GAP
) -> DataFrame:
    """Add the preceding ``gap`` and a ``visit`` number (from 0 each day) to possibly overlapping intervals."""
    ordered_window = device_days(keys).orderBy("first_second")
    previous_end = F.max("last_second").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap = intervals.withColumn(
        "gap", coalesce(col("first_second") - previous_end, lit(0))
    )
    return with_gap.withColumn(
        "visit", count(when(col("gap") > max_gap, 1)).over(ordered_window)
    )


def merge_into_visits(
    intervals: DataFrame,
    keys: Sequence[str],
    *aggregations: Column,
    max_gap: int | Column = VISIT_GAP,
) -> DataFrame:
    """Merge intervals into one row per visit, with its first and last second and the given aggregations."""
    return (
        assign_visit_numbers(intervals, keys, max_gap)
        .groupBy(*keys, "day", "visit")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *aggregations,
        )
    )


def build_site_visits(readings: DataFrame) -> DataFrame:
    """Return device visits to sites, each with the ``opening_gap`` since the previous visit that day."""
    opening_gap = min_by("gap", "first_second").alias("opening_gap")
    return merge_into_visits(aggregate_intervals(readings, DEVICE), DEVICE, opening_gap)


def sessionise_seconds(
    per_second: DataFrame, keys: Sequence[str], max_gap: int = VISIT_GAP
) -> DataFrame:
    """Add ``gap``, ``visit`` and the visit's start and end to rows already aggregated to one per ``second``."""
    intervals = per_second.withColumns(
        {"first_second": col("second"), "last_second": col("second")}
    )
    visit_window = device_days(keys, "visit")
    return assign_visit_numbers(intervals, keys, max_gap).withColumns(
        {
            "first_second": F.min("second").over(visit_window),
            "last_second": F.max("second").over(visit_window),
        }
    )


def compute_running_permanency(readings: DataFrame) -> DataFrame:
    """Compute the gap, visit number and running dwell time for every second in which a device was detected.

    ``permanency_seconds`` includes the gap preceding the visit and ``net_seconds`` does not.
    """
    per_second = readings.groupBy(*DEVICE, "day", "second").agg(
        count("*").alias("readings")
    )
    opening_gap = F.max(when(col("second") == col("first_second"), col("gap")))
    net_seconds = col("second") - col("first_second")
    return sessionise_seconds(per_second, DEVICE).select(
        *DEVICE,
        from_epoch_seconds("second").alias("seen_at"),
        "readings",
        col("gap").alias("gap_seconds"),
        "visit",
        (net_seconds + opening_gap.over(device_days(DEVICE, "visit"))).alias(
            "permanency_seconds"
        ),
        net_seconds.alias("net_seconds"),
    )


def summarise_visits(readings: DataFrame) -> DataFrame:
    """Return one row per visit with its duration, sensor count, mean RSSI, and entry and exit sensors."""
    # Pack time into the high bits and RSSI into the low bits, so the minimum is the strongest reading
    # of the first second (entry) or last second (exit).
    time_rank = shiftleft(second_of_day("second"), 32)
    per_sensor = aggregate_intervals(
        readings,
        SENSOR_DEVICE_KEYS,
        count("*").alias("readings"),
        F.sum("rssi").alias("rssi_sum"),
        F.min(time_rank - col("rssi")).alias("entry_rank"),
        F.min(-time_rank - col("rssi")).alias("exit_rank"),
    )
    minimums = [
        F.min(name).alias(name) for name in ("first_second", "entry_rank", "exit_rank")
    ]
    totals = [F.sum(name).alias(name) for name in ("readings", "rssi_sum")]
    return (
        assign_visit_numbers(per_sensor, DEVICE)
        .groupBy(*DEVICE, "day", "visit", "id_sensor")
        .agg(*minimums, *totals, F.max("last_second").alias("last_second"))
        .groupBy(*DEVICE, "day", "visit")
        .agg(
            from_epoch_seconds(F.min("first_second")).alias("first_seen"),
            (F.max("last_second") - F.min("first_second")).alias("span_seconds"),
            count("*").alias("sensors"),
            (F.sum("rssi_sum") / F.sum("readings")).alias("mean_rssi"),
            F.min(struct("entry_rank", "id_sensor")).id_sensor.alias("entry_sensor"),
            F.min(struct("exit_rank", "id_sensor")).id_sensor.alias("exit_sensor"),
        )
    )


def sensor_visits(
    sightings: DataFrame, keys: Sequence[str] = SENSOR_DEVICE_KEYS
) -> DataFrame:
    """Sessionise sightings into per-sensor visits, numbered from 1, with a two-minute inactivity timeout.

    ``pings`` counts the distinct seconds observed, using one bitmask per minute. A sensor detects most devices only
    once or twice a minute, so map-side aggregation gains little and the sightings are shuffled once, up front.
    """
    second_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("second", lit(MINUTE)).cast("int")
    )
    minute_aggs = [
        bit_count(bit_or(second_bit)).alias("pings"),
        count("*").alias("frames"),
    ]
    per_minute = aggregate_intervals(
        repartition_by_scan_size(sightings, *keys, "day"),
        keys,
        *minute_aggs,
        width=MINUTE,
    )
    totals = [F.sum(name).alias(name) for name in ("pings", "frames")]
    visits = merge_into_visits(per_minute, keys, *totals, max_gap=SENSOR_VISIT_GAP)
    return visits.withColumn("visit", col("visit") + 1)


def sweep_visit_gaps(readings: DataFrame, gap_limits: Sequence[int]) -> DataFrame:
    """Compute visit counts and durations per site for each inactivity gap limit.

    Intervals are as wide as the smallest limit, so no limit can split one and a single sorted pass covers all limits.
    """
    intervals = repartition_by_scan_size(
        aggregate_intervals(readings, DEVICE, width=min(gap_limits)),
        *DEVICE,
        "day",
        scanned=readings,
    )
    ordered_window = device_days(DEVICE).orderBy("first_second")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap_columns = {
        "before": col("first_second") - lag("last_second").over(ordered_window),
        "after": lead("first_second").over(ordered_window) - col("last_second"),
    }

    def build_visit_struct(limit: int) -> Column:
        is_start, is_end = (isnull(name) | (col(name) > limit) for name in gap_columns)
        duration = col("last_second") - F.max(when(is_start, col("first_second"))).over(
            running_window
        )
        return struct(
            lit(limit).alias("gap_limit"),
            is_end.alias("closes"),
            duration.alias("span"),
        )

    return (
        intervals.withColumns(gap_columns)
        .withColumn(
            "by_limit", array(*map(build_visit_struct, dict.fromkeys(gap_limits)))
        )
        .select("id_campaign", inline("by_limit"))
        .filter("closes")
        .groupBy("id_campaign", "gap_limit")
        .agg(
            count("*").alias("visits"),
            count_if(col("span") == 0).alias("instant_visits"),
            avg("span").alias("mean_span"),
            F.max("span").alias("max_span"),
        )
    )
