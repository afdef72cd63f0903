"""Streaming rollups of the measurement feed: presence, daily sensor stats, sliding audience and long-stay alerts.

Exact distinct counts require sets in the state. Each set is bounded by what one site can detect in a day or less and
is aggregated map-side, so repeated readings from a high-volume device add only one element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from floorglow.functions.clock import MINUTE, floor_to_interval, from_epoch_seconds
from floorglow.operators.exclusions import (
    FIXED_DEVICE_DWELL_SECONDS,
    STAFF_DWELL_SECONDS,
)
from floorglow.operators.joins import LookupTable
from floorglow.operators.presence import presence_threshold
from floorglow.operators.readings import (
    DEVICE,
    SENSOR,
    SITE,
    get_registered_sensors,
    readings,
)
from floorglow.operators.visits import sessionise_seconds
from floorglow.streaming.rollup import Rollup

AUDIENCE_WINDOW = 30 * MINUTE
AUDIENCE_SLIDE = 10 * MINUTE


def _audience_aggregates() -> list[Column]:
    device_count = size(collect_set("mac_address")).cast("long")
    return [
        count("*").alias("readings"),
        avg("rssi").alias("mean_rssi"),
        device_count.alias("devices"),
    ]


def minute_presence_rollup(sensors_df: DataFrame) -> Rollup:
    """Count, per site and minute, the devices detected by any registered sensor and by enough of them to be inside.

    Future sensor activity is unknown, so the threshold is based on the sensors registered when the job starts.
    """
    threshold = presence_threshold(count("*").over(Window.partitionBy(*SITE)))
    sensor_lookup = LookupTable(
        get_registered_sensors(sensors_df).withColumn("threshold", threshold)
    )
    keys = [*SITE, "day", "minute_start"]

    def aggregate(feed: DataFrame) -> DataFrame:
        minute_start = from_epoch_seconds(floor_to_interval("second", MINUTE)).alias(
            "minute_start"
        )
        readings_df = sensor_lookup.join_to(
            readings(feed).select(*SENSOR, "mac_address", "day", minute_start), SENSOR
        )
        detections = collect_set(struct("mac_address", "id_sensor"))
        return readings_df.groupBy(*keys).agg(
            F.max("threshold").alias("threshold"),
            detections["mac_address"].alias("heard"),
        )

    def finalise(minutes_df: DataFrame) -> DataFrame:
        # The sorted array lists a device once per sensor, so it is inside if it repeats ``threshold`` positions later.
        offset = col("threshold").cast("int")
        devices_inside = F.filter(
            "heard", lambda device, index: device == get("heard", index + offset)
        )
        device_arrays = {
            "devices_heard": col("heard"),
            "devices_inside": devices_inside,
        }
        distinct_counts = {
            name: size(array_distinct(devices)).cast("long")
            for name, devices in device_arrays.items()
        }
        return (
            minutes_df.withColumn("heard", sort_array("heard"))
            .withColumns(distinct_counts)
            .drop("heard")
        )

    schema = (
        "id_campaign bigint, minute_start timestamp_ntz, threshold bigint, devices_heard bigint, "
        "devices_inside bigint, day date"
    )
    return Rollup(keys, aggregate, finalise, schema)


def sensor_days() -> Rollup:
    """Aggregate reading count, mean RSSI, exact device count and last-seen time per site, sensor and day."""
    keys = [*SENSOR, "day"]

    def aggregate(feed: DataFrame) -> DataFrame:
        return (
            readings(feed)
            .groupBy(*keys)
            .agg(*_audience_aggregates(), F.max("date_time").alias("last_seen"))
        )

    schema = (
        "id_campaign bigint, id_sensor string, day date, readings bigint, mean_rssi double, devices bigint, "
        "last_seen timestamp_ntz"
    )
    return Rollup(keys, aggregate, lambda df: df, schema)


def sliding_audience_rollup() -> Rollup:
    """Aggregate exact device count, reading count and mean RSSI per site over 30-minute windows, every 10 minutes."""

    def aggregate(feed: DataFrame) -> DataFrame:
        window = F.window(
            "date_time", f"{AUDIENCE_WINDOW} seconds", f"{AUDIENCE_SLIDE} seconds"
        )
        return readings(feed).groupBy(*SITE, window).agg(*_audience_aggregates())

    def finalise(windows_df: DataFrame) -> DataFrame:
        start = col("window.start")
        end = col("window.end")
        return windows_df.withColumns(
            {"window_start": start, "window_end": end, "day": to_date(start)}
        ).drop("window")

    schema = (
        "id_campaign bigint, window_start timestamp_ntz, window_end timestamp_ntz, devices bigint, readings bigint, "
        "mean_rssi double, day date"
    )
    return Rollup([*SITE, "day", "window_start"], aggregate, finalise, schema)


def long_stay_alerts_rollup() -> Rollup:
    """Emit a ``staff`` alert for visits over two hours and a ``fixed`` alert for visits of at least five hours.

    Each alert records when it was triggered. All alerts for a device and day are replaced together, so no stale
    alerts remain when late data shifts or merges visits.
    """
    keys = [*DEVICE, "day"]

    def aggregate(feed: DataFrame) -> DataFrame:
        return readings(feed).groupBy(*keys).agg(collect_set("second").alias("seconds"))

    def finalise(device_days_df: DataFrame) -> DataFrame:
        candidates_df = device_days_df.filter(
            array_max("seconds") - array_min("seconds") > STAFF_DWELL_SECONDS
        )
        dwell_seconds = col("second") - col("first_second")
        rules = {
            "staff": dwell_seconds > STAFF_DWELL_SECONDS,
            "fixed": dwell_seconds >= FIXED_DEVICE_DWELL_SECONDS,
        }
        return (
            sessionise_seconds(
                candidates_df.select(*keys, explode("seconds").alias("second")), DEVICE
            )
            .groupBy(*keys, from_epoch_seconds("first_second").alias("first_seen"))
            .agg(
                *(
                    from_epoch_seconds(F.min(when(condition, col("second")))).alias(
                        alert
                    )
                    for alert, condition in rules.items()
                )
            )
            .unpivot([*keys, "first_seen"], list(rules), "alert", "alert_at")
            .filter(isnotnull("alert_at"))
        )

    schema = (
        "id_campaign bigint, mac_address string, first_seen timestamp_ntz, alert string, "
        "alert_at timestamp_ntz, day date"
    )
    return Rollup(keys, aggregate, finalise, schema)
