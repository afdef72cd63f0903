"""Device presence, visit sessionisation and exclusion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floorglow.functions.clock import from_epoch_seconds
from floorglow.operators import presence, visits
from floorglow.operators.exclusions import flag_excluded_devices, flag_workers
from floorglow.operators.readings import collapse_pings, readings, sightings
from floorglow.operators.visits import SENSOR_DEVICE_KEYS
from floorglow.sources.tables import Tables

SIGNAL_FLOORS = (-85, -80, -75, -70, -65)
GAP_LIMITS = (120, 300, 900, 1800, 3600)


def device_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensors that detected each device simultaneously and flag whether it was inside the site."""
    return presence.device_presence(readings(Tables(spark, data_dir)["measurements"]))


def reading_permanency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preceding gap, visit number and cumulative dwell time for each second a device was detected."""
    return visits.compute_running_permanency(
        readings(Tables(spark, data_dir)["measurements"])
    )


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each visit with its duration, sensor count, mean RSSI, and entry and exit sensors."""
    return visits.summarise_visits(readings(Tables(spark, data_dir)["measurements"]))


def worker_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the devices at each site that have too many visits or a dwell time that is too long or too short."""
    return flag_workers(
        visits.build_site_visits(readings(Tables(spark, data_dir)["measurements"]))
    )


def collapsed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate frames into a count and mean RSSI per sensor, device and second."""
    pings = collapse_pings(sightings(Tables(spark, data_dir)["measurements"]))
    seen_at = from_epoch_seconds("second").alias("seen_at")
    return pings.select(
        *SENSOR_DEVICE_KEYS, seen_at, "frames", col("rssi").alias("mean_rssi")
    )


def sensor_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each device's pings into per-sensor visits using a two-minute inactivity gap."""
    return visits.sensor_visits(
        sightings(Tables(spark, data_dir)["measurements"])
    ).select(
        *SENSOR_DEVICE_KEYS,
        "day",
        "visit",
        from_epoch_seconds("first_second").alias("first_seen"),
        from_epoch_seconds("last_second").alias("last_seen"),
        visits.span_seconds().alias("span_seconds"),
        "pings",
    )


def device_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each device at a site is fixed equipment, an employee or an onlooker."""
    return flag_excluded_devices(sightings(Tables(spark, data_dir)["measurements"]))


def signal_floor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's presence threshold and passing device count for a range of RSSI floors."""
    return presence.sweep_signal_floors(
        sightings(Tables(spark, data_dir)["measurements"]), SIGNAL_FLOORS
    )


def visit_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's visit statistics for a range of inactivity gaps."""
    return visits.sweep_visit_gaps(
        readings(Tables(spark, data_dir)["measurements"]), GAP_LIMITS
    )
