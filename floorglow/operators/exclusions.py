"""Rules for excluding staff, fixed equipment, passers-by and blacklisted vendors from shopper data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from floorglow.functions.clock import HOUR, second_of_day
from floorglow.operators.joins import join_lookup
from floorglow.operators.readings import DEVICE, SITE, sightings
from floorglow.operators.visits import SENSOR_DEVICE_KEYS, sensor_visits, span_seconds

# Thresholds for the exclusion rules. Durations and times of day are in seconds.
STAFF_VISIT_NUMBER = 5
STAFF_DWELL_SECONDS = 2 * HOUR
STAFF_DAYS = 3
MIN_DWELL_SECONDS = 30
FIXED_DEVICE_DWELL_SECONDS = 5 * HOUR
OPENING_TIME = 11 * HOUR
VIEWER_SENSORS = 5


def is_non_shopper(max_visit: Column, max_dwell: Column) -> Column:
    """Return whether a device has too many visits in a day, or its maximum dwell time is too long or too short."""
    return (
        (max_visit >= STAFF_VISIT_NUMBER)
        | (max_dwell > STAFF_DWELL_SECONDS)
        | (max_dwell < MIN_DWELL_SECONDS)
    )


def flag_workers(site_visits: DataFrame) -> DataFrame:
    """Flag non-shoppers by their site visits, with (``excluded``) and without (``excluded_net``) opening gaps."""
    devices = site_visits.groupBy(*DEVICE).agg(
        F.max("visit").alias("max_visit"),
        F.max(span_seconds() + col("opening_gap")).alias("max_permanency"),
        F.max(span_seconds()).alias("max_span"),
    )
    return devices.withColumns(
        {
            "excluded": is_non_shopper(col("max_visit"), col("max_permanency")),
            "excluded_net": is_non_shopper(col("max_visit"), col("max_span")),
        }
    )


def aggregate_sensor_visits(
    device_sightings: DataFrame, keys: Sequence[str] = SENSOR_DEVICE_KEYS
) -> DataFrame:
    """Compute the longest visit, highest visit number, first arrival and frame count per sensor, device and day."""
    return (
        sensor_visits(device_sightings, keys)
        .groupBy(*keys, "day")
        .agg(
            F.max(span_seconds()).alias("longest"),
            F.max("visit").alias("visits"),
            F.min(second_of_day("first_second")).alias("arrival"),
            F.sum("frames").alias("frames"),
        )
    )


def flag_excluded_devices(
    device_sightings: DataFrame, days_per_device: bool = False
) -> DataFrame:
    """Run :func:`apply_exclusion_rules` on every device in the sightings, using the site recorded on each row."""
    return apply_exclusion_rules(
        aggregate_sensor_visits(device_sightings), device_sightings, days_per_device
    )


def apply_exclusion_rules(
    visit_stats: DataFrame, device_days: DataFrame, days_per_device: bool = False
) -> DataFrame:
    """Flag devices by their per-sensor visit statistics. ``device_days`` is any table of the days each was detected.

    Fixed equipment dwells at least five hours at one sensor. Employees return to a sensor repeatedly, arrive before
    opening time, or dwell at least two hours when the data covers more than three days (counted per site, or per
    device with ``days_per_device``). Viewers are detected by at most five sensors.
    """
    devices = visit_stats.groupBy(*DEVICE).agg(
        F.max("longest").alias("longest"),
        F.max("visits").alias("visits"),
        F.min("arrival").alias("arrival"),
        count_distinct("id_sensor").alias("sensors"),
    )
    day_count = count_distinct("day").alias("days")
    if days_per_device:
        devices = devices.join(device_days.groupBy(*DEVICE).agg(day_count), DEVICE)
    else:
        devices = join_lookup(devices, device_days.groupBy(*SITE).agg(day_count), SITE)
    is_employee = (
        (col("visits") >= STAFF_VISIT_NUMBER)
        | (col("arrival") < OPENING_TIME)
        | ((col("longest") >= STAFF_DWELL_SECONDS) & (col("days") > STAFF_DAYS))
    )
    flags = devices.select(
        *DEVICE,
        (col("longest") >= FIXED_DEVICE_DWELL_SECONDS).alias("is_fixed"),
        is_employee.alias("is_employee"),
        (col("sensors") <= VIEWER_SENSORS).alias("is_viewer"),
    )
    return flags.withColumn(
        "excluded", col("is_fixed") | col("is_employee") | col("is_viewer")
    )


def drop_blacklisted_vendors(
    measurements: DataFrame, campaigns: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Drop measurements whose vendor is blacklisted by the client that owns the site."""
    site_blacklist = campaigns.join(blacklist.distinct(), "client").select(
        "id_campaign", "vendor"
    )
    return join_lookup(
        measurements, site_blacklist, ["id_campaign", "vendor"], "left_anti"
    ).select(measurements.columns)


def summarise_vendors(
    measurements: DataFrame, campaigns: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Count devices and fixed equipment per client and vendor, and flag blacklisted vendors.

    Each device is assigned the most frequent vendor in its measurements.
    """
    device_vendors = (
        measurements.filter(col("vendor") != "")
        .groupBy(*DEVICE, "vendor")
        .agg((-count("*")).alias("rarity"))
        .groupBy(*DEVICE)
        .agg(F.min(struct("rarity", "vendor")).vendor.alias("vendor"))
    )
    return (
        sensor_visits(sightings(measurements))
        .groupBy(*DEVICE)
        .agg((F.max(span_seconds()) >= FIXED_DEVICE_DWELL_SECONDS).alias("is_fixed"))
        .join(device_vendors, DEVICE)
        .groupBy("id_campaign", "vendor")
        .agg(count("*").alias("devices"), count_if("is_fixed").alias("fixed_devices"))
        .join(campaigns.select("id_campaign", "client"), SITE)
        .groupBy("client", "vendor")
        .agg(
            F.sum("devices").alias("devices"),
            F.sum("fixed_devices").alias("fixed_devices"),
        )
        .withColumn("fixed_share", col("fixed_devices") / col("devices"))
        .join(
            blacklist.distinct().withColumn("listed", lit(True)),
            ["client", "vendor"],
            "left",
        )
        .fillna({"listed": False})
    )
