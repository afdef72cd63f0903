"""Initial processing of raw measurements: filter usable rows and assign them to sites.

A *sighting* is a measurement with a non-null site, device and RSSI. A *reading* is a sighting at or above the
RSSI threshold. Both have a ``day`` column and a ``second`` column with the timestamp in whole epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, to_date

from floorglow.functions.clock import to_epoch_seconds
from floorglow.operators.joins import HASHED_BYTES, LookupTable
from floorglow.session import repartition_by_scan_size

SIGNAL_FLOOR = -75

SITE = ["id_campaign"]
DEVICE = ["id_campaign", "mac_address"]
SENSOR = ["id_campaign", "id_sensor"]


def sightings(measurements: DataFrame, need_site: bool = True) -> DataFrame:
    """Drop measurements with a null device, RSSI or (if ``need_site``) site, and add ``day`` and ``second``."""
    required_columns = ["mac_address", "rssi", *(SITE if need_site else [])]
    valid_rows = measurements.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )
    return valid_rows.withColumns(
        {"day": to_date("date_time"), "second": to_epoch_seconds("date_time")}
    )


def readings(
    measurements: DataFrame, need_site: bool = True, min_rssi: int = SIGNAL_FLOOR
) -> DataFrame:
    """Return sightings with an RSSI of at least ``min_rssi``; weaker signals come from outside the shop."""
    return sightings(measurements.filter(col("rssi") >= min_rssi), need_site)


def get_registered_sensors(
    sensors: DataFrame, owner_column: str = "id_campaign"
) -> DataFrame:
    """Return the registry's distinct (owner, sensor) pairs, where ``owner_column`` identifies a site or client."""
    return (
        sensors.filter(col(owner_column).isNotNull())
        .select(owner_column, "id_sensor")
        .distinct()
    )


def build_registry_lookup(listed: DataFrame) -> LookupTable:
    """Build a lookup table for joining the registered sensors in ``listed`` to their measurements.

    Measurements are far larger than the registry, so the registry is broadcast as long as it fits in one task's hash
    table (about a million entries). The measurements are only shuffled when the registry exceeds that size.
    """
    return LookupTable(listed, broadcast_bytes=HASHED_BYTES)


def assign_by_registry(measurements: DataFrame, listed: DataFrame) -> DataFrame:
    """Join measurements to the ``listed`` sensors, returning one row per measurement and registered owner.

    The site originally reported by the sensor is preserved as ``stamped_campaign``.
    """
    renamed = measurements.withColumnRenamed("id_campaign", "stamped_campaign")
    return build_registry_lookup(listed).join_to(renamed, ["id_sensor"])


def collapse_pings(rows: DataFrame, dealt: bool = False) -> DataFrame:
    """Aggregate rows into one *ping* per site, sensor, device and second, with a ``frames`` count and mean ``rssi``.

    Few frames share a second, so map-side aggregation gains little and the rows are repartitioned first. Set ``dealt``
    to skip this when the input is already split into small partitions.
    """
    if not dealt:
        rows = repartition_by_scan_size(rows, *SENSOR, "mac_address", "day")
    return rows.groupBy(*SENSOR, "mac_address", "day", "second").agg(
        count("*").alias("frames"), avg("rssi").alias("rssi")
    )
