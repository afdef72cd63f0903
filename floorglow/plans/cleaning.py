"""Vendor blacklist filtering and outlier removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorglow.jobs.statistics import run_percentile_trim
from floorglow.operators.exclusions import drop_blacklisted_vendors, summarise_vendors
from floorglow.operators.fields import ARCHIVE_FIELD_KEYS, metric_values
from floorglow.operators.outliers import (
    flag_field_outliers,
    with_iqr_limits,
    is_within_limits,
)
from floorglow.operators.readings import SENSOR
from floorglow.operators.sensor_stats import join_sensor_positions
from floorglow.session import new_scratch_path
from floorglow.sources.tables import Tables


def vendor_blacklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements whose vendor is not on the client's blacklist."""
    tables = Tables(spark, data_dir)
    measurements = tables["measurements"].drop("loaded_at")
    return drop_blacklisted_vendors(
        measurements, tables["campaigns"], tables["vendor_blacklist"]
    )


def vendor_blacklist_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fixed equipment per client and vendor, flagging vendors that are already blacklisted."""
    tables = Tables(spark, data_dir)
    return summarise_vendors(
        tables["measurements"], tables["campaigns"], tables["vendor_blacklist"]
    )


def rssi_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements whose RSSI is within the site's IQR fences."""
    measurements = Tables(spark, data_dir)["measurements"].select(
        *SENSOR, "mac_address", "date_time", "rssi"
    )
    return with_iqr_limits(measurements).filter(is_within_limits())


def rssi_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each site's RSSI values to the central 95 percent and summarise the effect per sensor."""
    return run_percentile_trim(
        Tables(spark, data_dir), new_scratch_path(spark, "trimmed-measurements")
    )


def field_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each point of each archived field is an outlier and whether it is retained."""
    tables = Tables(spark, data_dir)
    points = metric_values(
        join_sensor_positions(tables["sensor_days"], tables["sensor_positions"])
    )
    return flag_field_outliers(
        points.select(*ARCHIVE_FIELD_KEYS, "id_sensor", "value"), ARCHIVE_FIELD_KEYS
    )
