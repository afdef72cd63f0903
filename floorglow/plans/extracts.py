"""Extract and load queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floorglow.functions.clock import format_unpadded_date
from floorglow.jobs.extracts import (
    run_client_extract,
    run_extract_load,
    run_hourly_slices,
    run_visit_extract,
)
from floorglow.jobs.visit_table import run_visit_merge
from floorglow.operators.audits import extract_funnel
from floorglow.session import new_scratch_path
from floorglow.sources.tables import Tables

# Default reporting period for the queries that take one; the end is exclusive.
PERIOD_START = datetime(2025, 9, 26)
PERIOD_END = datetime(2025, 10, 4)


def _select_extract_columns(df: DataFrame, key_column: str) -> DataFrame:
    reading_columns = [
        "id_sensor",
        "rssi",
        "date_time",
        "stamped_campaign",
        "mac_address",
        "vendor",
    ]
    return df.select(
        key_column,
        *reading_columns,
        format_unpadded_date("day").alias("date_diaria"),
        "visit",
    )


def visit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each site's extract: the readings of devices that were inside it, numbered by visit."""
    extract_df = run_visit_extract(
        Tables(spark, data_dir), new_scratch_path(spark, "visit-extract")
    )
    return _select_extract_columns(extract_df, "id_campaign")


def shopper_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit extract without devices that have too many visits or too long or short a dwell time."""
    extract_df = run_visit_extract(
        Tables(spark, data_dir),
        new_scratch_path(spark, "shopper-extract"),
        shoppers_only=True,
    )
    return _select_extract_columns(extract_df, "id_campaign")


def client_visit_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return the visit extract, treating all of a client's sensors as a single site."""
    extract_df = run_client_extract(
        Tables(spark, data_dir),
        new_scratch_path(spark, "client-extract"),
        start=start,
        end=end,
    )
    return _select_extract_columns(extract_df, "client").withColumnRenamed(
        "stamped_campaign", "id_campaign"
    )


def hourly_slice_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return hourly row counts, device counts and mean RSSI per registered sensor, including hours with no data."""
    return run_hourly_slices(
        Tables(spark, data_dir), new_scratch_path(spark, "hourly-slices"), start, end
    )


def extract_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each received extract line and return its status, with typed fields for valid lines."""
    return run_extract_load(
        Tables(spark, data_dir), new_scratch_path(spark, "extract-load")
    )


def late_rows_visit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each daily load into the visit table and return the final table."""
    return run_visit_merge(
        Tables(spark, data_dir), new_scratch_path(spark, "visit-table")
    )


def extract_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, devices and sensors remaining per site after each filter stage of the visit extract."""
    tables = Tables(spark, data_dir)
    return extract_funnel(tables["measurements"], tables["sensors"])
