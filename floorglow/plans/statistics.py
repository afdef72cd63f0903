"""Queries that compute per-sensor statistics."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from floorglow.functions.clock import format_unpadded_date
from floorglow.jobs.statistics import (
    compute_extract_stats,
    run_locate_export,
    run_locate_stats,
    run_screened_stats,
    run_stats_export,
    write_stats_files,
)
from floorglow.operators.fields import metric_values
from floorglow.operators.outliers import detect_series_anomalies
from floorglow.operators.sensor_stats import compute_lookback_means
from floorglow.plans.extracts import PERIOD_END, PERIOD_START
from floorglow.session import new_scratch_path
from floorglow.sources.tables import Tables

LOOKBACK_RUN_DATE = PERIOD_END.date()

_EXPORT_COLUMNS = [
    "client",
    "id_sensor",
    "date_diaria",
    "mean_rssi",
    "device_count",
    "mean_minutes",
]


def _union_daily_and_period(stats: SensorStats) -> DataFrame:
    daily_df = stats.daily.withColumn("date_diaria", format_unpadded_date("day")).drop(
        "day"
    )
    return daily_df.unionByName(stats.period.withColumn("date_diaria", lit("all")))


def sensor_stats_export(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Export mean RSSI, device count and dwell time per client and sensor, by day and for the full period.

    Full-period rows have ``date_diaria`` set to ``all``.
    """
    stats = run_stats_export(
        Tables(spark, data_dir),
        new_scratch_path(spark, "stats-export"),
        start=start,
        end=end,
    )
    return _union_daily_and_period(stats).select(_EXPORT_COLUMNS)


def exported_stats_locate(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Run the statistics export, read its two files back and join the sensor positions for each client's sites."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "located-export")
    run_stats_export(tables, f"{output_dir}/export", start=start, end=end)
    located_stats = run_locate_export(
        tables, output_dir, f"{output_dir}/export", start=start, end=end
    )
    return _union_daily_and_period(located_stats).select(
        *_EXPORT_COLUMNS, "id_campaign", "x", "y"
    )


def stats_files_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the archived statistics through their exchange files and join the sensor positions."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "stats-files")
    write_stats_files(tables["sensor_days"], f"{output_dir}/files")
    return run_locate_stats(tables, output_dir, f"{output_dir}/files")


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean RSSI, nearby-device count and dwell time per positioned sensor and day from the extract files."""
    return compute_extract_stats(Tables(spark, data_dir)).daily


def sensor_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean RSSI, nearby-device count and dwell time per positioned sensor over the full extract period."""
    return compute_extract_stats(Tables(spark, data_dir)).period


def legacy_sensor_stats(
    spark: SparkSession, data_dir: str, run_date: date = LOOKBACK_RUN_DATE
) -> DataFrame:
    """Return six-day statistics per positioned sensor, excluding fixed devices, employees, viewers and outliers."""
    return run_screened_stats(
        Tables(spark, data_dir), new_scratch_path(spark, "screened-stats"), run_date
    ).period


def legacy_sensor_daily_stats(
    spark: SparkSession, data_dir: str, run_date: date = LOOKBACK_RUN_DATE
) -> DataFrame:
    """Return the filtered statistics of :func:`legacy_sensor_stats` for each day of the six-day lookback window."""
    return run_screened_stats(
        Tables(spark, data_dir), new_scratch_path(spark, "screened-stats"), run_date
    ).daily


def lookback_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's rolling means over the training lookback window, as of each archived date."""
    return compute_lookback_means(Tables(spark, data_dir)["sensor_days"])


def sensor_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived days on which a sensor's signal or dwell time is an outlier relative to its median."""
    return detect_series_anomalies(
        metric_values(Tables(spark, data_dir)["sensor_days"])
    )
