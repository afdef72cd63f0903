"""Machine learning queries for classification, clustering and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorglow.jobs.learning import (
    run_forecast_backtest,
    run_role_classifier,
    run_visit_segments,
)
from floorglow.session import new_scratch_path
from floorglow.sources.tables import Tables


def device_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manually labelled devices and return each device's predicted role per site, with its label if any."""
    return run_role_classifier(
        Tables(spark, data_dir), new_scratch_path(spark, "roles"), "forest"
    )


def visit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visits into segments 0 to 3, shortest to longest, and score how well each visit fits its segment."""
    return run_visit_segments(
        Tables(spark, data_dir), new_scratch_path(spark, "segments"), "segments"
    )


def sensor_footfall_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each sensor's forecast for the last archived week against actual counts and a mean baseline."""
    return run_forecast_backtest(
        Tables(spark, data_dir), new_scratch_path(spark, "forecast")
    )
