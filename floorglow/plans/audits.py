"""Data quality audits of the measurement feed, sensor registry and site configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorglow.operators import audits
from floorglow.operators.sensor_network import cluster_sensors
from floorglow.sources.tables import Tables


def client_campaign_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients and campaigns available to a run, flagging those that are ready for mapping."""
    tables = Tables(spark, data_dir)
    return audits.campaign_catalog(
        tables["sensors"],
        tables["sensor_positions"],
        tables["outlines"],
        tables["stored_models"],
    )


def registry_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor plan coordinates entered at installation for sensors with no surveyed position."""
    tables = Tables(spark, data_dir)
    return audits.unsurveyed_positions(tables["sensors"], tables["sensor_positions"])


def sensor_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sensor registry against the surveyed positions and the measurement feed."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_registry(
        tables["sensors"], tables["sensor_positions"], tables["measurements"]
    )


def measurement_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, malformed, unregistered, late and duplicate rows per sensor and load day."""
    tables = Tables(spark, data_dir)
    return audits.feed_quality(tables["measurements"], tables["sensors"])


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a registered sensor sent no data while its site was still reporting."""
    tables = Tables(spark, data_dir)
    return audits.find_outages(tables["measurements"], tables["sensors"])


def sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors by co-detected devices and infer the site where each cluster is installed."""
    tables = Tables(spark, data_dir)
    return cluster_sensors(tables["measurements"], tables["sensors"])
