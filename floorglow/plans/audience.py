"""Audience queries: footfall, occupancy, retention and in-store movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorglow.operators import audience, movement
from floorglow.operators.presence import judged_visits
from floorglow.operators.readings import readings
from floorglow.sources.tables import Tables


def daily_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detected devices, shoppers and shopper dwell time per site and day."""
    return audience.daily_footfall(
        judged_visits(readings(Tables(spark, data_dir)["measurements"]))
    )


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals and concurrent device counts per site and hour."""
    return audience.hourly_occupancy(
        judged_visits(readings(Tables(spark, data_dir)["measurements"])).filter(
            "passes"
        )
    )


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention on later days for each daily cohort of first-time visitors."""
    return audience.retention_cohorts(
        judged_visits(readings(Tables(spark, data_dir)["measurements"])).filter(
            "passes"
        )
    )


def cross_site_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between each pair of a client's sites."""
    tables = Tables(spark, data_dir)
    return audience.audience_overlap(
        readings(tables["measurements"]), tables["campaigns"]
    )


def area_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device counts and dwell time per named area and day."""
    tables = Tables(spark, data_dir)
    return movement.compute_area_dwell(
        readings(tables["measurements"]), tables["sensor_positions"], tables["areas"]
    )


def sensor_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device transitions from one sensor to another."""
    return movement.count_sensor_transitions(
        readings(Tables(spark, data_dir)["measurements"])
    )


def device_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's position per minute as the signal-weighted centroid of the sensors that detect it."""
    tables = Tables(spark, data_dir)
    centroids = movement.compute_minute_centroids(
        readings(tables["measurements"]), tables["sensor_positions"]
    )
    return movement.locate_devices(centroids, tables["outlines"])


def device_trilateration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trilaterate each device's position per minute from signal attenuation across four or more sensors."""
    tables = Tables(spark, data_dir)
    centroids = movement.compute_minute_centroids(
        readings(tables["measurements"]), tables["sensor_positions"]
    )
    return movement.trilaterate(
        centroids, tables["sensor_positions"], tables["campaigns"]
    )


def visit_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent shopper routes through each site's numbered areas."""
    tables = Tables(spark, data_dir)
    readings_df = readings(tables["measurements"])
    shopper_visits = (
        judged_visits(readings_df)
        .withColumn("by_shopper", audience.is_shopper_visit())
        .filter("by_shopper")
    )
    return movement.find_frequent_routes(
        readings_df, shopper_visits, tables["sensor_positions"], tables["areas"]
    )
