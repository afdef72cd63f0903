"""Floor plan geometry queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorglow.operators.floors import (
    PRODUCTION_GRID_SIZE,
    build_floor_grids,
    explode_grid_nodes,
    label_areas,
    measure_areas,
)
from floorglow.sources.tables import Tables


def floor_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an 80x80 grid over each site's outline and flag the nodes that lie on the floor."""
    return explode_grid_nodes(
        build_floor_grids(Tables(spark, data_dir)["outlines"], PRODUCTION_GRID_SIZE)
    )


def area_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named area's number, label, centroid and legend position."""
    tables = Tables(spark, data_dir)
    return label_areas(tables["areas"], tables["campaigns"]).drop("ring")


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each named area's size, perimeter, sensor count and nearest-sensor distance in metric units."""
    tables = Tables(spark, data_dir)
    return measure_areas(
        tables["areas"], tables["campaigns"], tables["sensor_positions"]
    )
