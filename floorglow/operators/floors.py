"""Operators for floor outlines, interpolation grids and named areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from floorglow.functions import geometry
from floorglow.operators.readings import SITE
from floorglow.session import repartition_across_cores

PRODUCTION_GRID_SIZE = 80
MODELLING_GRID_SIZE = 30

AREA_KEYS = ["id_campaign", "area"]

# SQL expressions that convert a row-major ``node`` index to grid indices and coordinates on axes ``xs`` and ``ys``.
NODE_COLUMNS = [
    "node % size(xs) AS gx",
    "int(node div size(xs)) AS gy",
    "xs[node % size(xs)] AS x",
    "ys[node div size(xs)] AS y",
]


def build_rings(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per outline or area, with its polygon edges in ``ring``."""
    sorted_vertices = sort_array(collect_list(struct("seq", "x", "y")))
    polygons = (
        repartition_across_cores(vertices, *keys)
        .groupBy(*keys)
        .agg(sorted_vertices.alias("vertices"))
    )
    return polygons.select(*keys, geometry.ring_edges("vertices").alias("ring"))


def build_floor_grids(outlines: DataFrame, size: int) -> DataFrame:
    """Return one row per site with a ``grid`` of ``size`` by ``size`` nodes over its outline's bounding box.

    The grid holds the axes ``xs`` and ``ys`` and a row-major ``covered`` mask of the nodes on the floor.
    Spark estimates its size from the much smaller outline, so a join hint prevents it from being broadcast.
    """
    if size < 2:
        raise ValueError(f"A grid needs at least two nodes a side, not {size}")
    axes = {
        "xs": geometry.linspace("ring.x1", size),
        "ys": geometry.linspace("ring.y1", size),
    }
    grid = struct("xs", "ys", geometry.grid_mask("ring", "xs", "ys").alias("covered"))
    return (
        build_rings(outlines, SITE)
        .withColumns(axes)
        .select(*SITE, grid.alias("grid"))
        .hint("shuffle_hash")
    )


def explode_grid_nodes(grids: DataFrame) -> DataFrame:
    """Explode each grid into one row per node."""
    nodes = grids.select(
        *SITE,
        "grid.xs",
        "grid.ys",
        posexplode_outer("grid.covered").alias("node", "covered"),
    )
    return nodes.selectExpr(*SITE, *NODE_COLUMNS, "covered")


def label_areas(areas: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row per area with its ring, centroid, number (in name order), label and legend position."""
    name_window = Window.partitionBy(*SITE).orderBy("area")
    site_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def legend_coordinate(axis: str) -> Column:
        start = col(f"legend_{axis}1")
        end = col(f"legend_{axis}2")
        offset = try_divide((col("area_no") - 1) * (end - start), col("areas") - 1)
        return (start + coalesce(offset, lit(0.0))).alias(f"legend_{axis}")

    return (
        build_rings(areas, AREA_KEYS)
        .withColumns(
            {
                "area_no": row_number().over(name_window),
                "areas": count("*").over(site_window),
            }
        )
        .join(campaigns, SITE, "left")
        .select(
            *AREA_KEYS,
            "area_no",
            concat_ws(". ", "area_no", "area").alias("label"),
            geometry.centroid("ring", "x").alias("x"),
            geometry.centroid("ring", "y").alias("y"),
            legend_coordinate("x"),
            legend_coordinate("y"),
            "ring",
        )
    )


def match_sensors_to_areas(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Match each positioned sensor to every area of its site that covers it."""
    pairs = build_rings(areas, AREA_KEYS).join(positions, SITE)
    return pairs.filter(geometry.covers("ring", "x", "y")).select(
        *AREA_KEYS, "id_sensor"
    )


def collect_area_nodes(areas: DataFrame, grids: DataFrame) -> DataFrame:
    """Return one row per area that contains map cells, with their node indices in ``nodes``."""
    mask = geometry.grid_mask("ring", "grid.xs", "grid.ys")
    nodes = array_compact(
        transform(
            mask, lambda inside, node: when(inside & col("grid.covered")[node], node)
        )
    )
    area_grids = repartition_across_cores(build_rings(areas, AREA_KEYS), *SITE).join(
        grids, SITE
    )
    # Explode an array of zero or one lists to drop empty areas; a row filter would evaluate the mask twice.
    return area_grids.select(
        *AREA_KEYS,
        explode(F.filter(array(nodes), lambda ids: F.size(ids) > 0)).alias("nodes"),
    )


def measure_areas(
    areas: DataFrame, campaigns: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each area's size, perimeter, sensor count and distance to the nearest sensor, in metric units."""
    scale = col("units_per_metre")
    area_stats = (
        build_rings(areas, AREA_KEYS)
        .withColumns(
            {
                "size": F.abs(geometry.signed_area("ring")),
                "perimeter": geometry.perimeter("ring"),
            }
        )
        .join(positions, SITE, "left")
        .groupBy(*AREA_KEYS, "size", "perimeter")
        .agg(
            count_if(geometry.covers("ring", "x", "y")).alias("sensors_inside"),
            F.min(geometry.distance_to_ring("ring", "x", "y")).alias("nearest"),
        )
    )
    return area_stats.join(campaigns, SITE, "left").select(
        *AREA_KEYS,
        (col("size") / (scale * scale)).alias("square_metres"),
        (col("perimeter") / scale).alias("perimeter_metres"),
        "sensors_inside",
        (when(col("sensors_inside") > 0, 0.0).otherwise(col("nearest")) / scale).alias(
            "nearest_sensor_metres"
        ),
    )
