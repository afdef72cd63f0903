"""Outputs derived from interpolated surfaces: cells, colours, legends, hot zones, area rankings and changes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    expr,
    first,
    inline,
    lit,
    posexplode,
    size,
    sqrt,
    transform,
    unix_date,
    when,
)

from floorglow.functions.colour import (
    CLASSES,
    CYAN_TO_RED,
    FLAT_RANGE,
    colour_class,
    palette,
)
from floorglow.functions.geometry import linspace
from floorglow.operators.fields import SITE_METRIC_KEYS
from floorglow.operators.fieldwise import flat_map_rows
from floorglow.operators.floors import NODE_COLUMNS
from floorglow.operators.interpolation import NEGLIGIBLE_DIFFERENCE, Z_SCORE_95
from floorglow.operators.readings import SITE

LEGEND_TICK_COUNT = 5
PLOT_MARGIN = 2.5
HOT_ZONE_THRESHOLD = 0.8


def made(surfaces: DataFrame) -> DataFrame:
    """Return the surfaces that were interpolated successfully."""
    return surfaces.filter(col("status") == "made")


def cells(surfaces: DataFrame, keep_columns: Sequence[str], *layers: str) -> DataFrame:
    """Explode surfaces into one row per floor cell: ``keep_columns``, ``gx``, ``gy``, ``x``, ``y`` and layer values."""
    nodes = surfaces.select(
        *keep_columns, "xs", "ys", posexplode(arrays_zip(*layers)).alias("node", "cell")
    )
    floor_nodes = nodes.filter(col("cell")[layers[0]].isNotNull())
    return floor_nodes.selectExpr(*keep_columns, *NODE_COLUMNS, "cell.*")


def _array_mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value) / size(
        values
    )


def with_extremes(surfaces: DataFrame) -> DataFrame:
    """Add each surface's ``min_prediction`` and ``max_prediction``.

    They are produced by a generator expression, which stops the optimiser from inlining them into per-cell expressions.
    """
    extremes = expr(
        "struct(array_min(prediction) AS min_prediction, array_max(prediction) AS max_prediction)"
    )
    return surfaces.select("*", inline(array(extremes)))


def with_colour_classes(surfaces: DataFrame) -> DataFrame:
    """Add the min and max prediction and a ``colour_class`` layer that divides this range into 100 bins."""
    low = col("min_prediction")
    high = col("max_prediction")
    return with_extremes(surfaces).withColumn(
        "colour_class",
        transform("prediction", lambda value: colour_class(value, low, high)),
    )


def argmax_node() -> Column:
    """Return the first node, in row-major order, within tolerance of the maximum. Requires :func:`with_extremes`."""
    is_peak = transform(
        "prediction", lambda value: col("max_prediction") - value < FLAT_RANGE
    )
    return array_position(is_peak, True) - 1


def describe_surfaces(surfaces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each surface's ``status`` and, if successful, its point and cell counts and min/mean/max prediction."""
    floor_predictions = array_compact("prediction")
    stats = {
        "points": col("point_count"),
        "cells": size(floor_predictions).cast("long"),
        "min_prediction": array_min("prediction"),
        "mean_prediction": _array_mean(floor_predictions),
        "max_prediction": array_max("prediction"),
    }
    is_successful = col("status") == "made"
    return surfaces.select(
        *keys,
        "status",
        *(when(is_successful, value).alias(name) for name, value in stats.items()),
    )


def summarise_surfaces(surfaces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per successful surface, with its point and cell counts and min/mean/max prediction."""
    return describe_surfaces(made(surfaces), keys).drop("status")


def build_raster_rows(
    surfaces: DataFrame, keys: Sequence[str], colour_stops: Sequence[str] = CYAN_TO_RED
) -> DataFrame:
    """Return one row per surface and grid row with its node ``colours``; nodes off the floor get an empty string."""
    colour_lookup = lit([*palette(colour_stops), ""])
    width = size("xs")
    colours = transform(
        "colour_class",
        lambda class_index: colour_lookup[coalesce(class_index, lit(CLASSES))],
    )
    grid_rows = transform(
        "ys", lambda _, gy: F.slice("colour_class", gy * width + 1, width)
    )
    classified = with_colour_classes(made(surfaces)).select(
        *keys, "xs", "ys", "colour_class"
    )
    per_row = classified.select(
        *keys, posexplode(grid_rows).alias("gy", "colour_class")
    )
    return per_row.select(*keys, "gy", colours.alias("colours"))


def tick_values() -> Column:
    """Return the colour legend's tick values, rounded to two decimals. Requires :func:`with_extremes`."""
    ticks = linspace("array(min_prediction, max_prediction)", LEGEND_TICK_COUNT)
    return transform(ticks, lambda value: F.round(value, 2))


def plot_limits() -> dict[str, Column]:
    """Return the ``y_low`` and ``y_high`` plot limits: the vertical extent of a surface's cells plus a margin."""
    width = size("xs")
    floor_ys = F.filter(
        "ys",
        lambda _, gy: array_max(
            F.slice("prediction", gy * width + 1, width)
        ).isNotNull(),
    )
    return {
        "y_low": array_min(floor_ys) - PLOT_MARGIN,
        "y_high": array_max(floor_ys) + PLOT_MARGIN,
    }


def build_legend_ticks(surfaces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per surface and colour legend tick, with the plot's y-axis limits."""
    with_limits = with_extremes(made(surfaces)).withColumns(plot_limits())
    return with_limits.select(
        *keys, posexplode(tick_values()).alias("tick", "tick_value"), "y_low", "y_high"
    )


def rank_areas(
    surfaces: DataFrame, area_nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each area's mean and max prediction per surface and rank by descending mean; near-equal means tie."""
    area_predictions = transform("nodes", lambda node: col("prediction")[node])
    per_area = (
        made(surfaces)
        .join(area_nodes.hint("shuffle_hash"), SITE)
        .select(*keys, "area", area_predictions.alias("values"))
        .select(
            *keys,
            "area",
            size("values").cast("long").alias("cells"),
            _array_mean(col("values")).alias("mean_prediction"),
            array_max("values").alias("max_prediction"),
        )
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY mean_prediction RANGE BETWEEN UNBOUNDED PRECEDING AND"
    area_count = expr(f"count(*) OVER ({window_prefix} UNBOUNDED FOLLOWING)")
    lower_or_tied_count = expr(
        f"count(*) OVER ({window_prefix} {NEGLIGIBLE_DIFFERENCE} FOLLOWING)"
    )
    return per_area.withColumn("heat_rank", 1 + area_count - lower_or_tied_count)


def compute_surface_changes(surfaces: DataFrame, days: int) -> DataFrame:
    """Compute each cell's change from exactly ``days`` days earlier and whether it is significant at the 95% level."""
    lag_window = (
        Window.partitionBy(*SITE_METRIC_KEYS)
        .orderBy(unix_date("stat_date"))
        .rangeBetween(-days, -days)
    )
    with_previous = made(surfaces).withColumns(
        {
            f"previous_{layer}": first(layer).over(lag_window)
            for layer in ("prediction", "variance")
        }
    )
    keys = ["id_campaign", "stat_date", "metric"]
    layers = ["prediction", "previous_prediction", "variance", "previous_variance"]
    raw_delta = col("prediction") - col("previous_prediction")
    delta = when(F.abs(raw_delta) < NEGLIGIBLE_DIFFERENCE, 0.0).otherwise(raw_delta)
    is_significant = F.abs(delta) > Z_SCORE_95 * sqrt(
        col("variance") + col("previous_variance")
    )
    return cells(
        with_previous.filter(col("previous_prediction").isNotNull()), keys, *layers
    ).select(
        *keys,
        "gx",
        "gy",
        "prediction",
        "previous_prediction",
        delta.alias("delta"),
        is_significant.alias("notable"),
    )


def with_ensemble_mean(surfaces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode surfaces from several models into cells and add each cell's cross-model mean as ``consensus``."""
    cell_window = Window.partitionBy(*SITE_METRIC_KEYS, "gx", "gy")
    return cells(surfaces, keys, "prediction").withColumn(
        "consensus", avg("prediction").over(cell_window)
    )


def _label_zones(hot_mask: np.ndarray) -> np.ndarray:
    """Label each 4-connected component of ``hot_mask`` with its smallest node index."""
    background_label = hot_mask.size
    padded = np.pad(
        np.where(
            hot_mask,
            np.arange(background_label).reshape(hot_mask.shape),
            background_label,
        ),
        1,
        constant_values=background_label,
    )
    labels = padded[1:-1, 1:-1]
    while True:
        neighbour_min = np.minimum.reduce(
            [
                labels,
                padded[:-2, 1:-1],
                padded[2:, 1:-1],
                padded[1:-1, :-2],
                padded[1:-1, 2:],
            ]
        )
        if np.array_equal(neighbour_min[hot_mask], labels[hot_mask]):
            return labels
        labels[hot_mask] = neighbour_min[hot_mask]


def find_hot_zones(surfaces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per connected component of cells in the top 20% of a surface's value range."""

    def extract_zones(
        xs: np.ndarray, ys: np.ndarray, prediction: np.ndarray
    ) -> Iterator[dict]:
        values = prediction.reshape(len(ys), len(xs))
        low, high = np.nanmin(values), np.nanmax(values)
        if high - low < FLAT_RANGE:
            return
        hot_mask = values >= low + HOT_ZONE_THRESHOLD * (high - low)
        labels = _label_zones(hot_mask)
        for zone_id in np.unique(labels[hot_mask]):
            gy, gx = np.nonzero(labels == zone_id)
            yield dict(
                zone_id=zone_id,
                cells=len(gx),
                x=xs[gx].mean(),
                y=ys[gy].mean(),
                peak=values[gy, gx].max(),
            )

    output_schema = "zone_id int, cells bigint, x double, y double, peak double"
    return flat_map_rows(
        made(surfaces), extract_zones, keys, ["xs", "ys", "prediction"], output_schema
    )
