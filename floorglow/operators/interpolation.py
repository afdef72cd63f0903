"""Spatial interpolation of fields onto floor grids and sensor locations.

A *surface* is a single row with the grid axes ``xs`` and ``ys`` and row-major arrays of one entry per node, null
outside the floor. Per-map operations are therefore projections, and cells are exploded into rows only at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    when,
)

from floorglow.numerics.kriging import KrigingSystem, weighted
from floorglow.numerics.structs import Grid, SpatialModel, SensorLocations, Points
from floorglow.operators.fields import SITE_METRIC_KEYS
from floorglow.operators.fieldwise import (
    ResultCache,
    flat_map_rows,
    explode_parallel_arrays,
)
from floorglow.operators.floors import NODE_COLUMNS
from floorglow.operators.readings import SITE
from floorglow.session import repartition_across_cores

Z_SCORE_95 = 1.96
DISTANCE_TOLERANCE = 1e-6
NEGLIGIBLE_VARIANCE = 1e-9
NEGLIGIBLE_DIFFERENCE = 1e-6
VARIANCE_TIE_TOLERANCE = 1e-7


def get_floor_cells(grid: Grid) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``gx`` and ``gy`` indices of a grid's covered nodes in row-major order."""
    gy, gx = np.divmod(np.flatnonzero(grid.covered), len(grid.xs))
    return gx, gy


def _cells_to_nodes(grid: Grid, cell_values: np.ndarray) -> np.ndarray:
    node_values = np.full(len(grid.covered), np.nan)
    node_values[grid.covered] = cell_values
    return node_values


def _compute_cell_weights(
    points: Points, model: SpatialModel, grid: Grid
) -> tuple[np.ndarray, np.ndarray] | tuple[None, None]:
    system = KrigingSystem.if_suited(points.x, points.y, model)
    gx, gy = get_floor_cells(grid)
    return system.weights(grid.xs[gx], grid.ys[gy]) if system else (None, None)


def krige_surfaces(
    fields: DataFrame,
    models: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    with_variance: bool = True,
) -> DataFrame:
    """Compute the kriging ``prediction`` and error ``variance`` of each field over its floor, for each of its models.

    ``keys`` identify a surface. ``status`` is ``made`` on success; otherwise it gives the reason the arrays are null:
    ``no_model`` (missing or invalid), ``no_outline`` (missing or covering no node) or ``unsuited_model``. Set
    ``with_variance`` to false to omit the variance layer, which accounts for half of a surface's size.
    """
    weights_cache = ResultCache(size=8)
    layers = ["prediction", "variance"] if with_variance else ["prediction"]

    def krige(
        site: int, points: Points, model: SpatialModel | None, grid: Grid | None
    ) -> Iterator[dict]:
        if model is None or grid is None or not grid.covered.any():
            yield dict(status="no_model" if model is None else "no_outline")
            return
        cache_key = (
            site,
            points.x.tobytes(),
            points.y.tobytes(),
            *vars(model).values(),
        )
        weights, variance = weights_cache.get(
            cache_key, _compute_cell_weights, points, model, grid
        )
        if weights is None:
            yield dict(status="unsuited_model")
        else:
            cell_layers = dict(
                prediction=weighted(points.value, weights), variance=variance
            )
            node_layers = {
                name: _cells_to_nodes(grid, cell_layers[name]) for name in layers
            }
            yield dict(status="made", xs=grid.xs, ys=grid.ys, **node_layers)

    inputs = fields.join(models, SITE_METRIC_KEYS, "left").join(grids, SITE, "left")
    return flat_map_rows(
        inputs.withColumn("point_count", size("points.value").cast("long")),
        krige,
        keys,
        takes=["id_campaign", "points", "model", "grid"],
        returns="status string, "
        + ", ".join(f"{name} array<double>" for name in ("xs", "ys", *layers)),
        carry=[*passthrough_cols, "point_count"],
    )


def get_surface_statuses(
    fields: DataFrame, models: DataFrame, grids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``status`` and ``point_count`` that :func:`krige_surfaces` would, without predicting any cells."""

    def get_status(
        points: Points, model: SpatialModel | None, has_floor: bool | None
    ) -> Iterator[dict]:
        if model is None or not has_floor:
            yield dict(status="no_model" if model is None else "no_outline")
        else:
            yield dict(
                status=(
                    "made"
                    if KrigingSystem.if_suited(points.x, points.y, model)
                    else "unsuited_model"
                )
            )

    floors = grids.select(
        *SITE, array_contains("grid.covered", True).alias("has_floor")
    )
    joined = fields.join(models, SITE_METRIC_KEYS, "left").join(floors, SITE, "left")
    inputs = joined.withColumn("point_count", size("points.value").cast("long"))
    return flat_map_rows(
        inputs,
        get_status,
        keys,
        ["points", "model", "has_floor"],
        "status string",
        carry=["point_count"],
    )


def interpolate_idw(
    fields: DataFrame, grids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each field's ``estimate`` at every floor cell ``gx``, ``gy`` by inverse distance weighting (power 2).

    A field's cells and points are paired and aggregated within the partition that holds the field.
    """
    nodes = repartition_across_cores(fields.join(grids, SITE), *keys).select(
        *keys,
        "points",
        "grid.xs",
        "grid.ys",
        posexplode("grid.covered").alias("node", "covered"),
    )
    points_expr = "inline(arrays_zip(points.x, points.y, points.value)) AS (point_x, point_y, value)"
    pairs = (
        nodes.filter("covered")
        .selectExpr(*keys, "points", *NODE_COLUMNS)
        .selectExpr("*", points_expr)
    )
    dx = col("x") - col("point_x")
    dy = col("y") - col("point_y")
    squared_distance = dx * dx + dy * dy
    weight = 1 / greatest(squared_distance, lit(DISTANCE_TOLERANCE**2))
    coincident_mean = avg(when(squared_distance <= DISTANCE_TOLERANCE**2, col("value")))
    estimate = coalesce(coincident_mean, F.sum(weight * col("value")) / F.sum(weight))
    clamped_estimate = greatest(F.min("value"), least(F.max("value"), estimate))
    return pairs.groupBy(*keys, "gx", "gy").agg(clamped_estimate.alias("estimate"))


def _leave_one_out(points: Points, model: SpatialModel | None) -> Iterator[dict]:
    num_points = len(points.value)
    system = KrigingSystem.if_suited(points.x, points.y, model)
    predicted, variance = (
        system.leave_one_out(points.value)
        if system
        else np.full((2, num_points), np.nan)
    )
    # Where the closed-form solution is undefined, the system without that point may still be solvable.
    for held_out_index in np.flatnonzero(np.isnan(variance)):
        mask = np.arange(num_points) == held_out_index
        subsystem = KrigingSystem.if_suited(points.x[~mask], points.y[~mask], model)
        if subsystem:
            predicted[mask], variance[mask] = subsystem.predict(
                points.value[~mask], points.x[mask], points.y[mask]
            )
    yield dict(
        id_sensor=points.id_sensor,
        observed=points.value,
        predicted=predicted,
        variance=variance,
    )


def leave_one_out(
    fields: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Predict each point from the rest of its field; ``predicted`` is null if the model cannot be applied to them."""
    schema = "id_sensor array<string>, observed array<double>, predicted array<double>, variance array<double>"
    predictions = flat_map_rows(
        fields.join(models, SITE_METRIC_KEYS),
        _leave_one_out,
        keys,
        ["points", "model"],
        schema,
    )
    return explode_parallel_arrays(
        predictions, "id_sensor", "observed", "predicted", "variance"
    )


def flag_residual_outliers(held_out: DataFrame) -> DataFrame:
    """Return the points that have a prediction, flagged ``surprising`` if outside their 95% prediction interval."""
    variance = when(col("variance") < NEGLIGIBLE_VARIANCE, 0.0).otherwise(
        col("variance")
    )
    error = F.abs(col("observed") - col("predicted"))
    return held_out.filter(col("predicted").isNotNull()).withColumns(
        {
            "variance": variance,
            "surprising": error > Z_SCORE_95 * sqrt(variance) + NEGLIGIBLE_DIFFERENCE,
        }
    )


def compute_held_out_rmse(held_out: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the root mean squared error per key; null if any point has no prediction."""
    rmse = sqrt(avg((col("observed") - col("predicted")) ** 2))
    return held_out.groupBy(*keys).agg(
        when(count("predicted") == count("*"), rmse).alias("rmse")
    )


def impute_missing_values(
    fields: DataFrame, models: DataFrame, locations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a ``value`` per field and positioned sensor, with a ``source`` of observed, kriged or missing."""

    def impute(
        points: Points, model: SpatialModel | None, sensors: SensorLocations
    ) -> Iterator[dict]:
        is_missing = ~np.isin(sensors.id_sensor, points.id_sensor)
        values = np.full(len(is_missing), np.nan)
        values[~is_missing] = points.value
        if is_missing.any() and (
            system := KrigingSystem.if_suited(points.x, points.y, model)
        ):
            values[is_missing], _ = system.predict(
                points.value, sensors.x[is_missing], sensors.y[is_missing]
            )
        yield dict(id_sensor=sensors.id_sensor, value=values, silent=is_missing)

    imputed = flat_map_rows(
        fields.join(models, SITE_METRIC_KEYS, "left").join(locations, SITE),
        impute,
        keys,
        takes=["points", "model", "places"],
        returns="id_sensor array<string>, value array<double>, silent array<boolean>",
    )
    source = (
        when(~col("silent"), "observed")
        .when(col("value").isNull(), "missing")
        .otherwise("kriged")
    )
    return (
        explode_parallel_arrays(imputed, "id_sensor", "value", "silent")
        .withColumn("source", source)
        .drop("silent")
    )


def propose_sensors(
    locations: DataFrame, models: DataFrame, grids: DataFrame, num_sensors: int = 3
) -> DataFrame:
    """Greedily select cells for new sensors per site, each with the highest variance given the earlier selections."""

    def select_cells(
        sensors: SensorLocations, model: SpatialModel | None, grid: Grid
    ) -> Iterator[dict]:
        x, y = sensors.x, sensors.y
        gx, gy = get_floor_cells(grid)
        candidates = np.lexsort([gy, gx])
        system = KrigingSystem.if_suited(x, y, model)
        if system is None:
            return
        for rank in range(1, min(num_sensors, len(candidates)) + 1):
            _, variance = system.weights(
                grid.xs[gx[candidates]], grid.ys[gy[candidates]]
            )
            best_index = np.argmax(
                variance >= variance.max() * (1 - VARIANCE_TIE_TOLERANCE)
            )
            cell = candidates[best_index]
            candidates = np.delete(candidates, best_index)
            yield dict(
                pick=rank, gx=gx[cell], gy=gy[cell], variance=variance[best_index]
            )
            extended_x = np.append(x, grid.xs[gx[cell]])
            extended_y = np.append(y, grid.ys[gy[cell]])
            # Without a nugget, a cell that coincides with a sensor adds no information, so keep the current system.
            if extended_system := KrigingSystem.if_suited(
                extended_x, extended_y, model
            ):
                system = extended_system
                x = extended_x
                y = extended_y

    sites = locations.join(models, SITE).join(grids, SITE)
    return flat_map_rows(
        sites,
        select_cells,
        SITE,
        ["places", "model", "grid"],
        "pick int, gx int, gy int, variance double",
    )
