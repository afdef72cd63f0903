"""Monte Carlo simulation of map uncertainty.

Each map has its own random generator, seeded by a hash of its keys, so results are deterministic across task
retries and repartitioning. Samples are aggregated within the task and never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from floorglow.numerics.covariance import correlation
from floorglow.numerics.kriging import KrigingSystem, factorise_covariance
from floorglow.numerics.structs import Grid, SpatialModel, Points
from floorglow.operators.fields import SITE_METRIC_KEYS
from floorglow.operators.fieldwise import flat_map_rows, explode_parallel_arrays
from floorglow.operators.interpolation import get_floor_cells
from floorglow.operators.readings import SITE
from floorglow.operators.surfaces import made

NUM_DRAWS = 500
SEED = 9

_CELLS_PER_BLOCK = 256


def _make_rng(seed: int, map_hash: int) -> np.random.Generator:
    return np.random.default_rng([seed, map_hash % 2**64])


def simulate_cells(
    surfaces: DataFrame, keys: Sequence[str], draws: int = NUM_DRAWS, seed: int = SEED
) -> DataFrame:
    """Return surfaces of the mean, standard deviation and 5% and 95% quantiles of independent normal draws per cell."""

    def simulate_map(
        map_hash: int, prediction: np.ndarray, variance: np.ndarray
    ) -> Iterator[dict]:
        rng = _make_rng(seed, map_hash)
        cells = np.flatnonzero(~np.isnan(prediction))
        mean, sample_sd, q05, q95 = sample_stats = np.full((4, len(prediction)), np.nan)
        for block in np.split(
            cells, range(_CELLS_PER_BLOCK, len(cells), _CELLS_PER_BLOCK)
        ):
            samples = np.sort(rng.standard_normal((len(block), draws)))
            quantiles = np.quantile(samples, [0.05, 0.95], axis=1)
            sample_stats[:, block] = (
                samples.mean(axis=1),
                samples.std(axis=1, ddof=1),
                *quantiles,
            )
        sd = np.sqrt(variance)
        interval = dict(q05=prediction + sd * q05, q95=prediction + sd * q95)
        yield dict(
            sd=sd,
            draws=draws,
            draw_mean=prediction + sd * mean,
            draw_sd=sd * sample_sd,
            **interval,
        )

    return flat_map_rows(
        made(surfaces).withColumn("map_hash", xxhash64(*keys)),
        simulate_map,
        keys,
        takes=["map_hash", "prediction", "variance"],
        returns=(
            "sd array<double>, draws bigint, draw_mean array<double>, draw_sd array<double>, "
            "q05 array<double>, q95 array<double>"
        ),
        carry=["xs", "ys", "prediction"],
    )


def _cell_correlation(
    model: SpatialModel, grid: Grid, gx: np.ndarray, gy: np.ndarray
) -> np.ndarray:
    """Return the correlation matrix of the cells. On a regular grid it depends only on their index offsets."""
    by_offset = correlation(
        model, np.hypot(grid.xs[:, None] - grid.xs[0], grid.ys - grid.ys[0])
    )
    return by_offset[np.abs(gx[:, None] - gx), np.abs(gy[:, None] - gy)]


def simulate_surfaces(
    fields: DataFrame,
    models: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    draws: int = NUM_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Simulate whole surfaces and return the minimum, mean and maximum value per map and draw.

    Errors in neighbouring cells are correlated, so floor-wide statistics vary more than independent draws suggest.
    """

    def simulate_map(
        map_hash: int, points: Points, model: SpatialModel | None, grid: Grid
    ) -> Iterator[dict]:
        if grid.covered.any() and (
            system := KrigingSystem.if_suited(points.x, points.y, model)
        ):
            gx, gy = get_floor_cells(grid)
            x, y = grid.xs[gx], grid.ys[gy]
            prediction, _ = system.predict(points.value, x, y)
            cov_factor = factorise_covariance(
                system.error_covariance(x, y, _cell_correlation(model, grid, gx, gy))
            )
            samples = (
                prediction
                + _make_rng(seed, map_hash).standard_normal((draws, len(x)))
                @ cov_factor.T
            )
            stats = dict(
                floor_min=samples.min(axis=1),
                floor_mean=samples.mean(axis=1),
                floor_max=samples.max(axis=1),
            )
            yield dict(
                cells=len(x), draw=np.arange(1, draws + 1, dtype=np.int32), **stats
            )

    simulated = flat_map_rows(
        fields.join(models, SITE_METRIC_KEYS)
        .join(grids, SITE)
        .withColumn("map_hash", xxhash64(*keys)),
        simulate_map,
        keys,
        takes=["map_hash", "points", "model", "grid"],
        returns=(
            "cells bigint, draw array<int>, floor_min array<double>, floor_mean array<double>, floor_max array<double>"
        ),
    )
    stat_columns = ["floor_min", "floor_mean", "floor_max"]
    return explode_parallel_arrays(simulated, "draw", *stat_columns).select(
        *keys, "draw", "cells", *stat_columns
    )
