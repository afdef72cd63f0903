"""Queries that build heat maps and analytics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floorglow.functions.colour import GREEN_TO_RED
from floorglow.jobs import maps
from floorglow.jobs.nightly import run_nightly
from floorglow.operators import surfaces
from floorglow.operators.draws import simulate_cells, simulate_surfaces
from floorglow.operators.fields import (
    ARCHIVE_FIELD_KEYS,
    DAILY_FIELD_KEYS,
    SITE_METRIC_KEYS,
    build_archive_fields,
    collect_fields,
    metric_values,
    build_period_fields,
    collect_site_positions,
)
from floorglow.operators.floors import (
    MODELLING_GRID_SIZE,
    collect_area_nodes,
    build_floor_grids,
)
from floorglow.operators.interpolation import (
    impute_missing_values,
    interpolate_idw,
    krige_surfaces,
    get_surface_statuses,
    propose_sensors,
)
from floorglow.operators.models import (
    get_latest_models,
    get_production_models,
    get_valid_models,
)
from floorglow.operators.sensor_stats import join_sensor_positions
from floorglow.operators.surfaces import cells
from floorglow.session import new_scratch_path
from floorglow.sources.model_store import MODEL_KEY
from floorglow.sources.tables import Tables


def _build_grids(tables: Tables) -> DataFrame:
    return build_floor_grids(tables["outlines"], MODELLING_GRID_SIZE)


def _load_archive_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    fields_df = build_archive_fields(tables["sensor_days"], tables["sensor_positions"])
    return fields_df, get_latest_models(tables["stored_models"]), _build_grids(tables)


def _build_archive_surfaces(tables: Tables) -> DataFrame:
    return krige_surfaces(*_load_archive_inputs(tables), ARCHIVE_FIELD_KEYS)


def daily_heat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells and colour classes of the daily signal and dwell-time maps, using the production models."""
    surfaces_df = maps.run_daily_maps(
        Tables(spark, data_dir), new_scratch_path(spark, "daily-maps")
    )
    return cells(surfaces_df, DAILY_FIELD_KEYS, "prediction", "colour_class")


def single_day_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map cells for each site's latest archived day, using its wave model. Coordinates are in metres."""
    surfaces_df = maps.run_archived_day_maps(
        Tables(spark, data_dir), new_scratch_path(spark, "day-maps")
    )
    coordinate_cols = [col("x").alias("x_metres"), col("y").alias("y_metres")]
    cells_df = cells(surfaces_df, ARCHIVE_FIELD_KEYS, "prediction")
    return cells_df.select(
        *SITE_METRIC_KEYS, "gx", "gy", "stat_date", *coordinate_cols, "prediction"
    )


def stored_model_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cell predictions and variances for the full extract period, using the latest stored models."""
    surfaces_df = maps.run_period_maps(
        Tables(spark, data_dir), new_scratch_path(spark, "period-maps")
    )
    value_cols = ["prediction", "variance"]
    return cells(surfaces_df, MODEL_KEY, *value_cols).select(
        *SITE_METRIC_KEYS, "gx", "gy", "fit_date", *value_cols
    )


def nightly_heat_map_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return a summary of the surfaces published for each day of raw measurements."""
    published_df = run_nightly(
        Tables(spark, data_dir), new_scratch_path(spark, "nightly"), draw=False
    )
    return published_df.select(
        *DAILY_FIELD_KEYS,
        "points",
        "cells",
        "min_prediction",
        "mean_prediction",
        "max_prediction",
    )


def nightly_picture_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and list the images published to client folders, with each peak cell's pixel position."""
    published_df = run_nightly(
        Tables(spark, data_dir), new_scratch_path(spark, "nightly-pictures")
    )
    metadata_cols = [
        "client",
        "file_name",
        "points",
        "cells",
        "legend_entries",
        "hot_left",
        "hot_top",
    ]
    return published_df.select(*DAILY_FIELD_KEYS, *metadata_cols)


def heat_map_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily map images and list them with their paths relative to the output directory."""
    return maps.run_map_pictures(
        Tables(spark, data_dir), new_scratch_path(spark, "pictures")
    )


def kriging_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cell predictions and kriging variances for each archived day, using the latest stored models."""
    return cells(
        _build_archive_surfaces(Tables(spark, data_dir)),
        ARCHIVE_FIELD_KEYS,
        "prediction",
        "variance",
    )


def unmappable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived days and metrics that cannot be mapped, with the reason each was skipped."""
    return maps.get_skipped_maps(
        get_surface_statuses(
            *_load_archive_inputs(Tables(spark, data_dir)), ARCHIVE_FIELD_KEYS
        ),
        ARCHIVE_FIELD_KEYS,
    )


def heat_map_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived maps as raster rows with a cyan-to-red palette."""
    return surfaces.build_raster_rows(
        _build_archive_surfaces(Tables(spark, data_dir)), ARCHIVE_FIELD_KEYS
    )


def traffic_light_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived maps as raster rows with a green-yellow-red palette."""
    return surfaces.build_raster_rows(
        _build_archive_surfaces(Tables(spark, data_dir)),
        ARCHIVE_FIELD_KEYS,
        GREEN_TO_RED,
    )


def map_legend_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five legend ticks and the vertical axis limits of each archived map."""
    return surfaces.build_legend_ticks(
        _build_archive_surfaces(Tables(spark, data_dir)), ARCHIVE_FIELD_KEYS
    )


def area_heat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the named areas of each archived map by mean prediction."""
    tables = Tables(spark, data_dir)
    return surfaces.rank_areas(
        _build_archive_surfaces(tables),
        collect_area_nodes(tables["areas"], _build_grids(tables)),
        ARCHIVE_FIELD_KEYS,
    )


def heat_map_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived map with the map for the same weekday of the previous week."""
    return surfaces.compute_surface_changes(
        _build_archive_surfaces(Tables(spark, data_dir)), days=7
    )


def hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected hot zones of each archived map, with their size, centre and peak."""
    return surfaces.find_hot_zones(
        _build_archive_surfaces(Tables(spark, data_dir)), ARCHIVE_FIELD_KEYS
    )


def predictive_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a prediction interval for each cell of the period maps from 500 draws per cell."""
    surfaces_df = krige_surfaces(
        *maps.load_period_map_inputs(Tables(spark, data_dir)), SITE_METRIC_KEYS
    )
    summary_cols = ["draw_mean", "draw_sd", "q05", "q95"]
    simulated_df = cells(
        simulate_cells(surfaces_df, SITE_METRIC_KEYS),
        [*SITE_METRIC_KEYS, "draws"],
        "prediction",
        "sd",
        *summary_cols,
    )
    return simulated_df.select(
        *SITE_METRIC_KEYS, "gx", "gy", "prediction", "sd", "draws", *summary_cols
    )


def joint_surface_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum of 500 jointly simulated surfaces for each period map."""
    return simulate_surfaces(
        *maps.load_period_map_inputs(Tables(spark, data_dir)), SITE_METRIC_KEYS
    )


def all_models_kriging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Krige each site's archived means with every valid stored model and add the ensemble mean."""
    tables = Tables(spark, data_dir)
    fields_df = build_period_fields(tables["sensor_days"], tables["sensor_positions"])
    surfaces_df = krige_surfaces(
        fields_df,
        get_valid_models(tables["stored_models"]),
        _build_grids(tables),
        MODEL_KEY,
        ["cov_model"],
    )
    ensemble_df = surfaces.with_ensemble_mean(surfaces_df, [*MODEL_KEY, "cov_model"])
    return ensemble_df.select(
        *MODEL_KEY, "gx", "gy", "cov_model", "prediction", "consensus"
    )


def sensor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a value per positioned sensor and archived day, imputing missing values by kriging from other sensors."""
    tables = Tables(spark, data_dir)
    positions_df = tables["sensor_positions"]
    fields_df = build_archive_fields(tables["sensor_days"], positions_df)
    return impute_missing_values(
        fields_df,
        get_production_models(tables["stored_models"]),
        collect_site_positions(positions_df),
        ARCHIVE_FIELD_KEYS,
    )


def device_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily nearby-device counts over each floor using inverse distance weighting."""
    tables = Tables(spark, data_dir)
    keys = ["id_campaign", "stat_date"]
    points_df = metric_values(
        join_sensor_positions(tables["sensor_days"], tables["sensor_positions"]),
        {"devices": "device_count"},
    )
    return interpolate_idw(collect_fields(points_df, keys), _build_grids(tables), keys)


def next_sensor_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the three locations per site where a new sensor would most improve the signal map."""
    tables = Tables(spark, data_dir)
    models_df = get_production_models(
        tables["stored_models"].filter(col("metric") == "signal")
    )
    return propose_sensors(
        collect_site_positions(tables["sensor_positions"]),
        models_df,
        _build_grids(tables),
    )
