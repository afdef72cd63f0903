"""Jobs that build heat maps by kriging with stored models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    format_string,
    lit,
    replace,
    transform,
    url_encode,
    when,
)

from floorglow.jobs.scope import Period, SiteSelection
from floorglow.jobs.statistics import compute_extract_stats
from floorglow.operators.fields import (
    ARCHIVE_FIELD_KEYS,
    DAILY_FIELD_KEYS,
    SITE_METRIC_KEYS,
    build_archive_fields,
    collect_fields,
    metric_values,
)
from floorglow.operators.floors import (
    MODELLING_GRID_SIZE,
    PRODUCTION_GRID_SIZE,
    build_floor_grids,
    label_areas,
)
from floorglow.operators.interpolation import krige_surfaces
from floorglow.operators.models import get_latest_models, get_production_models
from floorglow.operators.readings import SITE
from floorglow.operators.surfaces import made, with_colour_classes
from floorglow.pictures.heat_map import QUARTER_TURNS, picture_layers, publish_pictures
from floorglow.session import materialise, session_settings, repartition_across_cores
from floorglow.sources.folders import Folder
from floorglow.sources.partitions import (
    PartitionScope,
    replace_partitions,
    write_report,
)
from floorglow.sources.tables import Tables
from floorglow.sources.task_files import write_new_partitions

_FEW_SURFACES_AT_ONCE = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}


def write_surfaces(
    surfaces_df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    scope: PartitionScope | None = None,
    one_each: bool = False,
) -> None:
    """Write surfaces as partitioned Parquet. Skipped maps are written too, so they overwrite stale results.

    Surfaces are large, so they are written without a shuffle. Set ``one_each`` if each output partition holds a single
    surface. On a locally mounted file system, such partitions are first written through Arrow: Hadoop may spawn a
    process there for every file, checksum and directory, which takes longer than computing the map.
    """
    # Predicted values rarely repeat, so dictionary encoding only adds overhead.
    options = {
        "parquet.enable.dictionary": "false",
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
    }
    uri = Folder(surfaces_df.sparkSession, path).uri()
    if one_each and uri.startswith("file:"):
        surfaces_df = write_new_partitions(surfaces_df, uri, partition_cols)
    with session_settings(surfaces_df.sparkSession, _FEW_SURFACES_AT_ONCE):
        replace_partitions(surfaces_df, path, partition_cols, scope, options=options)


def read_surfaces(spark: SparkSession, path: str) -> DataFrame:
    """Read a map job's successful surfaces, one per row. Unpack them with :func:`floorglow.operators.surfaces.cells`."""
    return made(spark.read.parquet(path))


def get_skipped_maps(surfaces_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maps that could not be computed, with their point count and skip reason."""
    skipped_df = surfaces_df.filter(col("status") != "made")
    return skipped_df.select(
        *keys, col("point_count").alias("points"), col("status").alias("reason")
    )


def build_production_surfaces(
    tables: Tables, daily_stats_df: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Interpolate daily statistics on the production grids with each site's production models and add colour classes."""
    fields_df = collect_fields(metric_values(daily_stats_df), DAILY_FIELD_KEYS)
    grids_df = build_floor_grids(outlines, PRODUCTION_GRID_SIZE)
    models_df = get_production_models(tables["stored_models"])
    return with_colour_classes(
        krige_surfaces(
            fields_df,
            models_df,
            grids_df,
            DAILY_FIELD_KEYS,
            ["fit_date"],
            with_variance=False,
        )
    )


def run_daily_maps(
    tables: Tables,
    out: str,
    client: str | None = None,
    campaign: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    extracts: str | None = None,
) -> DataFrame:
    """Compute daily signal and dwell-time surfaces from extract files and write them to ``surfaces/``.

    Maps that cannot be computed are reported in ``skipped/`` and do not fail the job. If the period ends at midnight,
    the day starting at that midnight is left unchanged.
    """
    selection = SiteSelection(client, campaign)
    period = Period(start, end)
    site_scope = selection.owns(tables["sensors"], day=period.days())

    def filter_full_day_partitions(partitions_df: DataFrame) -> DataFrame:
        day_bounds_df = partitions_df.withColumns(
            {"dawn": col("day"), "dusk": date_add("day", 1)}
        )
        return site_scope.narrow(
            day_bounds_df.filter(period.contains("dawn") & period.contains("dusk"))
        )

    stats_df = compute_extract_stats(
        tables, selection, period.without_closing_midnight(), extracts
    ).daily
    outlines_df = selection.restrict(tables["outlines"], tables["sensors"])
    surfaces_df = materialise(build_production_surfaces(tables, stats_df, outlines_df))
    write_surfaces(
        surfaces_df,
        f"{out}/surfaces",
        DAILY_FIELD_KEYS,
        PartitionScope(site_scope.values, filter_full_day_partitions),
        one_each=True,
    )
    write_report(
        get_skipped_maps(surfaces_df, DAILY_FIELD_KEYS),
        f"{out}/skipped",
        f"{selection.label}_{period.label}",
    )
    return surfaces_df


def _publish_map_images(
    tables: Tables, layers_df: DataFrame, keys: Sequence[str], out: str, **options
) -> DataFrame:
    areas_df = label_areas(tables["areas"], tables["campaigns"])
    return materialise(
        publish_pictures(
            layers_df, areas_df, keys, Folder(tables.spark, out).uri(), **options
        )
    )


def render_surfaces(
    tables: Tables, surfaces_df: DataFrame, keys: Sequence[str], out: str
) -> DataFrame:
    """Render coloured surfaces with their site's areas to ``<key>/.../<key>.png`` and return the file list."""
    path = concat(concat_ws("/", *keys), lit(".png"))
    return _publish_map_images(
        tables, picture_layers(surfaces_df).withColumn("path", path), keys, out
    )


def render_daily_maps(
    tables: Tables, surfaces_df: DataFrame, out: str, quarter_turns: int = QUARTER_TURNS
) -> DataFrame:
    """Render daily surfaces to ``client=<client>/campaign=<campaign>/`` and return the file list.

    Signal maps are named like ``2025-09-26.png`` and dwell-time maps like ``2025_09_26.png``. The client is looked up
    in ``campaigns``; sites missing from that table are written under ``no-client/``.
    """
    clients_df = tables["campaigns"].groupBy(*SITE).agg(F.min("client").alias("client"))
    separator = when(col("metric") == "signal", "-").otherwise("_")
    file_name = concat(
        replace(col("day").cast("string"), lit("-"), separator), lit(".png")
    )
    client_dir = coalesce(
        concat(lit("client="), url_encode("client")), lit("no-client")
    )
    layers_df = (
        picture_layers(surfaces_df)
        .join(clients_df.hint("shuffle_hash"), SITE, "left")
        .withColumn("file_name", file_name)
        .withColumn(
            "path",
            format_string("%s/campaign=%d/%s", client_dir, "id_campaign", "file_name"),
        )
    )
    return _publish_map_images(
        tables,
        layers_df,
        DAILY_FIELD_KEYS,
        out,
        quarter_turns=quarter_turns,
        carry=["client", "file_name"],
    )


def run_map_pictures(
    tables: Tables,
    out: str,
    client: str | None = None,
    campaign: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    extracts: str | None = None,
    quarter_turns: int = QUARTER_TURNS,
) -> DataFrame:
    """Render the daily maps, rotated counter-clockwise, to per-client directories and return the file list."""
    selection = SiteSelection(client, campaign)
    stats_df = compute_extract_stats(
        tables, selection, Period(start, end).without_closing_midnight(), extracts
    ).daily
    outlines_df = selection.restrict(tables["outlines"], tables["sensors"])
    return render_daily_maps(
        tables,
        build_production_surfaces(tables, stats_df, outlines_df),
        out,
        quarter_turns,
    )


def run_archived_day_maps(
    tables: Tables,
    out: str,
    client: str | None = None,
    day: date | None = None,
    cov_model: str = "wave",
    trend: str = "cte",
    pictures: str | None = None,
) -> DataFrame:
    """Recompute one archived day's maps in metres with the latest model of the given covariance family and trend.

    ``day`` defaults to each site's latest archived day. If ``pictures`` is set, the maps are
    also rendered to that directory.
    """
    scales_df = (
        SiteSelection(client)
        .listings(tables["campaigns"])
        .select(*SITE, "units_per_metre")
    )
    archive_df = tables["sensor_days"].join(scales_df, SITE, "left_semi")
    target_date = (
        lit(day) if day else F.max("stat_date").over(Window.partitionBy(*SITE))
    )
    day_stats_df = archive_df.withColumn("chosen", target_date).filter(
        col("stat_date") == col("chosen")
    )
    models_df = tables["stored_models"].filter(
        (col("cov_model") == cov_model) & (col("trend") == trend)
    )
    grids_df = build_floor_grids(
        tables["outlines"].join(scales_df, SITE, "left_semi"), PRODUCTION_GRID_SIZE
    )
    fields_df = build_archive_fields(day_stats_df, tables["sensor_positions"])
    surfaces_df = krige_surfaces(
        fields_df,
        get_latest_models(models_df),
        grids_df,
        ARCHIVE_FIELD_KEYS,
        ["fit_date"],
    ).drop("variance")
    if pictures is not None:
        render_surfaces(
            tables, with_colour_classes(surfaces_df), ARCHIVE_FIELD_KEYS, pictures
        )
    axes_in_metres = {
        axis: transform(axis, lambda coord: coord / col("units_per_metre"))
        for axis in ("xs", "ys")
    }
    surfaces_df = materialise(
        surfaces_df.join(scales_df.hint("shuffle_hash"), SITE).withColumns(
            axes_in_metres
        )
    )
    write_surfaces(
        repartition_across_cores(surfaces_df, *SITE), out, [*SITE, "stat_date"]
    )
    return surfaces_df


def load_period_map_inputs(
    tables: Tables,
    selection: SiteSelection = SiteSelection(),
    period: Period = Period(),
    extracts: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fields for the whole extract period, the latest stored models and the modelling grids."""
    fields_df = collect_fields(
        metric_values(
            compute_extract_stats(tables, selection, period, extracts).period
        ),
        SITE_METRIC_KEYS,
    )
    grids_df = build_floor_grids(
        selection.restrict(tables["outlines"], tables["sensors"]), MODELLING_GRID_SIZE
    )
    return fields_df, get_latest_models(tables["stored_models"]), grids_df


def run_period_maps(
    tables: Tables,
    out: str,
    client: str | None = None,
    campaign: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    extracts: str | None = None,
    pictures: str | None = None,
) -> DataFrame:
    """Compute maps and per-cell kriging variance for the whole extract period with each site's latest stored model.

    If ``pictures`` is set, the maps are also rendered to that directory.
    """
    selection = SiteSelection(client, campaign)
    inputs = load_period_map_inputs(tables, selection, Period(start, end), extracts)
    surfaces_df = materialise(krige_surfaces(*inputs, SITE_METRIC_KEYS, ["fit_date"]))
    write_surfaces(
        surfaces_df,
        out,
        SITE_METRIC_KEYS,
        selection.owns(tables["sensors"]),
        one_each=True,
    )
    if pictures is not None:
        render_surfaces(
            tables, with_colour_classes(surfaces_df), SITE_METRIC_KEYS, pictures
        )
    return surfaces_df
