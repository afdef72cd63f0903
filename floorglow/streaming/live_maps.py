"""Streaming job that maintains each site's signal map for its latest day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from floorglow.jobs.maps import write_surfaces
from floorglow.operators.fields import DAILY_FIELD_KEYS, collect_fields
from floorglow.operators.floors import MODELLING_GRID_SIZE, build_floor_grids
from floorglow.operators.interpolation import krige_surfaces
from floorglow.operators.models import get_production_models
from floorglow.operators.readings import SENSOR, SITE, readings
from floorglow.operators.sensor_stats import join_sensor_positions
from floorglow.sources.partitions import (
    read_selected_partitions,
    read_partitions,
    replace_partitions,
)
from floorglow.sources.tables import Tables
from floorglow.streaming.feeds import start

LIVE_MAP_SCHEMA = (
    "id_campaign bigint, day date, status string, xs array<double>, ys array<double>, "
    "prediction array<double>, variance array<double>"
)
_STATE_SCHEMA = "id_campaign bigint, id_sensor string, day date, readings bigint, rssi_sum bigint, changed boolean, batch bigint"


def update_live_maps(
    batch_df: DataFrame, batch_id: int, tables: Tables, out: str
) -> None:
    """Merge a micro-batch into the per-sensor totals and recompute maps for sites with new rows on their latest day.

    The state holds one row per sensor, for its site's latest day only. Each batch derives its state from the previous
    batch's, so replaying a batch is idempotent.
    """

    def read_state(version: int) -> DataFrame:
        return read_selected_partitions(
            tables.spark, f"{out}/state", _STATE_SCHEMA, [f"batch={version}"]
        ).drop("batch")

    positions_df = tables["sensor_positions"]
    aggregates = [count("*").alias("readings"), F.sum("rssi").alias("rssi_sum")]
    batch_totals_df = readings(batch_df).groupBy(*SENSOR, "day").agg(*aggregates)
    batch_totals_df = batch_totals_df.join(
        positions_df, SENSOR, "left_semi"
    ).withColumn("changed", lit(True))
    site_window = Window.partitionBy(*SITE)
    totals_df = (
        batch_totals_df.unionByName(
            read_state(batch_id - 1).withColumn("changed", lit(False))
        )
        .groupBy(*SENSOR, "day")
        .agg(
            *(F.sum(name).alias(name) for name in ("readings", "rssi_sum")),
            F.max("changed").alias("changed"),
        )
        .withColumn("newest", F.max("day").over(site_window))
        .filter(col("day") == col("newest"))
        .withColumns(
            {"changed": F.max("changed").over(site_window), "batch": lit(batch_id)}
        )
    )
    replace_partitions(totals_df.drop("newest"), f"{out}/state", ["batch"])

    changed_df = read_state(batch_id).filter("changed")
    signal_cols = {"metric": lit("signal"), "value": col("rssi_sum") / col("readings")}
    points_df = join_sensor_positions(changed_df, positions_df).withColumns(signal_cols)
    models_df = get_production_models(tables["stored_models"])
    grids_df = build_floor_grids(
        tables["outlines"].join(changed_df, SITE, "left_semi"), MODELLING_GRID_SIZE
    )
    write_surfaces(
        krige_surfaces(
            collect_fields(points_df, DAILY_FIELD_KEYS),
            models_df,
            grids_df,
            DAILY_FIELD_KEYS,
        ),
        f"{out}/maps",
        SITE,
    )


def start_live_maps(
    feed: DataFrame, tables: Tables, out: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain one surface per site in ``maps/``. Positions, outlines and models are reloaded for every micro-batch."""
    writer = feed.writeStream.foreachBatch(
        lambda batch_df, batch_id: update_live_maps(batch_df, batch_id, tables, out)
    )
    return [start(feed.sparkSession, writer, f"{out}/progress", interval)]


def read_live_maps(spark: SparkSession, out: str) -> DataFrame:
    """Read each site's current surface, or the status explaining why its latest day has none."""
    return read_partitions(spark, f"{out}/maps", LIVE_MAP_SCHEMA)
