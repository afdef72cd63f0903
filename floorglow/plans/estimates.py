"""Memory-efficient approximate reports based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, weekday

from floorglow.jobs.reach import read_rolling_reach, run_reach_summaries
from floorglow.operators import sketches
from floorglow.operators.joins import join_lookup
from floorglow.operators.readings import SITE, readings
from floorglow.operators.visits import build_site_visits, span_seconds
from floorglow.session import new_scratch_path
from floorglow.sources.tables import Tables

SIGNAL_QUANTILES_PER_MILLE = (25, 250, 500, 750, 975)
DWELL_PERCENTILES = (50, 90, 99)


def approx_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device counts per site and day, per site and per client."""
    tables = Tables(spark, data_dir)
    daily_sketches = sketches.build_daily_device_sketches(
        readings(tables["measurements"])
    )
    return sketches.estimate_unique_devices(daily_sketches, tables["campaigns"])


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's rolling seven-day reach using only the stored daily sketches."""
    summaries_path = new_scratch_path(spark, "reach")
    run_reach_summaries(Tables(spark, data_dir), summaries_path)
    return read_rolling_reach(spark, summaries_path)


def approx_rssi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's RSSI quantiles at the cutoffs used by outlier trimming and the strong-signal rule."""
    measurements = Tables(spark, data_dir)["measurements"].filter(
        isnotnull("id_campaign") & isnotnull("rssi")
    )
    quantiles = sketches.approximate_quantiles(
        measurements, SITE, "rssi", SIGNAL_QUANTILES_PER_MILLE, out_of=1000
    )
    return quantiles.toDF("id_campaign", "per_mille", "readings", "approx_rssi")


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of visit duration per client and weekday."""
    tables = Tables(spark, data_dir)
    keys = ["client", "iso_weekday"]
    visits = build_site_visits(readings(tables["measurements"]))
    spans = visits.select(
        *SITE, (weekday("day") + 1).alias("iso_weekday"), span_seconds().alias("span")
    )
    client_spans = join_lookup(spans, tables["campaigns"].select(*SITE, "client"), SITE)
    quantiles = sketches.approximate_quantiles(
        client_spans, keys, "span", DWELL_PERCENTILES, out_of=100
    )
    return quantiles.toDF(*keys, "per_cent", "visits", "approx_seconds")


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter devices in the feed without keeping a counter for every MAC address."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir)["measurements"])
