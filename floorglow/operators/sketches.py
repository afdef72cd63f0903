"""Approximate aggregations that use a small, fixed amount of memory per group."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from floorglow.operators.readings import SITE
from floorglow.session import materialise

# 2 ** 13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 1.15 percent.
REGISTER_BITS = 13
QUANTILE_ACCURACY = 2000
REACH_DAYS = 7
DAILY_SKETCH_SCHEMA = "id_campaign bigint, day date, readings bigint, devices binary"


def build_daily_device_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and an HLL sketch of devices per site and day. Sketches store no MAC addresses."""
    sketch = hll_sketch_agg(xxhash64("mac_address"), REGISTER_BITS)
    return readings.groupBy(*SITE, "day").agg(
        count("*").alias("readings"), sketch.alias("devices")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union discards state that depends on row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_unique_devices(
    daily_sketches: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Estimate distinct devices per site and day, per site and per client by merging the daily sketches."""
    group_keys = ["client", "id_campaign", "day"]
    level = (
        when(isnotnull("day"), "site_day")
        .when(isnotnull("id_campaign"), "site")
        .otherwise("client")
    )
    return (
        daily_sketches.join(campaigns.select(*SITE, "client"), SITE)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            F.sum("readings").alias("readings"),
            hll_union_agg("devices").alias("devices"),
        )
        .select(
            level.alias("level"),
            *group_keys,
            "readings",
            _estimate_distinct_count(col("devices")).alias("approx_devices"),
        )
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, days: int = REACH_DAYS
) -> DataFrame:
    """Estimate distinct devices per site over a rolling window of ``days`` days ending on each day."""
    rolling_window = (
        Window.partitionBy(*SITE).orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    merged = daily_sketches.withColumns(
        {
            "days_present": count("*").over(rolling_window),
            "devices": hll_union_agg("devices").over(rolling_window),
        }
    )
    return merged.select(
        *SITE,
        "day",
        "days_present",
        _estimate_distinct_count(col("devices")).alias("approx_reach"),
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Sequence[int],
    out_of: int,
) -> DataFrame:
    """Return, per group and ``rank``, the group ``size`` and an observed ``value`` near quantile ``rank / out_of``."""
    probabilities = [rank / out_of for rank in ranks]
    groups = df.groupBy(*keys).agg(
        count("*").alias("size"),
        percentile_approx(value_column, probabilities, QUANTILE_ACCURACY).alias(
            "value"
        ),
    )
    quantiles = groups.select(
        *keys, "size", inline(arrays_zip(lit(list(ranks)).alias("rank"), "value"))
    )
    return quantiles.select(*keys, "rank", "size", "value")


def _summarise_frequent_items(
    batches: Iterator[pa.RecordBatch], num_counters: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Misra-Gries summary. The total of all decrements is emitted under a null MAC address."""
    summary = pa.table(
        {"mac_address": pa.array([], pa.string()), "rows": pa.array([], pa.int64())}
    )
    total_decrement = 0
    for batch in batches:
        batch_counts = pa.table(
            batch["mac_address"].value_counts().flatten(), schema=summary.schema
        )
        combined = pa.concat_tables([summary, batch_counts])
        merged = combined.group_by("mac_address", use_threads=False).aggregate(
            [("rows", "sum")]
        )
        counts = merged["rows_sum"].to_numpy()
        decrement = (
            np.partition(counts, -num_counters - 1)[-num_counters - 1]
            if len(counts) > num_counters
            else 0
        )
        total_decrement += int(np.minimum(counts, decrement).sum())
        summary = pa.table(
            [merged["mac_address"], counts - decrement], schema=summary.schema
        ).filter(counts > decrement)
    yield from summary.to_batches()
    yield pa.record_batch([[None], [total_decrement]], schema=summary.schema)


def find_heavy_hitters(measurements: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every device with at least ``share`` of all rows, and none with less than ``share / 2``.

    Each task keeps a fixed number of counters. The merged counts underestimate by at most ``share / 4`` of all rows.
    """
    num_counters = math.ceil(4 / share)
    addresses = measurements.select("mac_address").filter(isnotnull("mac_address"))
    summaries = addresses.mapInArrow(
        lambda batches: _summarise_frequent_items(batches, num_counters),
        "mac_address string, rows bigint",
    )
    merged = materialise(
        summaries.groupBy("mac_address").agg(F.sum("rows").alias("approx_rows"))
    )
    total_rows = merged.agg(F.sum("approx_rows")).first()[0] or 0
    heavy_hitters = merged.filter(
        isnotnull("mac_address") & (col("approx_rows") >= total_rows * share / 2)
    )
    return heavy_hitters.select(
        "mac_address", lit(total_rows).cast("long").alias("total_rows"), "approx_rows"
    )
