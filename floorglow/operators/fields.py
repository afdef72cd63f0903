"""Build spatial fields: the values of one metric at one site's sensor positions, for a day or a period.

A field has one point per installed sensor, so it holds a few dozen points at most regardless of traffic volume.
Fields are the unit of work for all spatial operators and are distributed as one row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, rint, transform

from floorglow.operators.readings import SENSOR, SITE
from floorglow.operators.sensor_stats import join_sensor_positions
from floorglow.session import repartition_across_cores

# Source statistic column for each map metric.
METRICS = {"signal": "mean_rssi", "time": "mean_minutes"}

SITE_METRIC_KEYS = ["id_campaign", "metric"]
ARCHIVE_FIELD_KEYS = ["id_campaign", "stat_date", "metric"]
DAILY_FIELD_KEYS = ["id_campaign", "day", "metric"]

_ROUNDING_STEP = 2.0**-34


def metric_values(stats: DataFrame, metrics: Mapping[str, str] = METRICS) -> DataFrame:
    """Unpivot the metric columns of ``stats`` into ``metric`` and ``value``, dropping null values."""
    id_columns = [name for name in stats.columns if name not in metrics.values()]
    wide = stats.select(
        *id_columns,
        *(
            col(column).cast("double").alias(metric)
            for metric, column in metrics.items()
        ),
    )
    return wide.unpivot(id_columns, list(metrics), "metric", "value").filter(
        col("value").isNotNull()
    )


def collect_parallel_arrays(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], output_column: str
) -> DataFrame:
    """Group by ``keys`` and collect ``columns`` into a struct of sorted parallel arrays. Groups must be small."""
    collect_expr = expr(
        f"sort_array(collect_list(struct({', '.join(columns)}))) AS {output_column}"
    )
    arrays_sql = ", ".join(
        f"{output_column}.{column} AS {column}" for column in columns
    )
    grouped = (
        repartition_across_cores(df.select(*keys, *columns), *keys)
        .groupBy(*keys)
        .agg(collect_expr)
    )
    return grouped.selectExpr(*keys, f"struct({arrays_sql}) AS {output_column}")


def collect_fields(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``points`` into one row per field, with sensor IDs, coordinates and values sorted by sensor ID."""
    return collect_parallel_arrays(
        points, keys, ["id_sensor", "x", "y", "value"], "points"
    )


def build_archive_fields(sensor_days: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one field per archived site, day and metric."""
    return collect_fields(
        metric_values(join_sensor_positions(sensor_days, positions)), ARCHIVE_FIELD_KEYS
    )


def build_period_fields(sensor_days: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one field per site and metric from each sensor's mean over all archived days."""
    means = sensor_days.groupBy(*SENSOR).agg(
        *(avg(column).alias(column) for column in METRICS.values())
    )
    return collect_fields(
        metric_values(join_sensor_positions(means, positions)), SITE_METRIC_KEYS
    )


def round_field_values(fields: DataFrame) -> DataFrame:
    """Round field values so that model fits are reproducible.

    The least significant digits depend on Spark's summation order, and optimising a flat likelihood amplifies them.
    """
    values = transform(
        "points.value", lambda value: rint(value / _ROUNDING_STEP) * _ROUNDING_STEP
    )
    return fields.withColumn("points", col("points").withField("value", values))


def collect_site_positions(positions: DataFrame) -> DataFrame:
    """Collect each site's sensor positions into a ``places`` struct, sorted by sensor ID."""
    return collect_parallel_arrays(positions, SITE, ["id_sensor", "x", "y"], "places")
