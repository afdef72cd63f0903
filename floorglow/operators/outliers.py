"""Outlier detection for raw signal levels, map points and daily sensor time series."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, percentile, try_divide, when

from floorglow.operators.joins import LookupTable, join_lookup
from floorglow.operators.quantiles import (
    LOWER_QUARTILE,
    UPPER_QUARTILE,
    compute_exact_quantiles,
    quantile,
    add_cumulative_weights,
    value_counts,
)
from floorglow.operators.readings import SENSOR, SITE
from floorglow.session import materialise

LIMIT_COLUMNS = ["lower_limit", "upper_limit"]
IQR_MULTIPLIER = 1.5
TOLERANCE = 1e-9

# Scale factor and conventional threshold for the modified z-score of Iglewicz and Hoaglin (1993).
MAD_SCALE = 0.6745
ANOMALY_THRESHOLD = 3.5
MIN_SERIES_LENGTH = 7


def _iqr_limits(q1: Column, q3: Column) -> dict[str, Column]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"lower_limit": q1 - margin, "upper_limit": q3 + margin}


def is_within_limits() -> Column:
    """Check whether a row's RSSI is between its lower and upper limits, inclusive."""
    return col("rssi").between(col("lower_limit"), col("upper_limit"))


def add_iqr_limits_to_counts(signal_counts: DataFrame) -> DataFrame:
    """Add each site's IQR fences to its RSSI value counts as lower and upper limits."""
    q1, q3 = (
        quantile("rssi", probability, within=SITE)
        for probability in (LOWER_QUARTILE, UPPER_QUARTILE)
    )
    with_quartiles = add_cumulative_weights(signal_counts, SITE, "rssi").withColumns(
        {"q1": q1, "q3": q3}
    )
    return with_quartiles.withColumns(_iqr_limits(col("q1"), col("q3"))).select(
        *signal_counts.columns, *LIMIT_COLUMNS
    )


def _filter_has_site_and_signal(measurements: DataFrame) -> DataFrame:
    return measurements.filter(col("id_campaign").isNotNull() & col("rssi").isNotNull())


def with_iqr_limits(measurements: DataFrame) -> DataFrame:
    """Add each site's IQR fences to its measurements, dropping rows with a null site or RSSI."""
    valid_rows = _filter_has_site_and_signal(measurements)
    return join_lookup(
        valid_rows,
        add_iqr_limits_to_counts(value_counts(valid_rows, SITE, "rssi"))
        .select(*SITE, *LIMIT_COLUMNS)
        .distinct(),
        SITE,
    )


def trim_by_percentile(
    measurements: DataFrame, percent: float = 95
) -> tuple[DataFrame, DataFrame]:
    """Return the rows within the central ``percent`` of their site's RSSI values, and per-sensor trim statistics.

    The statistics are the row counts below, within and above the limits, and the trimmed mean. Like the limits, they
    are computed from counts per sensor and signal level.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    valid_rows = _filter_has_site_and_signal(measurements)
    tail = (100 - Fraction(percent).limit_denominator(1000)) / 200
    counts = materialise(value_counts(valid_rows, SENSOR, "rssi"))
    limits = LookupTable(
        compute_exact_quantiles(
            counts, SITE, "rssi", {"lower_limit": tail, "upper_limit": 1 - tail}
        )
    )

    def sum_if(condition: Column, value: Column = col("weight")) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    by_sensor = limits.join_to(counts, SITE).groupBy(*SENSOR, *LIMIT_COLUMNS)
    trimmed_rssi_sum = sum_if(is_within_limits(), col("weight") * col("rssi"))
    trim_stats = by_sensor.agg(
        sum_if(col("rssi") < col("lower_limit")).alias("rows_below"),
        sum_if(is_within_limits()).alias("rows_kept"),
        sum_if(col("rssi") > col("upper_limit")).alias("rows_above"),
        try_divide(trimmed_rssi_sum, sum_if(is_within_limits())).alias("trimmed_mean"),
    )
    return (
        limits.join_to(valid_rows, SITE)
        .filter(is_within_limits())
        .select(measurements.columns),
        trim_stats,
    )


def flag_field_outliers(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag points outside their field's IQR fences. Outliers stay ``kept`` unless they are under 20% of the field."""
    field_window = Window.partitionBy(*keys)
    value = col("value")
    quartiles = col("quartiles")
    is_outlier = (value < col("lower_limit") - TOLERANCE) | (
        value > col("upper_limit") + TOLERANCE
    )
    has_few_outliers = 5 * F.sum(col("is_outlier").cast("int")).over(
        field_window
    ) < count("*").over(field_window)
    return (
        points.withColumn(
            "quartiles", percentile(value, [0.25, 0.75]).over(field_window)
        )
        .withColumns(_iqr_limits(quartiles[0], quartiles[1]))
        .withColumn("is_outlier", is_outlier)
        .select(
            *points.columns,
            "is_outlier",
            (~(col("is_outlier") & has_few_outliers)).alias("kept"),
        )
    )


def detect_series_anomalies(daily_values: DataFrame) -> DataFrame:
    """Return the days on which a sensor's value is anomalous by modified z-score, using its own median and MAD."""
    series_window = Window.partitionBy(*SENSOR, "metric")
    deviation = col("value") - col("usual")
    return (
        daily_values.withColumns(
            {
                "usual": median("value").over(series_window),
                "days": count("*").over(series_window),
            }
        )
        .withColumn("mad", median(F.abs(deviation)).over(series_window))
        .filter((col("days") >= MIN_SERIES_LENGTH) & (col("mad") >= TOLERANCE))
        .withColumn("score", try_divide(MAD_SCALE * deviation, col("mad")))
        .filter(F.abs("score") > ANOMALY_THRESHOLD)
        .select(*SENSOR, "metric", "stat_date", "value", "usual", "mad", "score")
    )
