"""Forecast the daily number of nearby devices for each sensor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    greatest,
    isnotnull,
    lit,
    median,
    try_divide,
)

from floorglow.operators.joins import join_lookup
from floorglow.operators.readings import SENSOR, SITE

TEST_DAYS = 7

# Prior strength: the expected device count at which a site's weekday factor has the same weight as the global one.
PRIOR_DEVICES = 50.0


def forecast_counts(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``forecast`` to each target (site, sensor, ``stat_date``), dropping those with no history.

    The baseline is the sensor's mean. The forecast is the sensor's median deseasonalised count times its site's
    weekday factor; factors for low-traffic sites are shrunk towards the global factor across all sites.
    """
    device_count = col("device_count")
    weekday = F.weekday("stat_date")
    daily = history.withColumns(
        {
            "weekday": weekday,
            "baseline": avg(device_count).over(Window.partitionBy(*SENSOR)),
        }
    )
    site_totals = daily.groupBy(*SITE, "weekday").agg(
        F.sum(device_count).alias("seen"), F.sum("baseline").alias("expected")
    )
    global_factors = site_totals.groupBy("weekday").agg(
        try_divide(F.sum("seen"), F.sum("expected")).alias("overall")
    )

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, global_factors, ["weekday"], "left").join(
            site_totals, [*SITE, "weekday"], "left"
        )
        factor = (col("seen") + PRIOR_DEVICES * col("overall")) / (
            F.abs("expected") + PRIOR_DEVICES
        )
        return joined.fillna({"seen": 0, "expected": 0.0, "overall": 1.0}).withColumn(
            "factor", factor
        )

    levels = (
        with_weekday_factor(daily)
        .groupBy(*SENSOR, "baseline")
        .agg(median(try_divide(device_count, "factor")).alias("level"))
    )
    # Round off floating-point noise in the sums, which depends on row order.
    forecast = F.round(greatest(col("level") * col("factor"), lit(0.0)), 6)
    matched_targets = with_weekday_factor(targets.withColumn("weekday", weekday)).join(
        levels, SENSOR
    )
    return matched_targets.select(
        *targets.columns, "baseline", forecast.alias("forecast")
    )


def backtest_last_week(sensor_days: DataFrame) -> DataFrame:
    """Forecast the last archived week from the preceding days and return it with the ``actual`` counts."""
    counts = sensor_days.filter(isnotnull("device_count")).select(
        *SENSOR, "stat_date", "device_count"
    )
    last_day = counts.agg(F.max("stat_date")).first()[0] or date.max
    in_test_week = col("stat_date") > date_sub(lit(last_day), TEST_DAYS)
    targets = counts.filter(in_test_week).withColumnRenamed("device_count", "actual")
    return forecast_counts(counts.filter(~in_test_week), targets)


def compute_forecast_mae(backtest: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the baseline."""
    errors = [
        avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return backtest.agg(count("*").alias("rows"), *errors)
