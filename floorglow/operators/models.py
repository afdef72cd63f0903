"""Validation and selection of stored spatial models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    last,
    lit,
    log,
    map_from_arrays,
    row_number,
    struct,
    when,
)

from floorglow.numerics.covariance import FAMILIES, PURE_NUGGET, SHAPED_FAMILIES
from floorglow.numerics.trend import TERM_COUNTS
from floorglow.operators.fields import METRICS, SITE_METRIC_KEYS

MODEL_PARAMETERS = ["trend", "cov_model", "sigmasq", "phi", "tausq", "kappa"]
RMSE_TOLERANCE = 1e-7


def is_valid_model() -> Column:
    """Check whether a row has a known trend and covariance family, and valid covariance parameters."""
    return expr(f"""
        trend IN {tuple(TERM_COUNTS)} AND cov_model IN {tuple(FAMILIES)}
        AND sigmasq >= 0 AND tausq >= 0 AND sigmasq + tausq > 0
        AND (cov_model = '{PURE_NUGGET}' OR phi > 0)
        AND (cov_model NOT IN {tuple(SHAPED_FAMILIES)} OR coalesce(kappa, 0) > 0)
        AND (cov_model != 'powered.exponential' OR kappa <= 2)""")


def build_model_column() -> Column:
    """Build the ``model`` struct that the spatial operators expect; null if the row's parameters are invalid."""
    return when(is_valid_model(), struct(*MODEL_PARAMETERS)).alias("model")


def get_valid_models(stored_models: DataFrame) -> DataFrame:
    """Return every valid ``model`` with its site, metric, fit date and covariance family."""
    return stored_models.filter(is_valid_model()).select(
        *SITE_METRIC_KEYS, "fit_date", "cov_model", build_model_column()
    )


def get_latest_rows(stored_models: DataFrame) -> DataFrame:
    """Return the row with the latest fit date for each site and metric."""
    window = Window.partitionBy(*SITE_METRIC_KEYS).orderBy(desc("fit_date"))
    return (
        stored_models.withColumn("recency", row_number().over(window))
        .filter("recency = 1")
        .drop("recency")
    )


def get_latest_models(stored_models: DataFrame) -> DataFrame:
    """Return the latest ``model`` for each site and metric; null if invalid, with no fallback to an older one."""
    return get_latest_rows(stored_models).select(
        *SITE_METRIC_KEYS, "fit_date", build_model_column()
    )


def get_production_models(stored_models: DataFrame) -> DataFrame:
    """Return the latest production ``model`` for each site and metric, as used for the daily maps."""
    return get_latest_models(stored_models.filter("in_production"))


def bic(
    loglik: Column, num_points: Column, num_fixed_params: Column | int = 0
) -> Column:
    """Compute the Bayesian information criterion for a row's trend and family, not counting fixed parameters."""
    family = col("cov_model")
    num_trend_terms = map_from_arrays(
        lit(list(TERM_COUNTS)), lit(list(TERM_COUNTS.values()))
    )[col("trend")]
    num_covariance_params = (
        when(family == PURE_NUGGET, 1)
        .when(family.isin(SHAPED_FAMILIES), 4)
        .otherwise(3)
    )
    return -2 * loglik + (
        num_trend_terms + num_covariance_params - num_fixed_params
    ) * log(num_points)


def get_models_as_of(site_days: DataFrame, stored_models: DataFrame) -> DataFrame:
    """Return the latest model, if any, as of each ``stat_date`` for each site and metric.

    The as-of join unions models and dates into one timeline and forward-fills the last model, which
    avoids joining every date to every model.
    """
    fit_info = struct("fit_date", "trend", "cov_model").alias("fitted")
    fits = stored_models.select(
        *SITE_METRIC_KEYS, col("fit_date").alias("stat_date"), fit_info
    )
    all_metrics = explode(lit(list(METRICS)))
    dates = (
        site_days.select("id_campaign", "stat_date")
        .distinct()
        .withColumn("metric", all_metrics)
    )
    timeline_window = Window.partitionBy(*SITE_METRIC_KEYS).orderBy(
        "stat_date", col("fitted").isNull()
    )
    return (
        dates.unionByName(fits, allowMissingColumns=True)
        .withColumn("current", last("fitted", ignorenulls=True).over(timeline_window))
        .filter(col("fitted").isNull())
        .select("id_campaign", "stat_date", "metric", "current.*")
        .withColumn("age_days", datediff("stat_date", "fit_date"))
    )


def promote_best_models(scored_models: DataFrame) -> DataFrame:
    """Promote the model with the lowest ``rmse`` per site and metric to production; ties go to the latest fit.

    Groups with no scored model keep their flags. ``changed`` marks the rows whose ``in_production`` flag changed.
    """
    window = Window.partitionBy(*SITE_METRIC_KEYS)
    has_best_rmse = col("rmse") <= F.min("rmse").over(window) + RMSE_TOLERANCE
    new_flag = coalesce(col("fit_date") == col("winner"), col("in_production"))
    return (
        scored_models.withColumn("best_date", when(has_best_rmse, col("fit_date")))
        .withColumn("winner", F.max("best_date").over(window))
        .withColumns(
            {"in_production": new_flag, "changed": new_flag != col("in_production")}
        )
        .drop("best_date", "winner")
    )
