"""Spatial dependence analysis of the archived daily values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from floorglow.operators import variograms
from floorglow.operators.fields import ARCHIVE_FIELD_KEYS, build_archive_fields
from floorglow.operators.fieldwise import explode_parallel_arrays
from floorglow.operators.models import get_valid_models
from floorglow.sources.tables import Tables

_BIN_COLUMNS = ["bin", "distance", "pairs", "semivariance"]
_ENVELOPE_COLUMNS = ["bin", "semivariance", "lower_bound", "upper_bound"]


def _load_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return build_archive_fields(tables["sensor_days"], tables["sensor_positions"])


def empirical_variogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical variogram in 13 distance bins per site, day and metric."""
    return variograms.plain_variograms(
        _load_fields(spark, data_dir), ARCHIVE_FIELD_KEYS
    )


def trend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's residuals from linear and quadratic trend surfaces."""
    return variograms.trend_residuals(_load_fields(spark, data_dir), ARCHIVE_FIELD_KEYS)


def variogram_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six variograms per field: three trend models, each with and without a distance cutoff."""
    variants = variograms.variograms(_load_fields(spark, data_dir), ARCHIVE_FIELD_KEYS)
    return explode_parallel_arrays(
        variants.select(*ARCHIVE_FIELD_KEYS, "variant", *_BIN_COLUMNS), *_BIN_COLUMNS
    )


def variogram_named_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six variograms under all twelve names in use, for consumers that look one up by alias."""
    return variograms.with_aliases(variogram_variants(spark, data_dir))


def variogram_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variogram with its min/max envelope from 99 deterministic permutations of the values."""
    envelopes = variograms.variograms(
        _load_fields(spark, data_dir), ARCHIVE_FIELD_KEYS, runs=variograms.ENVELOPE_RUNS
    )
    return explode_parallel_arrays(
        envelopes.select(*ARCHIVE_FIELD_KEYS, "variant", *_ENVELOPE_COLUMNS),
        *_ENVELOPE_COLUMNS,
    )


def spatial_dependence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether any of a field's variograms falls outside its envelope, and report the first that does."""
    test_results = variograms.judge_dependence(
        _load_fields(spark, data_dir), ARCHIVE_FIELD_KEYS
    )
    return test_results.withColumn("points", size("points.value").cast("long")).drop(
        "variogram"
    )


def model_variogram_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid stored model's semivariance with the empirical semivariance in each bin."""
    empirical = empirical_variogram(spark, data_dir)
    curves = variograms.model_curves(
        empirical,
        get_valid_models(Tables(spark, data_dir)["stored_models"]),
        ARCHIVE_FIELD_KEYS,
    )
    comparison_columns = ["distance", "semivariance", "model_semivariance"]
    return curves.select(
        *ARCHIVE_FIELD_KEYS, "bin", "fit_date", "cov_model", *comparison_columns
    )
