"""Classify devices as customers, passers-by, staff or fixed equipment, using manually labelled devices."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    substring,
    to_date,
    try_divide,
    when,
)

from floorglow.functions.clock import to_epoch_seconds, second_of_day
from floorglow.learning.layout import repartition_deterministically
from floorglow.operators.audits import PLAUSIBLE_RSSI
from floorglow.operators.readings import DEVICE, SIGNAL_FLOOR
from floorglow.operators.visits import (
    merge_into_visits,
    span_seconds,
    aggregate_intervals,
)

ROLES = ["customer", "passer", "staff", "fixed"]
HOLDOUT_SUFFIXES = ["0", "1", "2", "3"]
SEED = 9


def build_device_features(measurements: DataFrame) -> DataFrame:
    """Build a ``features`` array per site and device: activity counts, dwell time, time of day and signal strength."""
    df = measurements.dropna(subset=DEVICE).withColumns(
        {
            "day": to_date("date_time"),
            "second": to_epoch_seconds("date_time"),
            "level": when(col("rssi").between(*PLAUSIBLE_RSSI), col("rssi")),
        }
    )
    additive_aggs = {
        "rows": count("*"),
        "levels": count("level"),
        "level_sum": F.sum("level"),
        "near_rows": count_if(col("level") >= SIGNAL_FLOOR),
        "half_hours": lit(1),
    }
    interval_aggs = [agg.alias(name) for name, agg in additive_aggs.items()]
    visit_aggs = [F.sum(name).alias(name) for name in additive_aggs]
    intervals = aggregate_intervals(
        df, DEVICE, *interval_aggs, F.max("level").alias("loudest")
    )
    visits = merge_into_visits(
        intervals, DEVICE, *visit_aggs, F.max("loudest").alias("loudest")
    )
    default_rssi = lit(PLAUSIBLE_RSSI[0])
    features = array(
        F.sum("rows"),
        F.sum("half_hours"),
        count("*"),
        count_if(col("visit") == 0),
        F.max(span_seconds()),
        F.sum(span_seconds()),
        F.min(second_of_day("first_second")),
        F.max(second_of_day("last_second")),
        F.sum("near_rows") / F.sum("rows"),
        coalesce(try_divide(F.sum("level_sum"), F.sum("levels")), default_rssi),
        coalesce(F.max("loudest"), default_rssi),
    )
    return visits.groupBy(*DEVICE).agg(features.alias("features"))


def with_tags(devices: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each device's ``tag`` (null if missing or conflicting) and a ``held_out`` flag for the holdout set."""
    unanimous_tag = when(
        F.min("device_role") == F.max("device_role"), F.min("device_role")
    )
    device_tags = (
        tags.filter(col("device_role").isin(ROLES))
        .groupBy(*DEVICE)
        .agg(unanimous_tag.alias("tag"))
    )
    held_out = substring("mac_address", -1, 1).isin(HOLDOUT_SUFFIXES)
    return devices.join(device_tags, DEVICE, "left").withColumn("held_out", held_out)


def _features_to_vector() -> Column:
    return array_to_vector(col("features"))


def train_classifier(devices: DataFrame) -> RandomForestClassificationModel | None:
    """Train a random forest on the tagged devices outside the holdout set. Return ``None`` if there are none."""
    label = array_position(lit(ROLES), col("tag")) - 1
    examples = devices.filter(isnotnull("tag") & ~col("held_out")).select(
        "features", label.alias("label")
    )
    num_examples = examples.count()
    if num_examples == 0:
        return None
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(ROLES)}}
    train_df = repartition_deterministically(examples, num_examples).select(
        _features_to_vector().alias("features"),
        col("label").cast("double").alias("label", metadata=label_metadata),
    )
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED).fit(train_df)


def predict_roles(
    devices: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Return each device's ``predicted_role`` and ``confidence``. Without a model, all default to customer."""
    if model is None:
        scored = devices
        role = lit(ROLES[0])
        confidence = lit(0.0)
    else:
        scored = model.transform(devices.withColumn("features", _features_to_vector()))
        role = lit(ROLES)[col("prediction").cast("int")]
        confidence = array_max(vector_to_array(col("probability")))
    return scored.select(
        *DEVICE,
        "tag",
        "held_out",
        role.alias("predicted_role"),
        confidence.alias("confidence"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the device count and prediction accuracy for each tagged role in the holdout set."""
    is_correct = (col("predicted_role") == col("tag")).cast("double")
    holdout_df = predictions.filter(col("held_out") & isnotnull("tag"))
    return holdout_df.groupBy(col("tag").alias("role")).agg(
        count("*").alias("devices"), avg(is_correct).alias("accuracy")
    )
