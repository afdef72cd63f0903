"""Jobs that train, save and evaluate models on foot traffic data."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from floorglow.learning import forecast, roles, segments
from floorglow.operators.readings import DEVICE, readings
from floorglow.operators.visits import summarise_visits
from floorglow.session import materialise
from floorglow.sources.folders import Folder
from floorglow.sources.partitions import write_report
from floorglow.sources.tables import Tables


def run_role_classifier(tables: Tables, out: str, name: str) -> DataFrame:
    """Train the role classifier, save it as ``models/<name>`` and score every device with the reloaded model.

    Saved models are never overwritten, so ``name`` must be new. Holdout accuracy per role is written to ``accuracy/``.
    """
    features_df = materialise(
        roles.with_tags(
            roles.build_device_features(tables["measurements"]), tables["device_tags"]
        )
    )
    model = roles.train_classifier(features_df)
    if model is not None:
        model.save(f"{out}/models/{name}")
        model = RandomForestClassificationModel.load(f"{out}/models/{name}")
    predictions_df = roles.predict_roles(features_df, model)
    write_report(
        roles.compute_holdout_accuracy(predictions_df), f"{out}/accuracy", name
    )
    return predictions_df


def read_segmentation(
    spark: SparkSession, out: str, name: str
) -> segments.Segmentation:
    """Load a saved segmentation so that new visits can be assigned to the same segments."""
    return segments.Segmentation(
        **json.loads(Folder(spark, out).read_text(f"{name}.json"))
    )


def run_visit_segments(tables: Tables, out: str, name: str) -> DataFrame:
    """Cluster all visits into four segments and save the feature scaling and centroids to a new ``<name>.json``."""
    visit_keys = [*DEVICE, "day", "visit"]
    summaries_df = segments.with_features(
        summarise_visits(readings(tables["measurements"]))
    )
    features_df = materialise(summaries_df.select(*visit_keys, *segments.FEATURES))
    segmentation = segments.fit_segments(features_df)
    if segmentation is not None:
        Folder(tables.spark, out).publish_text(
            f"{name}.json", json.dumps(asdict(segmentation), indent=2)
        )
    return segments.assign_segments(features_df, segmentation).select(
        *visit_keys, "segment", "distance"
    )


def run_forecast_backtest(tables: Tables, out: str) -> DataFrame:
    """Backtest the forecast on the last archived week and write both mean absolute errors to ``errors/``."""
    backtest_df = materialise(forecast.backtest_last_week(tables["sensor_days"]))
    write_report(
        forecast.compute_forecast_mae(backtest_df), f"{out}/errors", "last_week"
    )
    return backtest_df
