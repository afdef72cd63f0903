"""Cluster visits into segments by duration, sensor count and signal strength."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from floorglow.learning.layout import repartition_deterministically

NUM_SEGMENTS = 4
FEATURES = ["log_span", "sensors", "mean_rssi"]
SEED = 9

Point = list[float]


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation: feature scaling, the cluster centres used for assignment, and the segment means."""

    feature_means: Point
    feature_deviations: Point
    centres: list[Point]
    segment_means: list[Point]


def with_features(visit_summaries: DataFrame) -> DataFrame:
    """Add ``log_span``, the log-transformed duration. Visit summaries already contain the other features."""
    return visit_summaries.withColumn("log_span", log1p("span_seconds"))


def _standardise_features(means: Point, stddevs: Point) -> list[Column]:
    scaling = zip(FEATURES, means, stddevs)
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling
    ]


def _squared_distance(vector: list[Column], point: Point) -> Column:
    return sum(
        (feature - value) * (feature - value) for feature, value in zip(vector, point)
    )


def _nearest_centre(vector: list[Column], centres: list[Point]) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centre and that centre's index, ``segment``."""
    candidates = [
        struct(
            _squared_distance(vector, centre).alias("squared"),
            lit(index).alias("segment"),
        )
        for index, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))


def _get_non_empty_segments(
    vector_counts: DataFrame, vector: list[Column], centres: list[Point]
) -> list[tuple[Point, Point]]:
    """Return ``(mean, centre)`` for each non-empty segment, sorted by ascending mean."""
    weighted_mean = array(
        *(F.sum(feature * col("count")) / F.sum("count") for feature in vector)
    )
    segments = (
        vector_counts.groupBy(_nearest_centre(vector, centres).segment)
        .agg(weighted_mean)
        .collect()
    )
    return sorted((segment_mean, centres[index]) for index, segment_mean in segments)


def fit_segments(
    visits: DataFrame, num_segments: int = NUM_SEGMENTS
) -> Segmentation | None:
    """Fit k-means on the distinct standardised feature vectors, weighted by visit count; return ``None`` if empty."""
    # Round off floating-point noise in the sums, which depends on row order.
    num_visits, means, stddevs = visits.agg(
        count("*"),
        array(*(F.round(avg(name), 9) for name in FEATURES)),
        array(*(F.round(stddev_pop(name), 9) for name in FEATURES)),
    ).first()
    if num_visits == 0:
        return None
    vector = _standardise_features(means, stddevs)
    vector_counts = repartition_deterministically(
        visits.groupBy(*FEATURES).count(), num_visits
    )
    centres = [[0.0] * len(FEATURES)]
    if len(vector_counts.take(num_segments + 1)) > num_segments:
        # Lloyd's algorithm always converges, so the tolerance is the only stopping criterion.
        kmeans = KMeans(
            k=num_segments,
            seed=SEED,
            weightCol="count",
            initSteps=num_segments,
            maxIter=2**31 - 1,
            tol=1e-3,
        )
        model = kmeans.fit(
            vector_counts.withColumn("features", array_to_vector(array(*vector)))
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
    segments = _get_non_empty_segments(vector_counts, vector, centres)
    # Very few distinct vectors can leave segments empty; seed each with the vector farthest from its nearest centre.
    while len(segments) < num_segments:
        centres = [centre for _, centre in segments]
        farthest_agg = F.max(
            struct(_nearest_centre(vector, centres).squared, array(*vector))
        )
        max_squared_distance, farthest_point = vector_counts.agg(farthest_agg).first()[
            0
        ]
        if max_squared_distance < 1e-24:
            break
        segments = _get_non_empty_segments(
            vector_counts, vector, [*centres, farthest_point]
        )
    return Segmentation(
        means,
        stddevs,
        [centre for _, centre in segments],
        [mean for mean, _ in segments],
    )


def assign_segments(visits: DataFrame, segmentation: Segmentation | None) -> DataFrame:
    """Add each visit's ``segment`` and its ``distance`` to the segment mean. Both are null without a segmentation."""
    if segmentation is None:
        return visits.withColumns(
            {"segment": lit(None).cast("int"), "distance": lit(None).cast("double")}
        )
    vector = _standardise_features(
        segmentation.feature_means, segmentation.feature_deviations
    )
    squared_distances = array(
        *(_squared_distance(vector, mean) for mean in segmentation.segment_means)
    )
    assigned = visits.withColumn(
        "segment", _nearest_centre(vector, segmentation.centres).segment
    )
    return assigned.withColumn("distance", sqrt(squared_distances[col("segment")]))
