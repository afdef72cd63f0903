"""Deterministic partitioning of training data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from floorglow.session import materialise

ROWS_PER_PARTITION = 100_000


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition and sort ``df`` by all of its columns, deriving the number of partitions from ``row_count``.

    Spark ML estimators draw random numbers by partition and row position. This layout makes the fitted model
    independent of input order and cluster size.
    """
    num_partitions = 1 + row_count // ROWS_PER_PARTITION
    return materialise(
        df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
    )
