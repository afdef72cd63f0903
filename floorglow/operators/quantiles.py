"""Exact quantiles of very large groups, computed from value counts.

Signal levels and durations have low cardinality. Counting them reduces each group through map-side aggregation,
so only the counts need to be sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

LOWER_QUARTILE = Fraction(1, 4)
MEDIAN = Fraction(1, 2)
UPPER_QUARTILE = Fraction(3, 4)


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each non-null value per group, as ``weight``."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("weight"))
    )


def add_cumulative_weights(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Prepare value counts for :func:`quantile` by adding their running and total ``weight``."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "weight_so_far": F.sum("weight").over(running_window),
            "total_weight": F.sum("weight").over(group_window),
        }
    )


def quantile(
    value_col: str, probability: Fraction, within: Sequence[str] = ()
) -> Column:
    """Aggregate cumulative counts to the linearly interpolated value at position ``(n - 1) * probability``.

    The position uses integer arithmetic, so a quantile that falls on a value returns exactly that value.
    Pass the partition keys of the cumulative counts as ``within`` to get a window expression instead.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(within)})" if within else ""
    scaled_position = f"(total_weight - 1) * {probability.numerator}"
    scale = probability.denominator
    lower = f"double(min(if(weight_so_far * {scale} > {scaled_position}, {value_col}, NULL)) {over_clause})"
    upper = f"double(min(if((weight_so_far - 1) * {scale} >= {scaled_position}, {value_col}, NULL)) {over_clause})"
    return expr(
        f"{lower} + ({upper} - {lower}) * max({scaled_position} % {scale}) {over_clause} / {scale}"
    )


def compute_exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Aggregate value counts to one row per group, with one column per named quantile."""
    quantiles = [
        quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        add_cumulative_weights(counts, keys, value_col).groupBy(*keys).agg(*quantiles)
    )
