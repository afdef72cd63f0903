"""Mix sources to target weights by upsampling or downsampling their documents, using only built-in Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from floorglow.llm.frames import (
    broadcast_if_small,
    replicate_rows,
    checkpoint_table,
    unique_column_name,
)

WEIGHT_CYCLE = (1, 2, 3)
MAX_RATE = 3.0

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 53


def word_count(text: str | Column = "text") -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def cyclic_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Column:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(array(*map(lit, cycle)), position % len(cycle))


def source_rates(
    docs: DataFrame,
    size: Column,
    weight: Column,
    budget: float = 1.0,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Compute the ``source_size``, ``weight``, ``target`` size and sampling ``rate`` of each ``source``.

    ``budget`` times the total document ``size`` is allocated in proportion to ``weight``, an expression evaluated on
    the per-source rows. Each target is capped at ``max_rate`` times its source's size, and the excess is redistributed
    to the other sources by weight. Null is treated as a regular source. A source with no size or no weight gets a
    target and rate of 0.

    The unpartitioned windows only process the aggregated totals, one row per source.
    """
    sources = (
        docs.select("source", size.alias("size"))
        .groupBy("source")
        .agg(coalesce(F.sum("size"), lit(0)).alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "cap",
            when(col("weight") > 0, col("source_size") * float(max_rate)).otherwise(
                0.0
            ),
        )
    )
    # Water-filling: sources reach their caps in order of cap / weight. Each row's level is the remaining budget per
    # unit of weight once all preceding sources are capped. Redistribution converges to the maximum of these levels.
    cap_order_window = Window.orderBy(try_divide("cap", "weight"), "source")
    full_window = cap_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(col_name: str) -> Column:
        return coalesce(
            F.sum(col_name).over(
                cap_order_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0.0),
        )

    remaining_size = F.sum("source_size").over(full_window) * float(
        budget
    ) - sum_preceding("cap")
    levels = sources.withColumn(
        "level",
        try_divide(
            remaining_size, F.sum("weight").over(full_window) - sum_preceding("weight")
        ),
    )
    max_level = coalesce(F.max("level").over(full_window), lit(0.0))
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_rate))
    )
    targets = levels.withColumn("target", least("cap", max_level * col("weight")))
    return checkpoint_table(
        targets.select("source", "source_size", "weight", "target", rate.alias("rate")),
        "source-rates",
    )


def with_rates(docs: DataFrame, rates: DataFrame, struct_col: str) -> DataFrame:
    """Join ``rates`` on ``source`` and add the matching row as ``struct_col``. Unmatched documents are dropped."""
    lookup = broadcast_if_small(rates.select(struct("*").alias(struct_col)))
    return docs.join(lookup, col("source").eqNullSafe(col(struct_col)["source"]))


def resample_by_rate(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of ``seed``, ``source`` and the ``keys`` columns, which may be null. It is therefore
    deterministic across reruns and task retries, and duplicate rows get the same result. All columns pass through
    unchanged, and empty input produces empty output.
    """
    rates_col = unique_column_name(docs, "mixing")
    copy_col = unique_column_name(docs, "copy")
    rate = col(rates_col)["rate"]
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "source", *keys), 64 - _DRAW_BITS
    ) / float(1 << _DRAW_BITS)
    num_copies = floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")
    max_copies = math.ceil(rates.agg(F.max("rate")).first()[0] or 0)
    return replicate_rows(
        with_rates(docs, rates, rates_col), num_copies, copy_col, max_copies
    ).drop(rates_col, copy_col)
