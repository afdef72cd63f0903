"""Skew-aware joins between a large table and a lookup table whose size is not known in advance."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    FractionalType,
    StringType,
    StructType,
)

from floorglow.session import materialise, parallelism, get_shuffle_partitions

# A key is hot if its row count exceeds this fraction of the average rows per task.
HEAVY_SHARE = 0.25
HASHED_BYTES = 64 << 20
# A group of co-located rows is only split across partitions once it exceeds this many rows.
LEAST_PIECE_ROWS = 100_000


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _byte_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in a Spark row."""
    if isinstance(data_type, StringType):
        payload_size = f"octet_length({value})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_size = f"aggregate({value}, 8L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)})"
    else:
        return "8L"
    return f"12L + coalesce({payload_size}, 0)"


class LookupTable:
    """A materialised lookup table that chooses its join strategy from its measured size and key skew.

    A small table is broadcast, which avoids shuffling the large side. Otherwise both sides are shuffled. If a
    ``weight`` column gives the row count per key, hot keys are salted and only their lookup rows are replicated
    for each salt. Without weights, adaptive query execution splits the skewed partitions.

    A table is small if it fits within the session's broadcast threshold or ``broadcast_bytes``. It is never
    broadcast if the session disables broadcast joins.
    """

    def __init__(
        self, table: DataFrame, weight: str | None = None, broadcast_bytes: int = 0
    ):
        self._table = materialise(table)
        self._weight = weight
        self._broadcast_bytes = broadcast_bytes
        row_bytes = " + ".join(
            _byte_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
        )
        stats = self._table.selectExpr(
            f"sum({row_bytes})", f"sum({weight or 0})", f"max({weight or 0})"
        ).first()
        self._bytes, self._total_weight, self._largest_weight = (
            stat or 0 for stat in stats
        )

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        together: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` with the lookup table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        A weighted lookup can partition the result by ``together``, a subset of the join keys. Each group is
        co-located in one partition, except for skewed groups, which span several. Under
        :func:`floorglow.session.joins_in_place` this needs no shuffle beyond that of the join.
        """
        spark, on = rows.sparkSession, list(on)
        broadcast_threshold = _get_broadcast_threshold(spark)
        if broadcast_threshold >= 0 and self._bytes <= max(
            broadcast_threshold, self._broadcast_bytes
        ):
            joined = rows.join(broadcast(self._table), on, how)
            return joined.hint("rebalance", *together) if together else joined
        # A shuffle hash join avoids sorting the large side, but each lookup partition must fit in memory.
        strategy = (
            "shuffle_hash"
            if self._bytes / get_shuffle_partitions(spark) <= HASHED_BYTES
            else "merge"
        )
        table, skew_threshold, extra_keys = (
            self._table,
            HEAVY_SHARE * self._total_weight / parallelism(spark),
            [],
        )
        if self._largest_weight > skew_threshold:
            rows, table = self._salted(rows, on, skew_threshold)
            extra_keys.append("salt")
        if together:
            rows, table = (
                self._dealt(df, [*on, *extra_keys], together) for df in (rows, table)
            )
            extra_keys.append("piece")
        return rows.join(table.hint(strategy), [*on, *extra_keys], how).drop(
            *extra_keys
        )

    def _dealt(
        self, df: DataFrame, on: Sequence[str], together: Sequence[str]
    ) -> DataFrame:
        """Repartition one join side by ``together`` and ``piece``, a join key hash bucket that splits skewed groups."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        num_buckets = ceil(
            F.sum(self._weight)
            / max(HEAVY_SHARE * self._total_weight / num_partitions, LEAST_PIECE_ROWS)
        )
        skewed_groups = (
            self._table.groupBy(*together)
            .agg(num_buckets.alias("pieces"))
            .filter("pieces > 1")
        )
        bucket = coalesce(pmod(xxhash64(*on), col("pieces")), lit(0)).alias("piece")
        bucketed = df.join(broadcast(skewed_groups), list(together), "left").select(
            bucket, *df.columns
        )
        return bucketed.repartition(num_partitions, *together, "piece")

    def _salted(
        self, rows: DataFrame, on: list[str], skew_threshold: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return both join sides with a ``salt`` column that splits keys of more than ``skew_threshold`` rows."""
        # There are at most parallelism / HEAVY_SHARE hot keys, so they are safe to broadcast.
        hot_keys = self._table.filter(col(self._weight) > skew_threshold).groupBy(*on)
        hot_keys = broadcast(
            hot_keys.agg(ceil(F.max(self._weight) / skew_threshold).alias("salts"))
        )
        # Salts must be deterministic across task retries, so exclude fractional columns, whose values can depend
        # on summation order. Hashing the partition ID spreads even exact duplicate rows.
        hash_cols = [
            field.name for field in rows.schema if _is_exact_type(field.dataType)
        ]
        salt = coalesce(
            pmod(F.hash(spark_partition_id(), *hash_cols), col("salts")), lit(0)
        )
        salted = rows.join(hot_keys, on, "left").select(
            *rows.columns, salt.alias("salt")
        )
        replicated = self._table.join(hot_keys, on, "left").selectExpr(
            "*", "explode(sequence(0, nvl(salts - 1, 0))) AS salt"
        )
        return salted, replicated.drop("salts")


def _is_exact_type(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, FractionalType
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join ``rows`` with a single-use :class:`LookupTable`."""
    return LookupTable(lookup, weight).join_to(rows, on, how)
