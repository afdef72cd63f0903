"""Helpers for applying a NumPy function to each row of a DataFrame of fields."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from types import SimpleNamespace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, trunc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from floorglow.session import repartition_across_cores

# Results can be a thousand times larger than their input rows, so return them to Spark in small batches.
_ROWS_PER_RESULT_BATCH = 64


class ResultCache:
    """Per-task LRU cache for expensive results. The same sensors report every day, so the hit rate is high."""

    def __init__(self, size: int):
        self._size = size
        self._results: OrderedDict[Hashable, Any] = OrderedDict()

    def get(self, key: Hashable, compute: Callable[..., Any], *args) -> Any:
        """Return the cached result for ``key``, calling ``compute(*args)`` on a cache miss."""
        if key not in self._results:
            self._results[key] = compute(*args)
            if len(self._results) > self._size:
                self._results.popitem(last=False)
        self._results.move_to_end(key)
        return self._results[key]


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values. Arrays become NumPy views and structs become namespaces."""
    if pa.types.is_struct(column.type):
        children = {
            field.name: _to_python_values(child)
            for field, child in zip(column.type, column.flatten())
        }
        values = [
            SimpleNamespace(**dict(zip(children, row)))
            for row in zip(*children.values())
        ]
    elif pa.types.is_list(column.type):
        items = column.flatten().to_numpy(zero_copy_only=False)
        offsets = accumulate(column.value_lengths().fill_null(0).to_pylist(), initial=0)
        values = [items[start:end] for start, end in pairwise(offsets)]
    else:
        return column.to_pylist()
    return [
        value if valid else None
        for value, valid in zip(values, column.is_valid().to_pylist())
    ]


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    keys: Sequence[str],
    takes: Sequence[str],
    returns: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``df`` by ``keys`` and call ``func`` with the ``takes`` columns of each row.

    Each yielded dictionary becomes an output row: the ``keys`` and ``carry`` columns, then the columns of the
    ``returns`` schema. Missing entries and NaN become null. Date keys are truncated to the month for partitioning
    and sorting, so related rows are adjacent and ``func`` can reuse shared work through a :class:`ResultCache`.
    """
    passthrough_columns = [*keys, *carry]
    result_type = StructType.fromDDL(returns)
    result_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_RESULT_BATCH):
                chunk = batch.slice(offset, _ROWS_PER_RESULT_BATCH)
                indexed_args = enumerate(
                    zip(*(_to_python_values(chunk.column(name)) for name in takes))
                )
                results = [
                    (row_index, result)
                    for row_index, args in indexed_args
                    for result in func(*args)
                ]
                if results:
                    output = chunk.select(passthrough_columns).take(
                        [row_index for row_index, _ in results]
                    )
                    for field in result_schema:
                        values = [result.get(field.name) for _, result in results]
                        output = output.append_column(
                            field, pa.array(values, field.type, from_pandas=True)
                        )
                    yield output

    schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *result_type]
    ).toNullable()
    partition_keys = [
        trunc(key, "month") if df.schema[key].dataType == DateType() else key
        for key in keys
    ]
    partitioned = repartition_across_cores(
        df.select(*dict.fromkeys([*passthrough_columns, *takes])), *partition_keys
    ).sortWithinPartitions(*partition_keys)
    return partitioned.mapInArrow(process_batches, schema)


def explode_parallel_arrays(df: DataFrame, *array_columns: str) -> DataFrame:
    """Explode parallel array columns into one row per index, preserving the column names."""
    return df.select(
        *(name for name in df.columns if name not in array_columns),
        inline(arrays_zip(*array_columns)),
    )
