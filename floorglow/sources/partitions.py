"""Read and write partitioned outputs, where each run overwrites only its own partitions."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StructType

from floorglow.sources.folders import Folder

MAX_ROWS_PER_FILE = 2_000_000

_MAX_CONCURRENT_CLEANUPS = 16


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class PartitionScope:
    """The output partitions that belong to a run.

    ``values`` maps partition columns to the run's values; other partitions are pruned without being listed. A column
    that is absent or maps to ``None`` matches any value. ``narrow`` takes a DataFrame of the remaining partitions'
    values and filters it to those that belong to the run.
    """

    values: Mapping[str, Sequence | None]
    narrow: Callable[[DataFrame], DataFrame] = lambda partitions_df: partitions_df

    def patterns(
        self, spark: SparkSession, path: str, partition_cols: Sequence[str]
    ) -> list[str]:
        """Return glob patterns for the existing partition directories that match ``values``."""
        get_partition_path = (
            spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        )
        segments_per_level = [
            (
                [f"{name}=*"]
                if self.values.get(name) is None
                else [get_partition_path(name, str(v)) for v in self.values[name]]
            )
            for name in partition_cols
        ]
        patterns = (
            "/".join([_escape_glob(path), *segments])
            for segments in product(*segments_per_level)
        )
        return [pattern for pattern in patterns if Folder(spark, pattern).has_matches()]

    def files(
        self, spark: SparkSession, path: str, partition_cols: Sequence[str]
    ) -> set[str]:
        """List the data files currently in the partitions that match ``values``."""
        patterns = self.patterns(spark, path, partition_cols)
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return (
            set(map(unquote, reader.load(patterns).inputFiles())) if patterns else set()
        )


def rebalance(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, while still letting Spark split skewed partitions."""
    return df.hint("rebalance", *partition_cols)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    scope: PartitionScope | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` with dynamic partition overwrite, replacing only the partitions that receive rows.

    A rerun may produce no rows for a partition that it wrote before. Such stale partitions are overwritten with an
    empty result if they fall within ``scope``.
    """
    spark = df.sparkSession
    is_new = not Folder(spark, path).exists()
    previous_files = (
        set() if is_new or scope is None else scope.files(spark, path, partition_cols)
    )
    writer = df.write.options(
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
        **options or {},
    )
    # Append mode commits faster but would also commit files left by an aborted run, so use it only for new outputs.
    writer.format(file_format).partitionBy(*partition_cols).mode(
        "append" if is_new else "overwrite"
    ).save(path)

    def clear_partition(partition_path: str) -> None:
        empty_table(spark, df.drop(*partition_cols).schema).write.format(
            file_format
        ).mode("overwrite").save(partition_path)

    if unchanged_files := previous_files and previous_files & scope.files(
        spark, path, partition_cols
    ):
        unchanged_df = spark.read.load(
            sorted(map(_escape_glob, unchanged_files)),
            file_format,
            df.schema,
            basePath=path,
        )
        partitions_df = unchanged_df.select(
            *partition_cols,
            regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"),
        ).distinct()
        with ThreadPoolExecutor(_MAX_CONCURRENT_CLEANUPS) as pool:
            list(
                pool.map(
                    clear_partition,
                    (
                        unquote(row.folder)
                        for row in scope.narrow(partitions_df).toLocalIterator()
                    ),
                )
            )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet output of :func:`replace_partitions`, or return an empty DataFrame if it does not exist."""
    empty_df = empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(empty_df.columns)
        if Folder(spark, path).exists()
        else empty_df
    )


def read_selected_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_dirs: Sequence[str],
) -> DataFrame:
    """Read the given partitions of a Parquet output without listing any others. Missing partitions are skipped."""
    empty_df = empty_table(spark, schema)
    paths = [
        f"{path}/{partition_dir}"
        for partition_dir in filter(Folder(spark, path).exists, partition_dirs)
    ]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*paths)
        .select(empty_df.columns)
        if paths
        else empty_df
    )


def write_report(df: DataFrame, path: str, run_id: str) -> None:
    """Write a run's report to ``<path>/run=<run_id>``, overwriting any previous report with the same run ID."""
    replace_partitions(
        df.withColumn("run", lit(run_id)),
        path,
        ["run"],
        PartitionScope({"run": [run_id]}),
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimiser recognises as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .filter(lit(False))
    )
