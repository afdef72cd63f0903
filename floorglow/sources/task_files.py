"""Executor-side file I/O for formats that Spark cannot write and for outputs with many small files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Buffer, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

# Partition values that need no escaping in a directory name.
_SAFE_PARTITION_VALUE = re.compile(r"[A-Za-z0-9-]+")


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI or an absolute local path."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def write_file_atomically(uri: str, chunks: Iterable[Buffer]) -> None:
    """Write to a temporary file and rename it, so a failed or retried task leaves no partial output file."""
    fs, path = resolve_file_system(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, path)


def write_new_partitions(
    df: DataFrame, uri: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Write each row as a Parquet file in its own partition under ``uri`` and return the rows Spark must write.

    A row is returned if its partition has an existing file to overwrite, or a partition value is null or needs
    escaping. Writes are lazy and happen when the result is computed. Task retries are idempotent.
    """
    file_name = f"part-{uuid.uuid4().hex}.zstd.parquet"

    def try_write_row(row: pa.RecordBatch) -> bool:
        [partition] = row.select(partition_cols).to_pylist()
        if not all(
            value is not None and _SAFE_PARTITION_VALUE.fullmatch(str(value))
            for value in partition.values()
        ):
            return False
        partition_uri = "/".join(
            [uri, *(f"{name}={value}" for name, value in partition.items())]
        )
        fs, path = resolve_file_system(partition_uri)
        existing_names = {
            info.base_name
            for info in fs.get_file_info(FileSelector(path, allow_not_found=True))
        }
        if any(
            not name.startswith(("_", ".")) for name in existing_names - {file_name}
        ):
            return False
        buffer = pa.BufferOutputStream()
        options = dict(compression="zstd", use_dictionary=False, store_schema=False)
        pq.write_table(pa.table(row.drop_columns(partition_cols)), buffer, **options)
        write_file_atomically(f"{partition_uri}/{file_name}", [buffer.getvalue()])
        return True

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if skipped_indices := [
                i for i in range(batch.num_rows) if not try_write_row(batch.slice(i, 1))
            ]:
                yield batch.take(skipped_indices)

    return df.mapInArrow(write_batches, df.schema)
