"""Access a directory of input tables through the library's queries, DuckDB or pandas."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from floorglow.sources.tables import SCHEMAS


class Dataset:
    """Run queries against a directory of input tables, caching the Spark results for the test session.

    Small queries spend most of their time waiting on the scheduler, so they run concurrently.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.folder = spark, data_dir
        self._pool = ThreadPoolExecutor(max_workers=6)
        self._results: dict[Callable, Future] = {}
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def __enter__(self) -> Dataset:
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)
        self._duckdb.close()

    def start(self, *queries: Callable) -> None:
        for query in queries:
            if query not in self._results:
                self._results[query] = self._pool.submit(
                    lambda query_fn=query: query_fn(self.spark, self.folder).toArrow()
                )

    def arrow(self, query: Callable) -> pa.Table:
        self.start(query)
        return self._results[query].result()

    def result(self, query: Callable) -> pd.DataFrame:
        return self.arrow(query).to_pandas()

    def sql_arrow(self, statement: str) -> pa.Table:
        return pa.table(self._duckdb.sql(statement))

    def sql(self, statement: str) -> pd.DataFrame:
        return self.sql_arrow(statement).to_pandas()

    def table(self, name: str) -> pd.DataFrame:
        return self.sql(f"SELECT * FROM {name}")
