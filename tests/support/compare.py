"""Helpers for comparing tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame | list[dict]) -> pd.DataFrame:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return data.to_pandas() if isinstance(data, pa.Table) else pd.DataFrame(data)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same columns and rows, ignoring order. Floats may differ by ``tolerance``."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if expected.empty:
        return
    assert sorted(actual.columns) == sorted(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )

    def normalise(df: pd.DataFrame) -> pd.DataFrame:
        df = df.reset_index(drop=True).astype(
            {name: float for name in actual if actual[name].dtype.kind == "f"}
        )
        return df.loc[
            df.round(6).sort_values(sort_columns).index, sort_columns
        ].reset_index(drop=True)

    compare_options = dict(check_dtype=False, rtol=tolerance, atol=tolerance)
    pd.testing.assert_frame_equal(
        normalise(actual), normalise(expected), **compare_options
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the non-hidden files in a directory.

    Spark generates new file names on every write, so an unchanged set means the data was not rewritten.
    """
    return {
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith(("_", "."))
    }
