"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "block",
        "digest",
        "copy",
        "copies",
        "count",
        "size",
        "rank",
        "identity",
        "mixing",
        "document",
    ),
    *(
        "score",
        "training",
        "label",
        "place",
        "start",
        "sequence",
        "tokens",
        "pieces",
        "vector",
        "a.b",
    ),
]

_SYLLABLES = ["ka", "lo", "mi", "nu", "ré", "sa", "ti", "vo", "ße", "ya", "be", "do"]


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(words(seed, num_words))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank text, duplicate rows and IDs, extreme IDs, unusual characters and long text."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\v\f\r "),
        (None, generate_text(900)),
        (None, None),
        (1003, generate_text(900)),
        (1004, generate_text(901)),
        (1004, generate_text(901)),
        (1004, generate_text(902)),
        (-(2**63), generate_text(903)),
        (2**63 - 1, generate_text(903)),
        (1005, "\x00 🙂 naïve İ ǅ \x85 " * 9),
        (1006, "x" * 9000),
        (1007, generate_text(904, 12_000)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source``. ``source`` is null for rows that omit it."""
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    table = pa.Table.from_pylist(
        [dict(zip(dict(fields), row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
