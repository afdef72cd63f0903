"""Pipeline that turns raw documents into token shards in training order.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but the last
preserve the input schema. Null text is treated as empty, a null source is treated as a regular source, and empty input
produces empty output. See each operator's docstring for how it handles null ids, ties and duplicate rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floorglow.llm import mixing
from floorglow.llm.decontamination import drop_contaminated
from floorglow.llm.frames import load_or_compute_table
from floorglow.llm.near_duplicates import drop_near_duplicates
from floorglow.llm.quality import drop_low_quality
from floorglow.llm.queries import train_quality_model, read_table
from floorglow.llm.token_shards import write_token_shards
from floorglow.llm.tokenizer import Tokenizer
from floorglow.session import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of any ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's word share matches its weight (cycling through 1, 2, 3)."""
    return mixing.resample_by_rate(
        docs, mixing.source_rates(docs, mixing.word_count(), mixing.cyclic_weights())
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shuffled token shards to the shared scratch directory and return each sequence with its shard position."""
    return write_token_shards(
        docs, new_scratch_path(spark, "token-shards"), Tokenizer.load()
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable]] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the stages (``STAGES`` by default) to ``documents``, checkpointing each result as Parquet.

    To resume an interrupted run on the same tables, pass its ``work_dir``; completed stages are skipped.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(
        STAGES if stages is None else stages, start=1
    ):
        docs = load_or_compute_table(
            spark,
            work_dir,
            f"{stage_number}-{name}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the shards to the given output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards in training order."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument("--out", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results; name it again to resume a stopped run",
    )
    parser.add_argument(
        "--vocabulary",
        help="a .tiktoken rank file; by default the one in TOKENIZER_DIR",
    )
    parser.add_argument("--key", type=int, default=0, help="chooses the training order")
    args = parser.parse_args(argv)
    tokenizer = Tokenizer.load(args.vocabulary)
    mixed_df = run(
        build_session("corpus pipeline"), args.tables, STAGES[:-1], args.work
    )
    write_token_shards(mixed_df, args.out, tokenizer, args.key)


if __name__ == "__main__":
    main()
