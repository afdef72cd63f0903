"""Queries that apply the corpus operators to the standard tables. Each takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    transform,
)

from floorglow.llm import chat, mixing, quality, vector_search
from floorglow.llm.additive_model import AdditiveModel
from floorglow.llm.decontamination import flag_contaminated
from floorglow.llm.frames import checkpoint_table
from floorglow.llm.language_model import score_documents
from floorglow.llm.near_duplicates import find_duplicate_clusters
from floorglow.llm.repeats import remove_repeated_substrings
from floorglow.llm.token_shards import write_token_shards
from floorglow.llm.tokenizer import Tokenizer
from floorglow.session import new_scratch_path

NUM_SHARDS = 24
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality classifier, holding out the first of five label folds for evaluation."""
    return quality.train_classifier(docs, labels.filter(~in_fold(0, 5)))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings that occur in an earlier document."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, sf_dir, "documents")).drop(
        "digest"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of words sampled from each document when source weights cycle through 1, 2, 3."""
    doc_sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    doc_sizes = checkpoint_table(
        doc_sizes.withColumn("row", monotonically_increasing_id()), "sizes"
    )
    rates = mixing.source_rates(doc_sizes, col("size"), mixing.cyclic_weights())
    sampled_sizes = (
        mixing.resample_by_rate(doc_sizes, rates, keys=["doc_id", "size"])
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    report = (
        mixing.with_rates(doc_sizes, rates, "rates")
        .join(sampled_sizes, "row", "left")
        .fillna({"taken": 0})
    )
    return report.select("doc_id", "size", "rates.source_size", "rates.target", "taken")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    score = quality.quality_score(
        train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as chats, then parse them back and hash the result."""
    template = chat.ChatTemplate()
    turns = conversations.select(
        "conv_id", "turn", "role", chat.text_parts("text").alias("parts")
    )
    parsed = chat.format_conversations(turns, chat.PartVisitor(template)).select(
        "conv_id",
        template.read_turns(col("formatted")).alias("turns"),
        template.read_loss_text(col("segments")).alias("loss_text"),
        char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["content"], lit("\n")),
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        char_length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item, in any order."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the top five inner-product neighbours of each vector whose id is divisible by 50."""
    vectors = vector_search.quantise(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return vector_search.search(
        vector_search.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-tree and unigram models, holding out one of seven folds."""
    scores = score_documents(
        read_table(spark, sf_dir, "documents"), training=~in_fold(2, 7)
    )
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        *baseline_cols,
        "score",
        "bits_per_byte",
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to shared scratch storage as shuffled token shards and return each sequence with its location."""
    docs = read_table(spark, sf_dir, "documents")
    return write_token_shards(
        docs, new_scratch_path(spark, "token-shards"), Tokenizer.load()
    )
