"""Binary shards of token ids in training order, which a trainer reads sequentially and can resume at any sequence.

Documents are tokenised and packed into fixed-length sequences. A keyed permutation of the sequence numbers assigns
each sequence a global position, its *slot*, without sorting the corpus by a random key. Shard ``n`` stores a fixed
range of slots as raw little-endian ids, so a slot's file and byte offset can be computed directly.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    expr,
    format_string,
    lit,
    make_valid_utf8,
)

from floorglow.llm.arrays import binary_array, list_array, unpack_binary
from floorglow.llm.blocks import BLOCK_BYTES, TextBlocks
from floorglow.llm.feistel import permute
from floorglow.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    with_cumulative_offsets,
    eager_shuffle_cleanup,
    checkpoint_table,
)
from floorglow.llm.tokenizer import Tokenizer
from floorglow.sources.folders import Folder
from floorglow.sources.task_files import resolve_file_system, write_file_atomically

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 4096
NUM_WAVES = 4

MANIFEST_FILENAME = "manifest.json"
SHARD_NAME_FORMAT = "shard-%08d.bin"

_SEQUENCE_SCHEMA = "block int, number int, n_tokens int, doc_ids array<long>, doc_starts array<int>, tokens binary"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. It is written last, so its presence marks the folder as complete."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files; all but the last are full."""
        return math.ceil(self.sequences / self.shard_sequences)


def pack_sequences(
    docs: DataFrame, tokenizer: Tokenizer, length: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise the documents, append the end-of-document id to each, and pack the ids into fixed-length sequences.

    Each row has a zero-based ``sequence`` number, its ``tokens``, the ``doc_ids`` of the document fragments it contains
    and their ``doc_starts`` offsets. Only the last sequence of each block of documents can have ``n_tokens`` below
    ``length``; it is padded with the end-of-document id. The result does not depend on input order or on the cluster.
    """
    # Cache the tokenizer inside the broadcast value, which a Python worker retains across tasks.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.ranks, [])
    )

    def pack(block: pa.Table) -> pa.Table:
        ranks, cache = tokenizer_broadcast.value
        if not cache:
            cache.append(Tokenizer(ranks))
        return _pack_block(block, cache[0], length)

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    sequences = checkpoint_table(
        TextBlocks.of(texts, block_bytes, fill_cluster=False).map(
            pack, _SEQUENCE_SCHEMA
        ),
        "sequences",
    )
    block_sizes = sequences.groupBy("block").agg(count("*").alias("size"))
    block_offsets = checkpoint_table(
        with_cumulative_offsets(block_sizes, [], "block").drop("size"),
        "sequence-offsets",
    )
    with_offsets = sequences.join(broadcast_if_small(block_offsets), "block")
    return with_offsets.withColumn("sequence", col("offset") + col("number")).drop(
        "block", "number", "offset"
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SEQUENCES_PER_SHARD,
    waves: int = NUM_WAVES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write token shards to ``folder`` in the training order seeded by ``key``, and return the written sequences.

    Returns the rows of ``pack_sequences`` plus ``slot``, ``shard``, ``path`` and ``byte_offset``. Shards are written in
    ``waves`` rounds, so only one round's tokens occupy shuffle storage at a time. Task retries are idempotent and each
    file is written atomically. A completed folder is never overwritten.

    Null text is treated as empty and produces only the end-of-document id. Null ids are preserved, and duplicate rows
    are all written. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored. Empty input produces a manifest
    and no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists(MANIFEST_FILENAME):
        raise FileExistsError(f"{folder} already holds finished shards")
    target.create()
    uri = target.uri()
    sequences = pack_sequences(docs, tokenizer, sequence_length, block_bytes)
    manifest = Manifest(
        sequences.count(),
        sequence_length,
        shard_sequences,
        tokenizer.dtype.str,
        tokenizer.end_id,
        key,
    )

    @arrow_udf("long")
    def assign_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_numbers.to_numpy(), manifest.sequences, key))

    shard = expr(f"int(slot div {shard_sequences})")
    sharded = sequences.withColumn("slot", assign_slots("sequence")).withColumn(
        "shard", shard
    )
    shards_per_wave = max(1, math.ceil(manifest.shards / waves))
    with eager_shuffle_cleanup(spark):
        for first_shard in range(0, manifest.shards, shards_per_wave):
            wave_df = sharded.select("shard", "slot", "tokens").filter(
                col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            partitioned = wave_df.repartitionById(
                shards_per_wave, col("shard") - first_shard
            ).sortWithinPartitions("slot")
            written = partitioned.mapInArrow(
                lambda batches: _write_shard(batches, uri), "shard int"
            )
            written.write.format("noop").mode("append").save()
    target.publish_text(MANIFEST_FILENAME, json.dumps(asdict(manifest)))
    return sharded.select(
        "slot",
        "shard",
        concat(lit(f"{uri}/"), format_string(SHARD_NAME_FORMAT, "shard")).alias("path"),
        (col("slot") % shard_sequences * manifest.stride).alias("byte_offset"),
        "sequence",
        "n_tokens",
        "doc_ids",
        "doc_starts",
        "tokens",
    )


def read_token_shards(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed folder's sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    file_system, folder = resolve_file_system(uri)
    with file_system.open_input_stream(f"{folder}/{MANIFEST_FILENAME}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    first_shard, sequences_to_skip = divmod(
        min(first_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with file_system.open_input_file(
            f"{folder}/{SHARD_NAME_FORMAT % shard}"
        ) as stream:
            stream.seek(
                sequences_to_skip * manifest.stride if shard == first_shard else 0
            )
            while record := stream.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype)


def _pack_block(block: pa.Table, tokenizer: Tokenizer, length: int) -> pa.Table:
    token_ids = tokenizer.encode(block["text"])
    bounds = np.arange(0, len(token_ids) + length, length)
    doc_ends = np.flatnonzero(token_ids == tokenizer.end_id) + 1
    fragment_starts = np.union1d(bounds[:-1], doc_ends[:-1])
    fragment_bounds = np.searchsorted(fragment_starts, bounds)
    doc_ids = (
        block["doc_id"]
        .combine_chunks()
        .take(np.searchsorted(doc_ends, fragment_starts, "right"))
    )
    columns = {
        "block": pa.repeat(block["block"][0], len(bounds) - 1),
        "number": np.arange(len(bounds) - 1, dtype=np.int32),
        "n_tokens": np.diff(np.minimum(bounds, len(token_ids))).astype(np.int32),
        "doc_ids": list_array(doc_ids, fragment_bounds),
        "doc_starts": list_array(
            (fragment_starts % length).astype(np.int32), fragment_bounds
        ),
        "tokens": binary_array(
            np.pad(
                token_ids,
                (0, bounds[-1] - len(token_ids)),
                constant_values=tokenizer.end_id,
            ),
            bounds,
        ),
    }
    return pa.table(columns)


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write one shard file from batches that are already sorted by slot."""
    if (first_batch := next(batches, None)) is not None:
        chunks = (
            unpack_binary(batch["tokens"])[0] for batch in chain([first_batch], batches)
        )
        write_file_atomically(
            f"{uri}/{SHARD_NAME_FORMAT % first_batch['shard'][0].as_py()}", chunks
        )
        yield first_batch.select(["shard"])[:1]
