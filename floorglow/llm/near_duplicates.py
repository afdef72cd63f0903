"""Near-duplicate clustering using weighted MinHash over TF-IDF word shingles.

Signatures use improved consistent weighted sampling (Ioffe, *Improved Consistent Sampling, Weighted Minhash
and L1 Sketching*, 2010). Texts that collide in an LSH band are candidate pairs. Pairs whose weighted Jaccard
similarity meets the threshold become edges, and each connected component is a cluster.

A shingle that occurs in only one document cannot contribute to an intersection. Each vector therefore stores only its
shared shingles and collapses the rest into one unshared weight, which preserves both similarity and collision
probability. A text whose shared fraction of the weight is below the threshold has no match and needs no vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from floorglow.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_bounds,
    list_array,
    mix,
    parent_indices,
    find_runs,
    unpack_binary,
)
from floorglow.llm.blocks import BLOCK_BYTES, TextBlocks, decode_responses
from floorglow.llm.frames import (
    select_id_and_text,
    named,
    checkpoint_table,
    text_digest,
    unique_column_name,
)
from floorglow.llm.text import ngram_hashes, split_words, chunk_texts
from floorglow.operators.graphs import connected_components
from floorglow.operators.joins import join_lookup
from floorglow.session import repartition_across_cores

_DRAW_BITS = 13
_SAMPLING_BATCH_SIZE = 512
_TILE_BYTES = 1 << 20
_ROUNDING_TOLERANCE = 1e-9

_VECTOR_SCHEMA = "shingles binary, weights binary, shared double, total double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate similarity and LSH candidate generation.

    Texts are split on whitespace, with ASCII letters lowercased. A shingle that occurs ``tf`` times in a text and in
    ``df`` of ``n`` documents has weight ``(1 + log(tf)) * (idf_floor + log(n / df) / log(n))``. With raw counts, one
    heavily repeated line could make unrelated texts look similar. Without the IDF floor, a text copied thousands of
    times would lose the weight of exactly the shingles that its copies share.

    With the default bands, the false negative rate is 1 in 14,000 at the threshold and below 1 in a billion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_floor: float = 1.0
    bands: int = 24
    band_samples: int = 5
    seed: int = 0


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``class_id`` (the cluster's smallest id) and ``is_duplicate`` for each input row.

    Each cluster's canonical document, the only one not flagged as a duplicate, has the smallest id. Null ids sort last
    and ties are broken by the text ``digest``. Identical texts always share a cluster, and a null text is treated as
    empty. A text shorter than the shingle size forms a single shingle. Identical rows get the same result, other
    columns are ignored, and empty input produces empty output.
    """
    vectors = checkpoint_table(
        _build_weighted_vectors(docs, similarity, block_bytes), "tf-idf"
    )
    doc_digests = vectors.select("doc_id", "digest")
    distinct_vectors = (
        vectors.filter(col("shared") > 0).drop("doc_id").dropDuplicates(["digest"])
    )
    signatures = repartition_across_cores(distinct_vectors, "digest").mapInArrow(
        partial(_add_lsh_buckets, similarity=similarity),
        f"digest binary, {_VECTOR_SCHEMA}, buckets array<long>",
    )
    components = connected_components(
        _find_duplicate_edges(
            checkpoint_table(signatures, "signatures"), similarity.threshold
        )
    )

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    clustered = join_lookup(
        doc_digests, components.withColumnRenamed("node", "digest"), ["digest"], "left"
    )
    clustered = clustered.withColumn("component", coalesce("component", "digest"))
    canonical_docs = clustered.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias("rows")
    )
    with_canonical = join_lookup(
        clustered,
        canonical_docs.filter(col("rows") > 1),
        ["component"],
        "left",
        weight="rows",
    )
    return with_canonical.withColumn("leader", coalesce("leader", sort_key)).select(
        "doc_id",
        "digest",
        col("leader.doc_id").alias("class_id"),
        (sort_key != col("leader")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from ``find_duplicate_clusters``, even if rows are identical."""

    def build_join_key(digest: Column) -> Column:
        return struct(
            col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
        )

    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "rank")
    canonical_docs = find_duplicate_clusters(docs, similarity).filter(
        ~col("is_duplicate")
    )
    tiebreaker = to_json(
        struct(*(named(name) for name in docs.columns if name != "text"))
    )
    ranked = docs.withColumn(key_col, build_join_key(text_digest()))
    ranked = ranked.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    deduplicated = ranked.filter(col(rank_col) == 1).join(
        canonical_docs.select(build_join_key(col("digest")).alias(key_col)),
        key_col,
        "left_semi",
    )
    return deduplicated.drop(key_col, rank_col)


def _count_shingles(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles, then parallel sorted arrays of (text index, shingle index, count)."""
    texts = block["text"]
    chunk_results = [
        ngram_hashes(split_words(texts[chunk]), shingle_words, keep_short=True)
        for chunk in chunk_texts(texts)
    ]
    hashes, shingles_per_text = map(np.concatenate, zip(*chunk_results))
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    pairs = np.sort(parent_indices(shingles_per_text) << 32 | shingle_idx)
    run_starts, counts = find_runs(pairs)
    return shingles, pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts


def _build_weighted_vectors(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compute each row's ``digest`` and TF-IDF vector. Texts that cannot match any other get an empty vector."""
    blocks = TextBlocks.of(select_id_and_text(docs), block_bytes)
    blocks = TextBlocks(blocks.rows.withColumn("digest", text_digest()), blocks.count)
    num_docs = max(docs.count(), 2)

    def count_doc_frequencies(block):
        shingles, _, shingle_idx, _ = _count_shingles(block, similarity.shingle_words)
        return shingles, np.bincount(shingle_idx, minlength=len(shingles))

    def vectorize_block(block, responses):
        shingles, text_idx, shingle_idx, term_freqs = _count_shingles(
            block, similarity.shingle_words
        )
        doc_freqs = decode_responses(responses, np.int64)[shingle_idx]
        weights = (1 + np.log(term_freqs)) * (
            similarity.idf_floor + 1 - np.log(doc_freqs) / np.log(num_docs)
        )
        is_shared = (doc_freqs > 1) & (weights > 0)
        total_weight = np.bincount(text_idx, weights, len(block)).astype(np.float64)
        shared_weight = np.bincount(text_idx, weights * is_shared, len(block)).astype(
            np.float64
        )
        shared_weight[
            shared_weight < (similarity.threshold - _ROUNDING_TOLERANCE) * total_weight
        ] = 0
        keep_mask = is_shared & (shared_weight[text_idx] > 0)
        bounds = lengths_to_bounds(
            np.bincount(text_idx[keep_mask], minlength=len(block))
        )
        columns = {
            "doc_id": block["doc_id"],
            "digest": block["digest"],
            "shingles": binary_array(shingles[shingle_idx[keep_mask]], bounds),
            "weights": binary_array(weights[keep_mask], bounds),
            "shared": shared_weight,
            "total": total_weight,
        }
        return pa.table(columns)

    frequencies = blocks.tally(
        count_doc_frequencies,
        lambda counts, starts: np.add.reduceat(counts[:, 0], starts, dtype=np.int64),
    )
    return blocks.map_with(
        frequencies, vectorize_block, f"doc_id long, digest binary, {_VECTOR_SCHEMA}"
    )


class WeightedMinHashSampler:
    """Weighted MinHash sampler: each sample collides for two sets with probability equal to their weighted Jaccard.

    An element's three random variables are rows of three precomputed tables, indexed by different bits of its hash.
    """

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << _DRAW_BITS, num_samples)
        self._step = rng.standard_gamma(2, shape, np.float32)
        self._log_scale = np.log(rng.standard_gamma(2, shape, np.float32))
        self._phase = rng.random(shape, np.float32)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected element and its quantised weight."""
        sample_idx = np.arange(self._step.shape[1])
        min_log_key = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(elements), _SAMPLING_BATCH_SIZE):
            chunk = slice(start, start + _SAMPLING_BATCH_SIZE)
            step, log_scale, phase = (
                table[
                    (elements[chunk] >> table_idx * _DRAW_BITS).astype(np.int64)
                    % len(table)
                ]
                for table_idx, table in enumerate(
                    (self._step, self._log_scale, self._phase)
                )
            )
            level = np.floor(
                np.log(weights[chunk]).astype(np.float32)[:, None] / step + phase
            )
            log_key = log_scale - step * (level - phase + 1)
            min_idx = log_key.argmin(axis=0)
            chunk_signature = (
                elements[chunk][min_idx]
                + level[min_idx, sample_idx].astype(np.int64).view(np.uint64)
                * GOLDEN_GAMMA
            )
            signature = np.where(
                log_key[min_idx, sample_idx] < min_log_key, chunk_signature, signature
            )
            min_log_key = np.minimum(min_log_key, log_key[min_idx, sample_idx])
        return signature


def _decode_vectors(
    rows: pa.RecordBatch | pa.Table,
) -> list[tuple[np.ndarray, np.ndarray]]:
    shingles, bounds = unpack_binary(rows["shingles"], np.uint64)
    weights, _ = unpack_binary(rows["weights"], np.float64)
    return [
        (shingles[start:end], weights[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]


def _add_lsh_buckets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Append a ``buckets`` column with one LSH bucket per band for each vector."""
    sampler = None
    for batch in batches:
        sampler = sampler or WeightedMinHashSampler(
            similarity.bands * similarity.band_samples, similarity.seed
        )
        unshared_element = unpack_binary(batch["digest"], np.uint64)[0][::2]
        unshared_weight = batch["total"].to_numpy() - batch["shared"].to_numpy()
        signatures = np.empty(
            (len(batch), similarity.bands * similarity.band_samples), np.uint64
        )
        for row, (shingles, weights) in enumerate(_decode_vectors(batch)):
            if unshared_weight[row] > _ROUNDING_TOLERANCE:
                shingles = np.append(shingles, unshared_element[row])
                weights = np.append(weights, unshared_weight[row])
            signatures[row] = sampler.sample(shingles, weights)
        buckets = mix(np.tile(np.arange(similarity.bands), len(batch)))
        for sample in signatures.reshape(-1, similarity.band_samples).T:
            buckets = mix(buckets + sample)
        bounds = similarity.bands * np.arange(len(batch) + 1)
        yield batch.append_column("buckets", list_array(buckets.view(np.int64), bounds))


def _verify_tile(rows: pa.Table, threshold: float) -> pa.Table:
    """Link each probe ``b`` to at most one member ``a`` per other subcluster that shares a band and meets ``threshold``."""
    vectors = _decode_vectors(rows)
    is_probe = rows["is_probe"].to_numpy()
    shared_weight = rows["shared"].to_numpy()
    total_weight = rows["total"].to_numpy()
    buckets = pc.list_flatten(rows["buckets"]).to_numpy().reshape(len(rows), -1)
    subcluster = rows["circle"].combine_chunks().dictionary_encode().indices.to_numpy()
    edges = {}
    for probe in np.flatnonzero(is_probe):
        shingles, weights = vectors[probe]
        # Minimum intersection weight for the Jaccard similarity (intersection / union) to reach the threshold.
        min_overlap = (threshold / (1 + threshold) - _ROUNDING_TOLERANCE) * (
            total_weight + total_weight[probe]
        )
        is_eligible = (
            ~is_probe
            & (subcluster != subcluster[probe])
            & (np.minimum(shared_weight, shared_weight[probe]) >= min_overlap)
        )
        for member in np.flatnonzero(
            is_eligible & (buckets == buckets[probe]).any(axis=1)
        ):
            if (probe, subcluster[member]) not in edges:
                member_shingles, member_weights = vectors[member]
                positions = np.minimum(
                    np.searchsorted(shingles, member_shingles), len(shingles) - 1
                )
                if (
                    np.minimum(member_weights, weights[positions])[
                        shingles[positions] == member_shingles
                    ].sum()
                    >= min_overlap[member]
                ):
                    edges[probe, subcluster[member]] = member, probe
    members, probes = np.array(list(edges.values()), np.int64).reshape(-1, 2).T
    return pa.table(
        {"a": rows["digest"].take(members), "b": rows["digest"].take(probes)}
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare the probes (``is_probe``) of each candidate group (``panel``) with all its texts and checkpoint the edges.

    Probes and members are hash-partitioned into tiles of bounded size. Each task compares one probe tile with one
    member tile, so candidate pairs are never materialised as rows.
    """

    def count_tiles(size: Column) -> Column:
        return ceil(F.sum(size) / _TILE_BYTES)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tile = pmod(xxhash64("digest"), col(f"{side}_tiles")).alias(f"{side}_tile")
        other_side_tiles = explode(
            sequence(lit(0), col(f"{other_side}_tiles") - 1)
        ).alias(f"{other_side}_tile")
        is_probe = lit(side == "probe").alias("is_probe")
        return df.select(
            "panel", "digest", "circle", own_tile, other_side_tiles, is_probe
        )

    candidates = checkpoint_table(candidates, "panels")
    group_sizes = candidates.groupBy("panel").agg(
        count_tiles(col("size")).alias("member_tiles"),
        count_tiles(when(col("is_probe"), col("size"))).alias("probe_tiles"),
        count("*").alias("texts"),
    )
    candidates = join_lookup(
        candidates,
        group_sizes.filter(col("probe_tiles") > 0),
        ["panel"],
        weight="texts",
    )
    tiled = assign_tiles(candidates, "member", "probe").unionByName(
        assign_tiles(candidates.filter("is_probe"), "probe", "member")
    )
    grouped = tiled.join(vectors, "digest").groupBy(
        "panel", "member_tile", "probe_tile"
    )
    return checkpoint_table(
        grouped.applyInArrow(
            lambda rows: _verify_tile(rows, threshold), "a binary, b binary"
        ),
        "links",
    )


def _find_duplicate_edges(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return edges ``a < b`` with the same connected components as verifying every pair in every bucket.

    The first pass compares each text with the centre of each of its buckets (the member with the lowest unshared
    weight) and assigns it to the subcluster (``circle``) of the best matching centre. This resolves a group of copies
    with one comparison per text. The remaining pairs span different subclusters, so each includes a member outside the
    bucket's largest subcluster. The second pass groups buckets by their largest subcluster and uses those members as
    probes.
    """
    centrality = struct(
        (col("total") - col("shared")).alias("private"), "total", "digest"
    ).alias("centrality")
    size_bytes = (2 * octet_length("shingles") + 8 * F.size("buckets")).alias("size")
    entries = vectors.select(
        "digest", size_bytes, centrality, explode("buckets").alias("bucket")
    )
    centres = entries.groupBy("bucket").agg(
        F.min("centrality")["digest"].alias("centre"), count("*").alias("texts")
    )
    entries = join_lookup(
        entries.drop("centrality"),
        centres.filter(col("texts") > 1),
        ["bucket"],
        weight="texts",
    )
    entries = checkpoint_table(entries.drop("texts"), "buckets").withColumn(
        "is_probe", col("digest") == col("centre")
    )
    first_pass_candidates = entries.selectExpr(
        "centre AS panel", "digest", "digest AS circle", "size", "is_probe"
    )
    first_pass_edges = _verify_candidates(
        first_pass_candidates.distinct(), vectors, threshold
    )

    centre_matches = first_pass_edges.join(
        vectors.select(col("digest").alias("b"), centrality), "b"
    )
    subclusters = centre_matches.groupBy(col("a").alias("digest")).agg(
        F.min("centrality")["digest"].alias("circle")
    )
    non_centres = entries.filter(~col("is_probe")).join(subclusters, "digest", "left")
    non_centres = non_centres.withColumn("circle", coalesce("circle", "digest"))
    subcluster_sizes = non_centres.groupBy("bucket", "circle").count()
    largest_subclusters = subcluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "circle"))["circle"].alias("panel"),
        count("*").alias("circles"),
        F.sum("count").alias("texts"),
    )
    unresolved = join_lookup(
        non_centres,
        largest_subclusters.filter(col("circles") > 1),
        ["bucket"],
        weight="texts",
    )
    second_pass_candidates = unresolved.selectExpr(
        "panel", "digest", "circle", "size", "circle != panel AS is_probe"
    )
    edges = first_pass_edges.unionByName(
        _verify_candidates(second_pass_candidates.distinct(), vectors, threshold)
    )
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
