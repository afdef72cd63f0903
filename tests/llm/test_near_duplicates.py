"""Test near-duplicate clustering against brute-force all-pairs weighted Jaccard similarity."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from floorglow.llm.arrays import mix
from floorglow.llm.near_duplicates import (
    WeightedMinHashSampler,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text: str | None) -> Counter:
        tokens = (text or "").encode().lower().split()
        return Counter(
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        )

    shingle_counts = [count_shingles(text) for _, text in rows]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: 2 - math.log(count, len(rows)) for shingle, count in doc_freq.items()
    }
    vectors = [
        Counter({s: (1 + math.log(n)) * idf[s] for s, n in counts.items()})
        for counts in shingle_counts
    ]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        is_similar = overlap and overlap >= 0.8 * (
            vectors[a].total() + vectors[b].total() - overlap
        )
        if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    doc_ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min({doc_ids[member] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(zip(doc_ids, cluster_ids))


def apply_random_edits(tokens: list[str], seed: int, num_edits: int) -> list[str]:
    edited = list(tokens)
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    elements = mix(np.arange(700))
    sampler = WeightedMinHashSampler(2000, seed=0)
    weights_a = rng.gamma(2, size=700)
    for noise_std in (0.0, 0.3, 1.5):
        weights_b = weights_a * np.exp(rng.normal(0, noise_std, 700))
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        collision_rate = np.mean(
            sampler.sample(elements, weights_a) == sampler.sample(elements, weights_b)
        )
        assert collision_rate == pytest.approx(similarity, abs=0.04)


def test_clusters_are_connected_components_of_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr("floorglow.llm.near_duplicates._TILE_BYTES", 8000)
    texts, revision = [], words(1, 200)
    for step in range(25):
        revision = apply_random_edits(revision, step, 1 + step % 5)
        texts += [
            revision,
            apply_random_edits(words(2, 200), 100 + step, step % 7),
            words(3, 60) + words(200 + step, 30),
        ]
    random.Random(0).shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    rows += [
        (500, "Two  words"),
        (501, "two WORDS\n"),
        (502, "two other words"),
        *edge_case_documents(),
    ]
    actual = find_duplicate_clusters(
        with_conflicting_columns(documents(spark, rows)), block_bytes=20_000
    ).collect()
    assert sort_rows(
        (row.doc_id, row.class_id) for row in actual
    ) == brute_force_clusters(rows)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    near_duplicate = " ".join(apply_random_edits(words(1, 200), 0, 1))
    rows = [
        (3, generate_text(1, 200), "b"),
        (3, generate_text(1, 200), "a"),
        (4, near_duplicate, "a"),
        (None, generate_text(2), None),
        (9, None, "c"),
    ]
    rows += [(doc_id, generate_text(5), "c") for doc_id in range(20, 60)] + [
        (10, "", "c")
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert sort_rows(deduplicated_df.select("doc_id", "source").collect()) == [
        (20, "c"),
        (3, "a"),
        (9, "c"),
        (None, None),
    ]


def test_repeated_boilerplate_does_not_cause_false_duplicates(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id) + " Read more." * 2000) for doc_id in range(3)],
    )
    assert not any(
        row.is_duplicate for row in find_duplicate_clusters(docs_df).collect()
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
