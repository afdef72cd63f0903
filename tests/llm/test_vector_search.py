"""Test bit-sliced arithmetic and vector search against plain matrix multiplication."""

from __future__ import annotations

import math

import numpy as np
import pytest

from floorglow.llm.bit_slices import (
    pack_bitmaps,
    to_bit_slices,
    select_top_k_rows,
    gather_values,
    weighted_sums,
)
from floorglow.llm.vector_search import build_index, quantise, search
from tests.llm.corpus import with_conflicting_columns


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    valid_vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    neighbours = []
    for query_id, query in {row for row in valid_vectors if row[0] % 10 == 0}:
        candidates = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in valid_vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("size", [1, 3, 128, 70_000, 2**28])
def test_bit_sliced_sums_and_top_k_match_integer_arithmetic(size):
    rng = np.random.default_rng(size)
    vectors, weights = (
        rng.integers(-size, size + 1, (count, 9)) for count in (150, 20)
    )
    expected = weights @ vectors.T
    sums = weighted_sums(
        to_bit_slices(vectors), weights, int(np.abs(expected).max()).bit_length() + 1
    )
    assert (
        gather_values(sums, *np.indices(expected.shape).reshape(2, -1))
        == expected.reshape(-1)
    ).all()
    _, top_k_indices = select_top_k_rows(
        sums, pack_bitmaps(np.ones(expected.shape, bool)), 7
    )
    assert (
        top_k_indices.reshape(20, 7)
        == np.sort(np.argsort(-expected, kind="stable")[:, :7])
    ).all()


def edge_case_vectors() -> list[tuple]:
    tied_rows = [
        (n, (np.random.default_rng(n + 20).integers(-2, 3, 4) / 100).tolist())
        for n in range(-20, 280)
    ]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [math.inf]),
        (340, [1e30]),
        (None, [9.0]),
    ]
    return [
        *tied_rows,
        *invalid_rows,
        (350, []),
        (360, [-3000.5] * 6),
        (20, [0.5, 0.25]),
        (371, [2.0]),
        (371, [2.0]),
        tied_rows[0],
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_vectors(), [(0, [1.0]), (1, [-1.0])], [(0, [1.0])], []], ids=len
)
def test_search_is_exact_across_blocks_and_batches(spark, rows):
    vectors_df = quantise(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )
    result_df = search(
        build_index(vectors_df, block_rows=70),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        batch_queries=16,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(rows, 5)
