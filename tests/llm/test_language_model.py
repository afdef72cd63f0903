"""Tests for the context tree weighting and unigram models against reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from floorglow.llm.language_model import score_documents
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


class ReferenceContextTree:
    """Textbook context tree weighting coder that updates estimated and weighted probabilities on one path per bit."""

    def __init__(self, depth: int):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: dict(counts=[0, 0], estimated=0.0, children=0.0, weighted=0.0)
        )

    def log_probability(self, text: bytes, learn: bool) -> float:
        padded = b"\xff" * self.depth + text + b"\xff"
        total = 0.0
        for pos in range(self.depth, len(padded)):
            bits = f"{padded[pos]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                delta = 0.0
                for depth in range(self.depth, -1, -1):
                    node = self.nodes[padded[pos - depth : pos], bits[:bit_index]]
                    estimated = node["estimated"] + math.log(
                        (node["counts"][bit] + 0.5) / (sum(node["counts"]) + 1)
                    )
                    children = (
                        estimated if depth == self.depth else node["children"] + delta
                    )
                    weighted = max(estimated, children) + math.log(
                        (1 + math.exp(-abs(estimated - children))) / 2
                    )
                    delta = weighted - node["weighted"]
                    if learn:
                        node["counts"][bit] += 1
                        node.update(
                            estimated=estimated, children=children, weighted=weighted
                        )
                total += delta
        return total


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_reference_context_tree_and_unigram_models(spark, depth):
    rows = [(n, generate_text(n % 25, 12).title()) for n in range(40)]
    rows += [(doc_id, text and text[:150]) for doc_id, text in edge_case_documents()]
    encoded_docs = [
        (doc_id, doc_id is not None and doc_id % 3 != 0, (text or "").encode().lower())
        for doc_id, text in rows
    ]
    tree = ReferenceContextTree(depth)
    token_counts = Counter()
    for text in (text for _, is_training, text in encoded_docs if is_training):
        tree.log_probability(text, learn=True)
        token_counts.update([*text.split(), None])
    expected = []
    for doc_id, is_training, text in encoded_docs:
        counts = [token_counts[token] for token in [*text.split(), None]]
        base_score = sum(
            math.log10((count + 1) / (token_counts.total() + len(token_counts) + 1))
            for count in counts
        )
        score = tree.log_probability(text, learn=False) / math.log(10)
        n_known = sum(map(bool, counts))
        expected.append(
            (
                doc_id or 0,
                score,
                is_training,
                len(text),
                len(counts),
                n_known,
                token_counts.total(),
                base_score,
            )
        )

    scores_df = score_documents(
        with_conflicting_columns(documents(spark, rows)),
        col("doc_id") % 3 != 0,
        depth,
        block_bytes=2000,
    )
    columns = [
        "doc_id",
        "score",
        "training",
        "n_bytes",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    ]
    for actual_row, expected_row in zip(
        sorted(scores_df.fillna(0).select(columns).collect()),
        sorted(expected),
        strict=True,
    ):
        assert tuple(actual_row) == pytest.approx(expected_row, rel=1e-8)


def test_held_out_text_has_far_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [
        (0, generate_text(0, 150_000)),
        (1, generate_text(1)),
        (2, generate_text(1)[::-1]),
    ]
    scores_df = score_documents(documents(spark, rows), col("doc_id") == 0)
    bits_per_byte = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert (
        bits_per_byte[1] == pytest.approx(bits_per_byte[0], rel=0.1)
        and bits_per_byte[1] < 2 < 5 < bits_per_byte[2]
    )


@pytest.mark.parametrize("rows", [[], [(1, "anything"), (2, None)]], ids=len)
def test_untrained_model_scores_eight_bits_per_byte(spark, rows):
    scores = score_documents(documents(spark, rows), lit(False)).collect()
    assert [
        (round(row.bits_per_byte, 9), row.n_known, row.base_score) for row in scores
    ] == [(8, 0, 0)] * len(rows)
