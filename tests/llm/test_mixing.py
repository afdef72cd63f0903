"""Tests for per-source targets against an iterative redistribution reference, and for resampling to those targets."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from floorglow.llm.mixing import (
    cyclic_weights,
    resample_by_rate,
    source_rates,
    word_count,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
)


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 900, "B": 10, "é": 55, "z": 0, None: 120, "🙂": 3, "￿": 70, "": 200},
        {"a": 5, "b": 5, "c": 5},
        {None: 7},
        {"a": 0},
        {},
    ],
)
def test_targets_match_iterative_redistribution(spark, sizes):
    docs_df = documents(
        spark, [(1, "w\v" * size or None, source) for source, size in sizes.items()]
    )
    rates = source_rates(docs_df, word_count(), cyclic_weights()).collect()
    assert {row.source: row.source_size for row in rates} == sizes
    assert {row.source: row.target for row in rates} == pytest.approx(
        compute_expected_targets(sizes)
    )


def test_resampling_rounds_rate_up_or_down_and_approximates_target(spark):
    docs_df = documents(
        spark, [(n, "one two", "abc"[(n % 10 > 5) + (n % 10 > 7)]) for n in range(9000)]
    )
    rates_df = source_rates(docs_df, word_count(), cyclic_weights())
    resampled_rows = resample_by_rate(docs_df, rates_df).collect()
    for rate_row in rates_df.collect():
        copy_counts = Counter(
            row.doc_id for row in resampled_rows if row.source == rate_row.source
        )
        assert set(copy_counts.values()) <= {int(rate_row.rate), int(rate_row.rate) + 1}
        assert 2 * copy_counts.total() == pytest.approx(rate_row.target, rel=0.06)
    assert sort_rows(
        resample_by_rate(docs_df.repartition(5), rates_df).collect()
    ) == sort_rows(resampled_rows)
    assert sort_rows(
        resample_by_rate(docs_df, rates_df, seed=1).collect()
    ) != sort_rows(resampled_rows)


def test_rate_of_one_preserves_edge_case_rows_and_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_documents()))
    resampled_df = resample_by_rate(
        docs_df, source_rates(docs_df, word_count(), cyclic_weights())
    )
    assert resampled_df.columns == docs_df.columns
    assert sort_rows(resampled_df.collect()) == sort_rows(docs_df.collect())


def test_supports_custom_weights_budget_and_high_rates(spark):
    docs_df = documents(spark, [(1, "w", "rare"), (2, "w " * 99, "unwanted")])
    rates_df = source_rates(
        docs_df,
        word_count(),
        (col("source") == "rare").cast("int"),
        budget=25,
        max_rate=10_000,
    )
    assert Counter(
        row.doc_id for row in resample_by_rate(docs_df, rates_df).collect()
    ) == {1: 2500}
