"""Test the additive model on known functions, text feature extraction, and the classifier on edge cases."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from floorglow.llm.additive_model import BoostingConfig, fit
from floorglow.llm.quality import (
    FEATURES,
    drop_low_quality,
    quality_score,
    text_features,
    train_classifier,
)
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def test_learning_xor_requires_interaction_terms():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_holdout_accuracy(config: BoostingConfig) -> float:
        model = fit(features[:4000], labels[:4000], config)
        return np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:])

    assert fit(features, labels, BoostingConfig(pairs=1)).terms[-1].features == (1, 3)
    assert compute_holdout_accuracy(BoostingConfig()) > 0.95
    assert compute_holdout_accuracy(replace(BoostingConfig(), pairs=0)) < 0.6


def test_main_effects_recover_nonlinear_probabilities():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probs = 1 / (1 + np.exp(1 - features[:, 0] ** 2 - np.sin(2 * features[:, 1])))
    model = fit(features, (rng.random(len(features)) < true_probs).astype(int))
    assert np.abs(model.probability(features) - true_probs).mean() < 0.03


def test_text_features_match_hand_computed_values():
    sample_features, null_features, empty_features = text_features(
        pa.array(["Ab ab 12.\nAb ab 12.\n#", None, ""])
    )
    expected = dict(
        upper_case_share=2 / 22,
        digit_share=4 / 22,
        symbol_share=1 / 22,
        mean_word_length=15 / 7,
    )
    expected |= dict(
        repeated_word_share=4 / 7, top_word_share=4 / 7, repeated_trigram_share=1 / 5
    )
    expected |= dict(repeated_line_share=1 / 3, finished_line_share=2 / 3)
    assert {
        name: sample_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert np.isfinite(null_features).all() and (null_features == empty_features).all()


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    # The low-quality documents are synthetic.
    rows = [
        (n, generate_text(n).replace(" ", "### ") if n % 4 == 0 else generate_text(n))
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 0),
        (2, 1),
        (None, 1),
        (3, None),
        (5, 7),
        (9999, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + edge_case_documents()))
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    model = train_classifier(docs_df, labels_df, training_rows=150)
    assert all(
        0 <= score <= 1 for (score,) in docs_df.select(quality_score(model)).collect()
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} & set(range(240)) == {
        n for n in range(240) if n % 4
    }


def test_score_defaults_to_one_half_without_training_data(spark):
    model = train_classifier(
        documents(spark, []),
        spark.createDataFrame([(1, 1)], "doc_id long, quality int"),
    )
    assert documents(spark, [(1, "any")]).select(quality_score(model)).first()[0] == 0.5
    assert drop_low_quality(documents(spark, []), model).collect() == []
