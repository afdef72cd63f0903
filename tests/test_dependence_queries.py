"""Compare variograms and the spatial dependence test with brute-force pairwise implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from floorglow.plans import dependence
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.inputs import archive_fields


@pytest.fixture(scope="module", autouse=True)
def started(dataset):
    dataset.start(
        dependence.trend_residuals,
        dependence.variogram_variants,
        dependence.variogram_named_variants,
        dependence.variogram_envelope,
        dependence.spatial_dependence_test,
        dependence.model_variogram_curves,
    )


@pytest.fixture(scope="module")
def envelopes(dataset):
    return [
        (
            key,
            points,
            {
                variant: brute_force.variogram(points, variant, runs=99)
                for variant in brute_force.VARIANTS
            },
        )
        for key, points in archive_fields(dataset)
    ]


@pytest.fixture(scope="module")
def bins(envelopes):
    return pd.DataFrame(
        key | dict(variant=variant) | row
        for key, _, variants in envelopes
        for variant, rows in variants.items()
        for row in rows
    )


def test_trend_residuals(dataset):
    expected = [
        key
        | dict(
            trend=trend, id_sensor=sensor, fitted=value - residual, residual=residual
        )
        for key, points in archive_fields(dataset)
        for trend in ("1st", "2nd")
        if (residuals := brute_force.compute_residuals(trend, points)) is not None
        for sensor, value, residual in zip(points.id_sensor, points.value, residuals)
    ]
    assert_same_rows(
        dataset.result(dependence.trend_residuals), expected, tolerance=1e-7
    )


def test_variogram_variants(dataset, bins):
    assert_same_rows(
        dataset.result(dependence.variogram_variants),
        bins.drop(columns=["lower_bound", "upper_bound"]),
    )


def test_aliases_match_their_base_variant(dataset):
    variants = dataset.result(dependence.variogram_variants)
    aliases = {
        "v1": "v2",
        "v3": "v3a",
        "v4": "v4a",
        "v5": "v5a",
        "v5b": "v5d",
        "v5c": "v5e",
    }
    expected = pd.concat(
        [variants, variants.assign(variant=variants.variant.map(aliases))]
    )
    assert_same_rows(dataset.result(dependence.variogram_named_variants), expected)


def test_variogram_envelope(dataset, bins):
    assert_same_rows(
        dataset.result(dependence.variogram_envelope),
        bins.drop(columns=["distance", "pairs"]),
    )


def test_spatial_dependence_test(dataset, envelopes):
    expected = []
    for key, points, variants in envelopes:
        dependent_variants = [
            variant
            for variant, rows in variants.items()
            if brute_force.any_bin_outside_envelope(rows)
        ]
        tested_count = sum(map(bool, variants.values()))
        counts = dict(
            points=len(points),
            variants_tested=tested_count,
            variants_dependent=len(dependent_variants),
        )
        expected.append(
            key
            | counts
            | dict(
                first_variant=next(iter(dependent_variants), None),
                dependent=bool(dependent_variants),
            )
        )
    assert_same_rows(dataset.result(dependence.spatial_dependence_test), expected)


def test_model_variogram_curves(dataset, envelopes):
    stored_models = dataset.table("stored_models")
    expected = [
        key
        | {name: row[name] for name in ("bin", "distance", "semivariance")}
        | dict(fit_date=model.fit_date, cov_model=model.cov_model)
        | dict(model_semivariance=model.tausq + model.sigmasq * (1 - rho))
        for key, _, variants in envelopes
        for model in filter(
            brute_force.usable, brute_force.get_field_models(stored_models, key)
        )
        for row in variants["v1"]
        for rho in brute_force.correlation(model, np.array([row["distance"]]))
    ]
    assert_same_rows(dataset.result(dependence.model_variogram_curves), expected)
