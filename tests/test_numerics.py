"""Property tests for the per-field numerical routines. These tests do not require Spark."""

from __future__ import annotations

import itertools
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorglow.numerics.covariance import CORRELATIONS
from floorglow.numerics.kriging import KrigingSystem
from floorglow.numerics.path_loss import PathLossFit
from floorglow.numerics.trend import TERM_COUNTS
from tests.support import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

models = st.builds(
    SimpleNamespace,
    trend=st.sampled_from(list(TERM_COUNTS)),
    cov_model=st.sampled_from([*CORRELATIONS, "pure.nugget"]),
    sigmasq=st.floats(0, 50),
    phi=st.floats(0.5, 20),
    tausq=st.floats(0.1, 5),
    kappa=st.floats(0.1, 2),
)


def make_random_field(seed: int, count: int = 12) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    x, y = rng.uniform(0, 20, (2, count))
    return pd.DataFrame(
        dict(
            x=x,
            y=y,
            value=-60 + 4 * np.sin(x / 3) + 3 * np.cos(y / 4) + rng.normal(size=count),
        )
    )


def columns(points: pd.DataFrame) -> np.ndarray:
    return points[["x", "y", "value"]].to_numpy().T


@deterministic_settings
@given(st.floats(0.05, 20) | st.sampled_from([0.5, 1.0, 1.5, 2.5, 3.5, 4.0]))
def test_matern_matches_bessel_form(kappa):
    t = np.append(0, np.geomspace(1e-4, 200, 60))
    assert (
        abs(
            CORRELATIONS["matern"](t, kappa)
            - brute_force.CORRELATION_FUNCTIONS["matern"](t, kappa)
        ).max()
        < 1e-11
    )


@deterministic_settings
@given(
    models, st.integers(0, 99), st.floats(-1e3, 1e3), st.sampled_from([1, 67.4, 100])
)
def test_kriging_preserves_value_shift_and_is_invariant_to_units_and_origin(
    model, seed, shift, scale
):
    (x, y, values), (tx, ty, _) = columns(make_random_field(seed)), columns(
        make_random_field(seed + 1)
    )
    prediction, variance = KrigingSystem.if_suited(x, y, model).predict(values, tx, ty)
    scaled_model = SimpleNamespace(**vars(model) | dict(phi=model.phi * scale))
    transformed_system = KrigingSystem.if_suited(
        x * scale + 5000, y * scale - 900, scaled_model
    )
    new_prediction, new_variance = transformed_system.predict(
        values + shift, tx * scale + 5000, ty * scale - 900
    )
    np.testing.assert_allclose(new_prediction, prediction + shift, atol=1e-6)
    np.testing.assert_allclose(new_variance, variance, rtol=1e-6)
    assert (variance >= model.tausq * (1 - 1e-9)).all()


@deterministic_settings
@given(models, st.integers(0, 99))
def test_recovers_coefficients_from_pure_trend_field(model, seed):
    points = make_random_field(seed).assign(x=lambda df: df.x + 100)
    beta = np.array([-60, 0.5, -0.25, 0.01, -0.02, 0.03])[: TERM_COUNTS[model.trend]]
    values = brute_force.terms(model.trend, brute_force.places(points)) @ beta
    system = KrigingSystem.if_suited(*columns(points)[:2], model)
    np.testing.assert_allclose(system.coefficients(values), beta, atol=1e-6)


def test_zero_nugget_interpolates_sensor_values_exactly():
    x, y, values = columns(make_random_field(0))
    model = SimpleNamespace(
        trend="1st", cov_model="spherical", sigmasq=9.0, phi=12.0, tausq=0.0, kappa=None
    )
    prediction, variance = KrigingSystem.if_suited(x, y, model).predict(values, x, y)
    np.testing.assert_allclose([prediction, variance], [values, 0 * values], atol=1e-9)


def test_numerically_singular_model_returns_finite_values():
    x, y, values = columns(make_random_field(0, count=30))
    model = SimpleNamespace(
        trend="cte", cov_model="gaussian", sigmasq=9.0, phi=500.0, tausq=0.0, kappa=None
    )
    assert np.isfinite(
        KrigingSystem.if_suited(x, y, model).predict(values, x + 1, y)
    ).all()


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_overflowing_model_is_rejected():
    x, y, _ = columns(make_random_field(0))
    model = SimpleNamespace(
        trend="cte", cov_model="wave", sigmasq=1.0, phi=1e-320, tausq=1.0, kappa=None
    )
    assert KrigingSystem.if_suited(x, y, model) is None


@pytest.mark.parametrize("kappa", [101, 1e4, 1e7])
def test_matern_converges_to_gaussian_for_large_kappa(kappa):
    t = np.linspace(0, 3, 20)
    assert abs(
        CORRELATIONS["matern"](2 * np.sqrt(kappa) * t, kappa) - np.exp(-t * t)
    ).max() < max(1 / kappa, 1e-6)


def test_path_loss_fit_locates_transmitters_in_free_space():
    sensor_x = np.array([0.0, 1000, 0, 1000, 400])
    sensor_y = np.array([0.0, 0, 800, 800, 300])
    true_xy = np.random.default_rng(5).uniform([100, 450], [900, 700], (50, 2))
    rssi = -40 - 20 * np.log10(
        np.hypot(true_xy[:, :1] - sensor_x, true_xy[:, 1:] - sensor_y) / 100
    )
    fit = PathLossFit(
        np.full(50, 5),
        np.tile(sensor_x, 50),
        np.tile(sensor_y, 50),
        rssi.ravel(),
        np.full(50, 100.0),
    )
    lower = np.zeros((2, 50))
    upper = np.tile([[1000.0], [800.0]], 50)
    x, y, power, _ = fit.minimise(upper / 2, lower, upper)
    np.testing.assert_allclose(np.column_stack([x, y]), true_xy, atol=2)
    np.testing.assert_allclose(power, -40, atol=0.02)
