"""Universal kriging equations for one set of sensor locations (Cressie, *Statistics for Spatial Data*, 1993)."""

from __future__ import annotations

import numpy as np

from floorglow.numerics.covariance import correlation, distance_matrix
from floorglow.numerics.structs import SpatialModel
from floorglow.numerics.trend import Trend


def factorise_covariance(covariance: np.ndarray) -> np.ndarray:
    """Return an invertible ``L`` with ``L @ L.T == covariance``, even if the matrix is numerically singular."""
    if not np.isfinite(covariance).all():
        raise np.linalg.LinAlgError("The covariance is not finite")
    try:
        return np.linalg.cholesky(covariance)
    except np.linalg.LinAlgError:
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        return eigenvectors * np.sqrt(
            np.maximum(eigenvalues, np.abs(eigenvalues).max() * 1e-15)
        )


def weighted(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one weighted average per column of weights. Columns must sum to 1; constant input is preserved exactly."""
    return values[0] + (values - values[0]) @ weights


class KrigingSystem:
    """Kriging equations for a model and sensor locations, factorised once and reused for any values and targets.

    Values and trend terms are whitened (multiplied by the inverse square root of the covariance), which reduces
    generalised least squares to ordinary least squares.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, model: SpatialModel, trend: Trend):
        self._x = x
        self._y = y
        self._model = model
        self._trend = trend
        self._root = factorise_covariance(
            self._covariance_with(x, y) + self._own_variance() * np.eye(len(x))
        )
        self._whiten = np.linalg.inv(self._root)
        self._basis, r_factor = np.linalg.qr(self._whiten @ trend.terms)
        self._to_coefficients = np.linalg.inv(r_factor)

    @classmethod
    def if_suited(
        cls, x: np.ndarray, y: np.ndarray, model: SpatialModel | None
    ) -> KrigingSystem | None:
        """Build the system, or return ``None`` if the trend is rank-deficient or locations repeat with no nugget."""
        if (
            model is None
            or len(x) == 0
            or (model.tausq == 0 and len(np.unique(x + 1j * y)) < len(x))
        ):
            return None
        trend = Trend(model.trend, x, y)
        try:
            return cls(x, y, model, trend) if trend.is_independent() else None
        except np.linalg.LinAlgError:
            # Extreme parameters can overflow the covariance. Skip this model so that other maps still complete.
            return None

    def _covariance_with(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return self._model.sigmasq * correlation(
            self._model, distance_matrix(self._x, self._y, x, y)
        )

    def _own_variance(self) -> float:
        """Return the uncorrelated variance, which is not shared even between observations at the same location."""
        return self._model.tausq + self._model.sigmasq * (
            1 - correlation(self._model, np.zeros(1))[0]
        )

    def _loadings(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitened sensor-target covariance and the trend correction, with one column per target."""
        cross_cov = self._whiten @ self._covariance_with(x, y)
        return (
            cross_cov,
            (self._trend.terms_at(x, y) @ self._to_coefficients).T
            - self._basis.T @ cross_cov,
        )

    def weights(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the kriging weights (sensors by targets) and the error variance of a new observation per target."""
        cross_cov, correction = self._loadings(x, y)
        variance = (
            self._model.sigmasq
            + self._model.tausq
            - (cross_cov**2).sum(axis=0)
            + (correction**2).sum(axis=0)
        )
        return self._whiten.T @ (cross_cov + self._basis @ correction), np.maximum(
            variance, 0
        )

    def predict(
        self, values: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prediction and its error variance at each target location."""
        weights, variance = self.weights(x, y)
        return weighted(values, weights), variance

    def error_covariance(
        self, x: np.ndarray, y: np.ndarray, target_correlation: np.ndarray
    ) -> np.ndarray:
        """Return the covariance of the prediction errors, given the model's correlation between the targets."""
        cross_cov, correction = self._loadings(x, y)
        covariance = np.vstack([correction, -cross_cov]).T @ np.vstack(
            [correction, cross_cov]
        )
        covariance += self._model.sigmasq * target_correlation
        covariance[np.diag_indices(len(x))] += self._own_variance()
        return covariance

    def coefficients(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum-likelihood trend coefficients in floor plan coordinates."""
        return self._trend.in_plan_units(
            self._to_coefficients @ (self._basis.T @ (self._whiten @ values))
        )

    def log_likelihood(self, values: np.ndarray) -> float:
        """Return the Gaussian log-likelihood of the values at the maximum-likelihood trend coefficients."""
        whitened = self._whiten @ (values - values[0])
        residuals = whitened - self._basis @ (whitened @ self._basis)
        return (
            -(len(values) * np.log(2 * np.pi) + residuals @ residuals) / 2
            - np.linalg.slogdet(self._root).logabsdet
        )

    def leave_one_out(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return leave-one-out predictions and variances without refitting (Dubrule, 1983).

        Both are NaN for a location whose removal makes the trend nearly rank-deficient.
        """
        detrended = self._whiten - self._basis @ (self._basis.T @ self._whiten)
        precision = (detrended**2).sum(axis=0)
        variance = 1 / np.where(
            precision > 1e-6 * (self._whiten**2).sum(axis=0), precision, np.nan
        )
        return (
            values - variance * (detrended.T @ (detrended @ (values - values[0]))),
            variance,
        )
