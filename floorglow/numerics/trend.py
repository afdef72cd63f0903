"""Polynomial trend surfaces."""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Number of terms per trend, taken in order from 1, x, y, x^2, y^2, xy.
TERM_COUNTS = {"cte": 1, "1st": 3, "2nd": 6}
NEGLIGIBLE_RESIDUAL = 1e-7

_RANK_TOLERANCE = 1e-9


def _centre_and_scale(values: np.ndarray) -> tuple[float, float]:
    low, high = values.min(), values.max()
    return (low + high) / 2, (high - low) / 2 or 1.0


class Trend:
    """A polynomial trend. Coordinates are scaled to [-1, 1], so floor plans in pixels and metres behave the same."""

    def __init__(self, name: str, x: np.ndarray, y: np.ndarray):
        self.size = TERM_COUNTS[name]
        self._x0, self._x_scale = _centre_and_scale(x)
        self._y0, self._y_scale = _centre_and_scale(y)
        self.terms = self.terms_at(x, y)

    def terms_at(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the design matrix, with one row per location."""
        if self.size == 1:
            return np.ones((len(x), 1))
        u = (x - self._x0) / self._x_scale
        v = (y - self._y0) / self._y_scale
        return np.column_stack(
            [np.ones_like(u), u, v, u * u, v * v, u * v][: self.size]
        )

    def is_independent(self) -> bool:
        """Return whether the design matrix has full column rank. Collinear sensors cannot determine a plane."""
        return (
            self.size == 1
            or np.linalg.matrix_rank(self.terms, rtol=_RANK_TOLERANCE) == self.size
        )

    @cached_property
    def _basis(self) -> np.ndarray | None:
        return (
            np.linalg.qr(self.terms).Q
            if len(self.terms) > self.size and self.is_independent()
            else None
        )

    def residuals(self, values: np.ndarray) -> np.ndarray | None:
        """Return the least-squares residuals, or ``None`` unless the fit is overdetermined and has full rank."""
        centred = values - values[0]
        return (
            None
            if self._basis is None
            else centred - self._basis @ (centred @ self._basis)
        )

    def in_plan_units(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert coefficients from scaled coordinates to floor plan coordinates."""
        x0 = self._x0
        y0 = self._y0
        sx = self._x_scale
        sy = self._y_scale
        c, cx, cy, cxx, cyy, cxy = np.pad(coefficients, (0, 6 - self.size)) / [
            1,
            sx,
            sy,
            sx * sx,
            sy * sy,
            sx * sy,
        ]
        intercept = (
            c - cx * x0 - cy * y0 + cxx * x0 * x0 + cyy * y0 * y0 + cxy * x0 * y0
        )
        slopes = [cx - 2 * cxx * x0 - cxy * y0, cy - 2 * cyy * y0 - cxy * x0]
        return np.array([intercept, *slopes, cxx, cyy, cxy][: self.size])


def zero_negligible_residuals(residuals: np.ndarray) -> np.ndarray:
    """Set residuals within floating-point tolerance of zero to 0."""
    return np.where(np.abs(residuals) < NEGLIGIBLE_RESIDUAL, 0.0, residuals)
