"""Spatial correlation families, following Diggle and Ribeiro, *Model-based Geostatistics* (2007)."""

from __future__ import annotations

import math

import numpy as np

from floorglow.numerics.structs import SpatialModel

PURE_NUGGET = "pure.nugget"
GNEITING_SCALE = 0.301187465825

# For these values of kappa, the Matern correlation is exp(-t) times a polynomial in t (highest power first).
MATERN_POLYNOMIALS = {
    0.5: [1],
    1.5: [1, 1],
    2.5: [1 / 3, 1, 1],
    3.5: [1 / 15, 2 / 5, 1, 1],
}
CUBIC_POLYNOMIAL = [0.75, 0, -3.5, 0, 8.75, -7, 0, 1]
GNEITING_POLYNOMIAL = [32, 25, 8, 1]

_QUADRATURE_BLOCK = 1024


def _matern(t: np.ndarray, kappa: float) -> np.ndarray:
    """Compute the Matern correlation as a Gaussian scale mixture with a gamma-distributed squared range.

    The trapezoid rule over the logarithm of the squared range is accurate to about 1e-14 and needs no Bessel function.
    """
    if kappa in MATERN_POLYNOMIALS:
        return np.polyval(MATERN_POLYNOMIALS[kappa], t) * np.exp(-t)
    squares = np.ravel(t * t / 4)
    step = 0.25 / math.sqrt(1 + kappa / 8)
    spread = 9 * math.sqrt(kappa)
    if kappa > 100:
        # Compute the weights relative to the mode and normalise them, so they stay accurate for arbitrarily large kappa.
        offsets = np.arange(
            math.log1p(-spread / kappa), math.log1p((spread + 40) / kappa), step
        )
        weights = np.exp(kappa * (offsets - np.expm1(offsets)))
        nodes = offsets + math.log(kappa)
        weights = weights / weights.sum()
    else:
        min_square = squares[squares > 0].min(initial=1.0)
        start = max(math.log(min_square) - 3.7, (math.lgamma(kappa) - 37) / kappa)
        nodes = np.arange(start, math.log(kappa + spread + 40), step)
        weights = step * np.exp(kappa * nodes - np.exp(nodes) - math.lgamma(kappa))
    rho = np.empty_like(squares)
    rates = -np.exp(-nodes)
    buffer = np.empty((min(len(squares), _QUADRATURE_BLOCK), len(nodes)))
    for offset in range(0, len(squares), _QUADRATURE_BLOCK):
        block = slice(offset, offset + _QUADRATURE_BLOCK)
        terms = np.einsum(
            "i,j->ij", squares[block], rates, out=buffer[: len(rho[block])]
        )
        rho[block] = np.exp(np.maximum(terms, -50, out=terms), out=terms) @ weights
    return np.where(squares > 0, rho, 1.0).reshape(np.shape(t))


def _spherical(t: np.ndarray, _kappa: float) -> np.ndarray:
    t = np.minimum(t, 1)
    return 1 - t * (1.5 - 0.5 * t * t)


def _circular(t: np.ndarray, _kappa: float) -> np.ndarray:
    t = np.minimum(t, 1)
    return 1 - 2 * (t * np.sqrt(1 - t * t) + np.arcsin(t)) / np.pi


def _gneiting(t: np.ndarray, _kappa: float) -> np.ndarray:
    u = np.minimum(GNEITING_SCALE * t, 1)
    return np.polyval(GNEITING_POLYNOMIAL, u) * (1 - u) ** 8


# Correlation function of each family, given the scaled distance t = h / phi and the shape parameter kappa.
CORRELATIONS = {
    "matern": _matern,
    "exponential": lambda t, kappa: np.exp(-t),
    "gaussian": lambda t, kappa: np.exp(-t * t),
    "spherical": _spherical,
    "circular": _circular,
    "cubic": lambda t, kappa: np.polyval(CUBIC_POLYNOMIAL, np.minimum(t, 1)),
    "wave": lambda t, kappa: np.sinc(t / np.pi),
    "powered.exponential": lambda t, kappa: np.exp(-(t**kappa)),
    "cauchy": lambda t, kappa: np.exp(-kappa * np.log1p(t * t)),
    "gneiting": _gneiting,
}
FAMILIES = [*CORRELATIONS, PURE_NUGGET]
SHAPED_FAMILIES = ["matern", "powered.exponential", "cauchy"]


def correlation(model: SpatialModel, distance: np.ndarray) -> np.ndarray:
    """Return the correlation between two distinct observations ``distance`` apart. The model must be valid."""
    if model.cov_model == PURE_NUGGET:
        return np.zeros_like(distance)
    return CORRELATIONS[model.cov_model](distance / model.phi, model.kappa)


def distance_matrix(
    x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray
) -> np.ndarray:
    """Return the pairwise Euclidean distances between the first set of points (rows) and the second (columns)."""
    dx, dy = x1[:, None] - x2, y1[:, None] - y2
    return np.sqrt(dx * dx + dy * dy)
