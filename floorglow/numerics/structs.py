"""Protocols for the spatial operators' struct columns, as passed to Python code on the executors."""

from __future__ import annotations

from typing import Protocol

import numpy as np


class SensorLocations(Protocol):
    """A site's sensor IDs and coordinates as parallel arrays, sorted by sensor ID."""

    id_sensor: np.ndarray
    x: np.ndarray
    y: np.ndarray


class Points(SensorLocations, Protocol):
    """The points of a field: sensor locations with their observed values."""

    value: np.ndarray


class SpatialModel(Protocol):
    """A valid spatial model: trend, covariance family, partial sill, range, nugget and shape parameter."""

    trend: str
    cov_model: str
    sigmasq: float
    phi: float
    tausq: float
    kappa: float | None


class Grid(Protocol):
    """The axes of a site's grid and a row-major mask of the nodes within the floor outline."""

    xs: np.ndarray
    ys: np.ndarray
    covered: np.ndarray


class StartGrid(Protocol):
    """Initial values for a model fit: the partial sill and range grid axes, and the nugget."""

    sigmasq: np.ndarray
    phi: np.ndarray
    tausq: float
