"""Vectorised transmitter localisation from received signal levels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

_GRID_SIZE = 10
_MIN_IMPROVEMENT = 1e-7
_MIN_STEP_METRES = 0.005
_SEARCH_DIRECTIONS = np.array(
    [[np.cos(angle), np.sin(angle)] for angle in np.arange(8) * np.pi / 4]
)


class PathLossFit:
    """Path loss fit for a batch of transmitters, each with ``counts`` consecutive entries in the sensor arrays.

    Free-space path loss is 20 dB per decade of distance, so at the true position all sensors imply the same
    power at one metre. The cost of a position is the sum of squared deviations of those implied powers.
    """

    def __init__(
        self,
        counts: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        level: np.ndarray,
        units_per_metre: np.ndarray,
    ):
        self._counts = counts
        self._x = x
        self._y = y
        self._level = level
        self._starts = np.cumsum(counts) - counts
        self._units_per_metre = units_per_metre
        self._to_square_metres = np.repeat(units_per_metre**-2.0, counts)

    def power_and_cost(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean implied power and the sum of squared deviations, given one position per transmitter."""
        dx = np.repeat(position[0], self._counts) - self._x
        dy = np.repeat(position[1], self._counts) - self._y
        implied_power = self._level + 10 * np.log10(
            np.maximum((dx * dx + dy * dy) * self._to_square_metres, 1)
        )
        power = np.add.reduceat(implied_power, self._starts) / self._counts
        return power, np.add.reduceat(
            (implied_power - np.repeat(power, self._counts)) ** 2, self._starts
        )

    def minimise(
        self,
        start: Sequence[np.ndarray],
        lower: Sequence[np.ndarray],
        upper: Sequence[np.ndarray],
    ):
        """Return ``x``, ``y``, power and cost from a bounded pattern search seeded by ``start`` and a grid search.

        A transmitter has converged when no step of a few millimetres reduces its cost.
        """
        lower, upper = np.array(lower), np.array(upper)
        spacing = (upper - lower) / (_GRID_SIZE - 1)
        nodes = (
            lower + spacing * np.array(index)[:, None]
            for index in np.ndindex(_GRID_SIZE, _GRID_SIZE)
        )
        best = self._cheapest(np.clip(start, lower, upper), nodes, lower, upper)
        step = spacing.max(axis=0) / 2
        while (active := step > _MIN_STEP_METRES * self._units_per_metre).any():
            current = best[:, active]
            neighbours = (
                current + direction[:, None] * step[active]
                for direction in _SEARCH_DIRECTIONS
            )
            best[:, active] = self._only(active)._cheapest(
                current, neighbours, lower[:, active], upper[:, active]
            )
            step[active] *= np.where(
                (best[:, active] != current).any(axis=0), 1.25, 0.4
            )
        return (*best, *self.power_and_cost(best))

    def _only(self, mask: np.ndarray) -> PathLossFit:
        sensor_mask = np.repeat(mask, self._counts)
        sensors = self._x[sensor_mask], self._y[sensor_mask], self._level[sensor_mask]
        return PathLossFit(self._counts[mask], *sensors, self._units_per_metre[mask])

    def _cheapest(
        self,
        initial: np.ndarray,
        candidates: Iterable[np.ndarray],
        lower: np.ndarray,
        upper: np.ndarray,
    ):
        """Return each transmitter's lowest-cost position among ``initial`` and the ``candidates`` clipped to bounds."""
        best, (_, best_cost) = initial.copy(), self.power_and_cost(initial)
        for candidate in candidates:
            candidate = np.clip(candidate, lower, upper)
            _, cost = self.power_and_cost(candidate)
            improved = cost < best_cost - _MIN_IMPROVEMENT
            np.copyto(best, candidate, where=improved)
            np.copyto(best_cost, cost, where=improved)
        return best
