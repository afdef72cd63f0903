"""Reference implementations of the spatial calculations, sharing no code and few algorithms with the library."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd

TREND_TERM_COUNTS = {"cte": 1, "1st": 3, "2nd": 6}
FAMILIES_WITH_KAPPA = ("matern", "cauchy", "powered.exponential")
VARIANTS = {
    "v1": ("cte", False),
    "v3": ("1st", False),
    "v4": ("2nd", False),
    "v5": ("cte", True),
    "v5b": ("1st", True),
    "v5c": ("2nd", True),
}


def _matern(t: np.ndarray, kappa: float) -> np.ndarray:
    """Compute the Matern correlation, evaluating the Bessel function as the integral of exp(-t cosh u) cosh(kappa u)."""
    positive_t = np.where(t > 0, t, 1.0)
    if kappa > 20:
        return np.where(
            t > 0,
            _matern_large_kappa(positive_t.astype(np.longdouble), np.longdouble(kappa)),
            1.0,
        )
    step = 0.1
    bessel = np.exp(-positive_t) / 2
    for u in np.arange(step, math.asinh((kappa + 60) / positive_t.min()) + 1, step):
        bessel += np.exp(-positive_t * math.cosh(u)) * math.cosh(kappa * u)
    return np.where(
        t > 0,
        2 ** (1 - kappa) / math.gamma(kappa) * positive_t**kappa * bessel * step,
        1.0,
    )


def _matern_large_kappa(t: np.ndarray, kappa: np.longdouble) -> np.ndarray:
    """Compute the Matern correlation for large ``kappa`` by evaluating the Bessel integral around its peak.

    Works in log space and extended precision, using Stirling's series for the gamma function.
    """
    stirling_series = (
        1 / (12 * kappa)
        - 1 / (360 * kappa**3)
        + 1 / (1260 * kappa**5)
        - 1 / (1680 * kappa**7)
    )
    log_gamma = (
        (kappa - 0.5) * np.log(kappa)
        - kappa
        + math.log(2 * math.pi) / 2
        + stirling_series
    )
    peak = np.arcsinh(kappa / t)
    step = 0.4 / np.sqrt(np.hypot(kappa, t))
    nodes = (peak + step * i for i in range(-40, 41))
    return (
        step
        * sum(
            np.exp(kappa * (u + np.log(t / 2)) - t * np.cosh(u) - log_gamma)
            for u in nodes
        )
    ).astype(float)


def _gneiting(t: np.ndarray, _kappa: float) -> np.ndarray:
    u = 0.301187465825 * t
    return np.where(u < 1, (1 + 8 * u + 25 * u**2 + 32 * u**3) * (1 - u) ** 8, 0)


CORRELATION_FUNCTIONS = {
    "exponential": lambda t, k: np.exp(-t),
    "gaussian": lambda t, k: np.exp(-(t**2)),
    "powered.exponential": lambda t, k: np.exp(-(t**k)),
    "cauchy": lambda t, k: ((1 + t.astype(np.longdouble) ** 2) ** -k).astype(float),
    "matern": _matern,
    "spherical": lambda t, k: np.where(t < 1, 1 - 1.5 * t + 0.5 * t**3, 0),
    "circular": lambda t, k: 2
    / np.pi
    * (np.arccos(t.clip(max=1)) - t * np.sqrt(1 - t.clip(max=1) ** 2)),
    "cubic": lambda t, k: np.where(
        t < 1, 1 - 7 * t**2 + 8.75 * t**3 - 3.5 * t**5 + 0.75 * t**7, 0
    ),
    "wave": lambda t, k: np.divide(np.sin(t), t, out=np.ones_like(t), where=t > 0),
    "gneiting": _gneiting,
}


def correlation(model, distances: np.ndarray) -> np.ndarray:
    return (
        0 * distances
        if model.cov_model == "pure.nugget"
        else CORRELATION_FUNCTIONS[model.cov_model](distances / model.phi, model.kappa)
    )


def places(points: pd.DataFrame) -> np.ndarray:
    return np.column_stack([points.x, points.y])


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a[:, None] - b[None], axis=2)


def terms(
    trend: str, xy: np.ndarray, reference_xy: np.ndarray | None = None
) -> np.ndarray:
    """Build the trend design matrix, standardising the coordinates against ``reference_xy`` if given."""
    x, y = (
        xy
        if reference_xy is None
        else (xy - reference_xy.mean(axis=0)) / (reference_xy.std(axis=0).max() or 1)
    ).T
    return np.column_stack([np.ones(len(x)), x, y, x * x, y * y, x * y])[
        :, : TREND_TERM_COUNTS[trend]
    ]


def has_full_rank(trend: str, xy: np.ndarray) -> bool:
    """Check that the design matrix has full column rank, using Gaussian elimination in exact arithmetic."""
    rational_xy = [(Fraction(str(x)), Fraction(str(y))) for x, y in xy]
    rows = [
        [Fraction(1), x, y, x * x, y * y, x * y][: TREND_TERM_COUNTS[trend]]
        for x, y in rational_xy
    ]
    for column in range(TREND_TERM_COUNTS[trend]):
        pivot = next((row for row in rows if row[column]), None)
        if pivot is None:
            return False
        rows = [
            [a - b * row[column] / pivot[column] for a, b in zip(row, pivot)]
            for row in rows
            if row is not pivot
        ]
    return True


def usable(model) -> bool:
    if (
        model is None
        or model.trend not in TREND_TERM_COUNTS
        or model.cov_model not in [*CORRELATION_FUNCTIONS, "pure.nugget"]
    ):
        return False
    max_kappa = 2 if model.cov_model == "powered.exponential" else math.inf
    has_valid_kappa = (
        model.cov_model not in FAMILIES_WITH_KAPPA or 0 < model.kappa <= max_kappa
    )
    has_valid_range = model.phi > 0 or model.cov_model == "pure.nugget"
    return (
        has_valid_kappa
        and has_valid_range
        and min(model.sigmasq, model.tausq) >= 0
        and max(model.sigmasq, model.tausq) > 0
    )


def is_solvable(model, xy: np.ndarray) -> bool:
    return (
        usable(model)
        and has_full_rank(model.trend, xy)
        and (model.tausq > 0 or len(set(map(tuple, xy))) == len(xy))
    )


def covariance(model, xy: np.ndarray) -> np.ndarray:
    matrix = model.sigmasq * correlation(model, pairwise_distances(xy, xy))
    np.fill_diagonal(matrix, model.sigmasq + model.tausq)
    return matrix


def kriging_weights(
    model, xy: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kriging weights and error variances by solving the augmented system with Lagrange multipliers."""
    design = terms(model.trend, xy, xy)
    lhs = np.block(
        [[covariance(model, xy), design], [design.T, np.zeros((design.shape[1],) * 2)]]
    )
    rhs = np.vstack(
        [
            model.sigmasq * correlation(model, pairwise_distances(xy, targets)),
            terms(model.trend, targets, xy).T,
        ]
    )
    solution = np.linalg.solve(lhs, rhs)
    return solution[: len(xy)], (
        model.sigmasq + model.tausq - (solution * rhs).sum(axis=0)
    ).clip(min=0)


def krige(
    model, points: pd.DataFrame, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights, variance = kriging_weights(model, places(points), targets)
    return points.value.to_numpy() @ weights, variance


def leave_one_out(model, points: pd.DataFrame) -> list[dict]:
    results = []
    for index, point in points.iterrows():
        training_points = points.drop(index)
        if len(training_points) and is_solvable(model, places(training_points)):
            (predicted,), (variance,) = krige(
                model, training_points, np.array([[point.x, point.y]])
            )
            estimate = dict(predicted=predicted, variance=variance)
            results.append(
                dict(id_sensor=point.id_sensor, observed=point.value) | estimate
            )
    return results


def log_likelihoods(
    covariances: np.ndarray, trend: str, points: pd.DataFrame
) -> np.ndarray:
    """Compute the log-likelihood for each covariance matrix in a batch, using explicit generalised least squares."""
    design = terms(trend, places(points), places(points))
    values = (points.value - points.value.mean()).to_numpy()[:, None]
    precision = np.linalg.inv(covariances)
    residuals = values - design @ np.linalg.solve(
        design.T @ precision @ design, design.T @ precision @ values
    )
    quadratic_form = (residuals.mT @ precision @ residuals)[..., 0, 0]
    return (
        -(
            len(values) * math.log(2 * math.pi)
            + np.linalg.slogdet(covariances).logabsdet
            + quadratic_form
        )
        / 2
    )


def compute_log_likelihood(model, points: pd.DataFrame) -> float:
    return float(
        log_likelihoods(covariance(model, places(points)), model.trend, points)
    )


def count_parameters(model) -> int:
    return TREND_TERM_COUNTS[model.trend] + (
        1
        if model.cov_model == "pure.nugget"
        else 4 if model.cov_model in FAMILIES_WITH_KAPPA else 3
    )


def compute_residuals(trend: str, points: pd.DataFrame) -> np.ndarray | None:
    xy = places(points)
    values = points.value.to_numpy()
    if len(xy) <= TREND_TERM_COUNTS[trend] or not has_full_rank(trend, xy):
        return None
    residuals = (
        values - terms(trend, xy, xy) @ np.linalg.lstsq(terms(trend, xy, xy), values)[0]
    )
    return np.where(abs(residuals) < 1e-7, 0, residuals)


def variogram(points: pd.DataFrame, variant: str = "v1", runs: int = 0) -> list[dict]:
    trend, use_half_range = VARIANTS[variant]
    values = (
        points.value.to_numpy() if trend == "cte" else compute_residuals(trend, points)
    )
    distances = pairwise_distances(places(points), places(points))
    cutoff = (
        (points.x.abs().max() - points.x.abs().min()) / 2
        if use_half_range
        else math.inf
    )
    pairs = [
        pair
        for pair in itertools.combinations(range(len(points)), 2)
        if 0 < distances[pair] <= cutoff
    ]
    if values is None or not pairs:
        return []
    max_distance = max(distances[pair] for pair in pairs)
    bins = defaultdict(list)
    for pair in pairs:
        bins[max(1, math.ceil(13 * distances[pair] / max_distance - 1e-9))].append(pair)
    permutations = [values]
    for run in range(1, runs + 1):
        hashes = [
            hashlib.md5(f"9|{run}|{sensor}".encode()).hexdigest()
            for sensor in points.id_sensor
        ]
        permutations.append([value for _, value in sorted(zip(hashes, values))])
    values_by_point = np.transpose(permutations)
    rows = []
    for bin_number, bin_pairs in sorted(bins.items()):
        observed, *permuted = sum(
            (values_by_point[i] - values_by_point[j]) ** 2 / 2 for i, j in bin_pairs
        ) / len(bin_pairs)
        bounds = (
            dict(lower_bound=min(permuted), upper_bound=max(permuted)) if runs else {}
        )
        midpoint = (bin_number - 0.5) * max_distance / 13
        rows.append(
            dict(
                bin=bin_number,
                distance=midpoint,
                pairs=len(bin_pairs),
                semivariance=observed,
                **bounds,
            )
        )
    return rows


def any_bin_outside_envelope(bins: list[dict]) -> bool:
    def is_outside_envelope(
        semivariance: float, lower_bound: float, upper_bound: float, **_
    ) -> bool:
        tolerance = 1e-9 * (1 + semivariance)
        return not lower_bound - tolerance <= semivariance <= upper_bound + tolerance

    return any(is_outside_envelope(**row) for row in bins)


def score_start_grid(
    points: pd.DataFrame,
    bins: list[dict],
    grid_size: int,
    family: str,
    trend: str,
    kappa: float,
):
    """Score the grid of initial parameters by log-likelihood.

    Returns a table of ``sigmasq``, ``phi``, ``tausq`` and ``loglik``, or ``None`` if there is no positive nugget.
    """
    if not bins or bins[0]["semivariance"] < 1e-12:
        return None
    empirical = pd.DataFrame(bins)
    tausq = bins[0]["semivariance"]
    sills = np.linspace(
        empirical.semivariance.min(), empirical.semivariance.max(), grid_size
    )
    ranges = np.linspace(empirical.distance.min(), empirical.distance.max(), grid_size)
    correlations = CORRELATION_FUNCTIONS[family](
        pairwise_distances(places(points), places(points)) / ranges[:, None, None],
        kappa,
    )
    scores = log_likelihoods(
        sills[:, None, None, None] * correlations + tausq * np.eye(len(points)),
        trend,
        points,
    )
    return pd.DataFrame(
        dict(
            sigmasq=sills.repeat(grid_size),
            phi=np.tile(ranges, grid_size),
            tausq=tausq,
            loglik=scores.ravel(),
        )
    )


def group_points_by_field(
    located_stats: pd.DataFrame, *keys: str
) -> list[tuple[dict, pd.DataFrame]]:
    """Return a ``(key, points)`` pair for each field, with the points sorted by sensor ID."""
    metrics = located_stats.rename(
        columns={"mean_rssi": "signal", "mean_minutes": "time"}
    )
    points = metrics.melt(
        [*keys, "id_sensor", "x", "y"], ["signal", "time"], "metric"
    ).dropna(subset="value")
    groups = points.sort_values("id_sensor").groupby([*keys, "metric"])
    return [(dict(zip([*keys, "metric"], key)), group) for key, group in groups]


def get_field_models(stored_models: pd.DataFrame, key: dict) -> list:
    """Return the models for a field's site and metric, latest first."""
    field_models = stored_models[
        (stored_models.id_campaign == key["id_campaign"])
        & (stored_models.metric == key["metric"])
    ]
    return list(field_models.sort_values("fit_date", ascending=False).itertuples())


def get_latest_model(stored_models: pd.DataFrame, key: dict):
    return next(iter(get_field_models(stored_models, key)), None)


def predict_surfaces(
    fields: list,
    stored_models: pd.DataFrame,
    cells: pd.DataFrame,
    every_model: bool = False,
) -> pd.DataFrame:
    """Krige each field onto its site's grid cells using its latest model, or all its models if ``every_model`` is set.

    Each row also includes the model's fit date and covariance family, and the number of input points.
    """
    surfaces = []
    cells_by_site = dict(list(cells.groupby("id_campaign")))
    for key, points in fields:
        site_cells = cells_by_site.get(key["id_campaign"])
        for model in get_field_models(stored_models, key)[: None if every_model else 1]:
            if site_cells is not None and is_solvable(model, places(points)):
                prediction, variance = krige(model, points, places(site_cells))
                metadata = dict(
                    fit_date=model.fit_date,
                    cov_model=model.cov_model,
                    points=len(points),
                )
                surfaces.append(
                    site_cells.assign(
                        **key, **metadata, prediction=prediction, variance=variance
                    )
                )
    return pd.concat(surfaces, ignore_index=True)


def colour_classes(prediction: pd.Series) -> pd.Series:
    value_range = prediction.max() - prediction.min()
    classes = (
        0 * prediction
        if value_range < 1e-6
        else np.floor(100 * (prediction - prediction.min()) / value_range)
    )
    return classes.clip(upper=99).astype(int)
