"""Column expressions for closed-form spatial correlation functions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    exp,
    least,
    lit,
    log1p,
    sin,
    sqrt,
    try_divide,
    when,
)

from floorglow.numerics.covariance import (
    CUBIC_POLYNOMIAL,
    GNEITING_POLYNOMIAL,
    GNEITING_SCALE,
    MATERN_POLYNOMIALS,
    PURE_NUGGET,
)


def _evaluate_polynomial(coefficients: Sequence[float], t: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * t + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )


def has_closed_form(model: Column) -> Column:
    """Return whether :func:`closed_form_correlation` supports a valid model. Only Matern is limited, by ``kappa``."""
    return (model["cov_model"] != "matern") | model["kappa"].isin(*MATERN_POLYNOMIALS)


def closed_form_correlation(model: Column, distance: Column) -> Column:
    """Return a valid model's correlation for distinct observations ``distance`` apart; null without a closed form."""
    t = try_divide(distance, model["phi"])
    kappa = model["kappa"]
    t_clamped = least(t, lit(1.0))
    t_gneiting = least(GNEITING_SCALE * t, lit(1.0))
    matern_cases = [
        when(kappa == shape, _evaluate_polynomial(coeffs, t))
        for shape, coeffs in MATERN_POLYNOMIALS.items()
    ]
    correlation_by_family = {
        "matern": coalesce(*matern_cases) * exp(-t),
        "exponential": exp(-t),
        "gaussian": exp(-t * t),
        "spherical": 1 - t_clamped * (1.5 - 0.5 * t_clamped * t_clamped),
        "circular": 1
        - 2 * (t_clamped * sqrt(1 - t_clamped * t_clamped) + asin(t_clamped)) / math.pi,
        "cubic": _evaluate_polynomial(CUBIC_POLYNOMIAL, t_clamped),
        "wave": coalesce(try_divide(sin(t), t), lit(1.0)),
        "powered.exponential": exp(-(t**kappa)),
        "cauchy": exp(-kappa * log1p(t * t)),
        "gneiting": _evaluate_polynomial(GNEITING_POLYNOMIAL, t_gneiting)
        * (1 - t_gneiting) ** 8,
        PURE_NUGGET: lit(0.0),
    }
    return coalesce(
        *(
            when(model["cov_model"] == family, rho)
            for family, rho in correlation_by_family.items()
        )
    )
