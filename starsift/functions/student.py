"""Student's t distribution."""

from __future__ import annotations

import math

import numpy as np

# Above this cap, quantiles change by less than 1e-6, which is below the numerical error of lgamma.
_MAX_DEGREES_OF_FREEDOM = 1e7
_NEWTON_STEPS = 50


def t_critical_value(confidence: float, degrees_of_freedom: float) -> float:
    """Return the two-sided critical t value for `confidence`, with `degrees_of_freedom` >= 1.

    Substituting t = sqrt(dof) * tan(angle) makes the density a power of cos(angle). Its integral
    is concave, so Newton's method converges monotonically from 0.
    """
    if not 0 < confidence < 1 or degrees_of_freedom < 1:
        raise ValueError(
            "the confidence must be between 0 and 1, and the degrees at least 1"
        )
    dof = min(degrees_of_freedom, _MAX_DEGREES_OF_FREEDOM)
    half_area = math.sqrt(math.pi) / 2
    half_area *= math.exp(math.lgamma(dof / 2) - math.lgamma((dof + 1) / 2))
    nodes, weights = np.polynomial.legendre.leggauss(96)
    angle = 0.0
    for _ in range(_NEWTON_STEPS):
        area = angle / 2 * weights @ np.cos(angle * (nodes + 1) / 2) ** (dof - 1)
        angle += (confidence * half_area - area) / math.cos(angle) ** (dof - 1)
    return math.sqrt(dof) * math.tan(angle)
