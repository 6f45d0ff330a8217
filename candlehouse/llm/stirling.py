"""Logarithms of generalised Stirling numbers: the total weight of all seatings of n customers at t tables.

The recurrence costs O(n^2). With discount d, S(n, t) also equals (n - 1)! / (t - 1)! times the coefficient of z^(n - 1)
in F^(t - 1) F', where F = (1 - (1 - z)^d) / d. Cauchy's integral formula gives that coefficient in constant time.
"""

import math

import numpy as np

# The integral is accurate to six digits up to this discount. Closer to one, the integrand decays too slowly.
MAX_DISCOUNT = 0.95

# Used in place of a zero discount, where the formulas are defined only as a limit.
_MIN_DISCOUNT = 1e-12

# The contour is a hyperbola through the saddle point. These are the nodes of the trapezoid rule on its upper half.
_STEP, _LEAN = 0.15, 0.45
_QUADRATURE_NODES = _STEP * (np.arange(44) + 0.5)


def log_stirling_table(discount: float, max_customers: int) -> np.ndarray:
    """Build a lookup table with ``log S(n, t)`` at ``[n, t]``, for n up to ``max_customers``."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[1, 1] = 0
    for n in range(1, max_customers):
        existing_table_term = table[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        table[n + 1, 1 : n + 2] = np.logaddexp(
            table[n, : n + 1], np.append(existing_table_term, -np.inf)
        )
    return table


def log_scaled_stirling(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Compute ``log(S(n, t) / (n - 1)!)`` for 1 <= t <= n."""
    d = max(discount, _MIN_DISCOUNT)
    n = customers[:, None].astype(float)
    t_minus_1 = tables[:, None] - 1.0
    logit = np.zeros_like(n)
    for iteration in range(32):
        log_z = -np.logaddexp(0, -logit)
        log_u = -np.logaddexp(0, logit)
        rate = d / np.expm1(-d * log_u)
        logit = logit + np.copysign(
            2.0 ** (5 - iteration), n - np.exp(logit) * (t_minus_1 * rate + 1 - d)
        )
    z, u = np.exp(log_z), np.exp(log_u)
    curvature = n * (u / z) ** 2 + t_minus_1 * rate * (1 - d - rate) + 1 - d
    width = u / np.sqrt(np.maximum(curvature, 0.15))

    def log_integrand(shift: np.ndarray) -> np.ndarray:
        """Return the log integrand at ``z + shift`` minus its value at the saddle point ``z``."""
        delta_log_u = _log1p(-shift / u)
        return (
            t_minus_1 * _log1p(-rate / d * np.expm1(d * delta_log_u))
            + (d - 1) * delta_log_u
            - n * _log1p(shift / z)
        )

    left, right = (
        log_integrand(width * (3j + 3 * slope)).real for slope in (-_LEAN, _LEAN)
    )
    slope = np.where(left < right, -_LEAN, _LEAN)
    contour = 1j * np.sinh(_QUADRATURE_NODES) + slope * (np.cosh(_QUADRATURE_NODES) - 1)
    derivative = 1j * np.cosh(_QUADRATURE_NODES) + slope * np.sinh(_QUADRATURE_NODES)
    integral = (
        (np.exp(log_integrand(width * contour)) * derivative).imag.sum(
            axis=1, keepdims=True
        )
        * width
        * _STEP
        / np.pi
    )
    log_at_saddle = (
        t_minus_1 * np.log(-np.expm1(d * log_u) / d) + (d - 1) * log_u - n * log_z
    )
    return (log_at_saddle + np.log(integral))[:, 0] - log_rising_factorial(
        np.ones(len(tables)), 1, tables - 1
    )


def log_rising_factorial(
    first: np.ndarray, step: float, n_factors: np.ndarray
) -> np.ndarray:
    """Compute ``log(first * (first + step) * ...)``, accurately even when ``first`` is much larger than ``step``."""
    start = first / max(step, _MIN_DISCOUNT)
    leading_term = n_factors * (np.log(first) - 1) + (
        start + n_factors - 0.5
    ) * np.log1p(n_factors / start)
    return (
        leading_term
        + _stirling_correction(start + n_factors)
        - _stirling_correction(start)
    )


def _stirling_correction(values: np.ndarray) -> np.ndarray:
    """Return the difference between the log-gamma function and Stirling's approximation."""
    correction = 1 / (12 * values) - 1 / (360 * values**3)
    is_small = values < 30
    correction[is_small] = [
        math.lgamma(x) - (x - 0.5) * math.log(x) + x - 0.5 * math.log(math.tau)
        for x in values[is_small]
    ]
    return correction


def _log1p(values: np.ndarray) -> np.ndarray:
    """Compute complex ``log(1 + x)``. ``np.log1p`` loses precision when the real part of the result is small."""
    real, imaginary = values.real, values.imag
    return 0.5 * np.log1p(real * (2 + real) + imaginary**2) + 1j * np.arctan2(
        imaginary, 1 + real
    )
