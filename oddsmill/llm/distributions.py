"""Probability distribution functions used by the statistical operators."""

from __future__ import annotations

import math


def chi_squared_sf(value: float, dof: int) -> float:
    """Return the chi-squared survival function, P(X > `value`)."""
    if value <= 0:
        return 1.0
    half, odd = value / 2, dof % 2
    powers = (k + odd / 2 for k in range(dof // 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, odd * math.erfc(math.sqrt(half)) + sum(terms))


def chi_squared_critical_value(alpha: float, dof: int) -> float:
    """Return the chi-squared critical value for the upper-tail probability `alpha`."""
    low, high = 0.0, 1.0
    while chi_squared_sf(high, dof) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_squared_sf(middle, dof) > alpha else (low, middle)
        )
    return high


def normal_two_sided_p_value(z_score: float) -> float:
    """Return the two-sided p-value of `z_score` under the standard normal distribution."""
    return math.erfc(abs(z_score) / math.sqrt(2))


def hypergeometric_lower_tail(hits: int, draws: int, marked: int, size: int) -> float:
    """Return P(X < `hits`) for `draws` draws from `size` items, of which `marked` are successes."""
    ways = (
        math.comb(marked, k) * math.comb(size - marked, draws - k) for k in range(hits)
    )
    return sum(ways) / math.comb(size, draws)
