"""Thresholds for exact set similarity and for its sketch-based estimates."""

from __future__ import annotations

import math
from fractions import Fraction

# Maximum false-negative probability of a sketch estimate for a pair that is exactly at the threshold.
MISS_PROBABILITY = 1e-9


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold's decimal form to a fraction, so that 4 of 5 meets 0.8 in integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(str(threshold)).limit_denominator(10**6)


def min_required_matches(n_samples: int, threshold: Fraction) -> int:
    """Return how many of ``n_samples`` random elements must match for a pair to pass the sketch filter.

    A pair exactly at ``threshold`` falls below this binomial cutoff with probability at most ``MISS_PROBABILITY``.
    """
    cdf = 0
    for n_matches in range(n_samples):
        cdf += (
            math.comb(n_samples, n_matches)
            * threshold**n_matches
            * (1 - threshold) ** (n_samples - n_matches)
        )
        if cdf > MISS_PROBABILITY:
            return n_matches
    return n_samples
