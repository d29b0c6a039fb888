"""Probability helpers for tuning a randomised search to a target false negative rate."""

import math


def required_trials(success_prob: float, miss_prob: float) -> int:
    """Return the number of independent trials needed so that P(all fail) <= ``miss_prob``."""
    return (
        1
        if success_prob >= 1
        else math.ceil(math.log(miss_prob) / math.log1p(-success_prob))
    )


def binomial_lower_bound(trials: int, success_prob: float, miss_prob: float) -> int:
    """Return the largest k such that P(fewer than k successes) <= ``miss_prob``.

    The bound uses the binomial distribution and is conservative for sampling without replacement.
    """
    cdf = 0.0
    for k in range(trials):
        cdf += (
            math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        )
        if cdf > miss_prob:
            return k
    return trials
