"""Exact binomial tail probabilities and confidence bounds."""

import math


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return P(X <= ``successes``), summing only the terms significant at double precision."""
    if successes < 0:
        return 0.0
    if successes >= trials or probability <= 0:
        return 1.0
    if probability >= 1:
        return 0.0
    if successes > trials * probability:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - probability)
    failures = trials - successes
    log_comb = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    term = math.exp(
        log_comb
        + successes * math.log(probability)
        + failures * math.log1p(-probability)
    )
    total = 0.0
    while total + term > total:
        total += term
        term *= successes / (trials - successes + 1) * (1 - probability) / probability
        successes -= 1
    return min(total, 1.0)


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        is_below_bound = binomial_cdf(successes, trials, middle) > alpha
        low, high = (middle, high) if is_below_bound else (low, middle)
    return high
