"""Sparse rule ensembles (Friedman and Popescu, RuleFit, 2008).

Shallow boosted trees generate candidate rules: each root-to-node path is a conjunction of threshold
conditions. Logistic regression with a lasso penalty selects a small subset. The resulting model
prints as a list of rules and evaluates as a single Spark column expression.
"""

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_THRESHOLDS_PER_FEATURE = 64
_MIN_LEAF_ROWS = 3
_SHRINKAGE = 0.1
_LASSO_STEPS = 500


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold condition on a single feature."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features):
        """Evaluate the condition on NumPy arrays keyed by feature name, or on a struct column."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]
Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))


def fit_rules(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. A higher ``penalty`` selects fewer rules.

    If no rule separates the classes, the model predicts the smoothed label mean, which is 0.5 for
    an empty training set.
    """
    n_positive = int(labels.sum())
    prior = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
    candidates = (
        _generate_boosted_rules(features, labels, prior, n_trees, max_depth, seed)
        if 0 < n_positive < len(labels)
        else []
    )
    # Deduplicate rules that cover the same rows, keeping the shortest.
    longest_first = sorted(
        set(candidates), key=lambda rule: (len(rule), rule), reverse=True
    )
    rules_by_coverage = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in longest_first
    }
    rules = list(rules_by_coverage.values())
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.array(
        [_evaluate_rule(rule, features) for rule in rules], np.float32
    )
    intercept, weights = _lasso_logistic(
        rule_matrix, labels.astype(np.float32), prior, penalty
    )
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def _generate_boosted_rules(
    features: Features,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield rules from boosted trees, each fitted on a random half of the rows and features."""
    rng = np.random.default_rng(seed)
    bin_edges = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(bin_edges[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)

    def grow_tree(
        path: Rule, rows: np.ndarray, names: list[str], residuals: np.ndarray
    ) -> list[Rule]:
        if len(path) == max_depth or len(rows) < 2 * _MIN_LEAF_ROWS:
            return [path]
        gain, split_bin, name = max(
            (*_find_best_split(bins[n][rows], residuals[rows]), n) for n in names
        )
        if gain < 1e-9:
            return [path]
        values = features[name][rows]
        is_above = bins[name][rows] > split_bin
        threshold = float(values[~is_above].max() + values[is_above].min()) / 2
        return [
            *grow_tree(
                (*path, Condition(name, False, threshold)),
                rows[~is_above],
                names,
                residuals,
            ),
            *grow_tree(
                (*path, Condition(name, True, threshold)),
                rows[is_above],
                names,
                residuals,
            ),
        ]

    for _ in range(n_trees):
        probabilities = _logistic(log_odds)
        residuals = labels - probabilities
        rows = np.flatnonzero(rng.random(len(labels)) < 0.5)
        names = rng.permutation(list(features))[: math.ceil(len(features) / 2)].tolist()
        for path in filter(None, grow_tree((), rows, names, residuals)):
            in_leaf = _evaluate_rule(path, features)
            hessian = (probabilities[in_leaf] * (1 - probabilities[in_leaf])).sum()
            log_odds[in_leaf] += _SHRINKAGE * residuals[in_leaf].sum() / (hessian + 1)
            yield from (
                _path_to_rule(path[:length]) for length in range(1, len(path) + 1)
            )


def _path_to_rule(path: Rule) -> Rule:
    """Return a path's conditions sorted, dropping those implied by a deeper, stricter one."""
    return tuple(sorted({(cond.feature, cond.above): cond for cond in path}.values()))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantile thresholds, plus evenly spaced ones to cover gaps between clusters."""
    levels = np.linspace(0, 1, _THRESHOLDS_PER_FEATURE)
    return np.union1d(
        np.quantile(values, levels), values.min() + levels * np.ptp(values)
    )


def _find_best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """Return the best split's reduction in squared error and the last bin on its left side."""
    left_counts = np.cumsum(np.bincount(bins))
    right_counts = len(bins) - left_counts
    left_sums = np.cumsum(np.bincount(bins, residuals - residuals.mean()))
    gains = left_sums**2 * len(bins) / np.maximum(left_counts * right_counts, 1)
    gains[np.minimum(left_counts, right_counts) < _MIN_LEAF_ROWS] = 0
    return gains.max(), gains.argmax()


def _lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise mean log-loss plus ``penalty`` times the L1 norm of the weights, using FISTA."""
    means = rule_matrix.mean(axis=1)
    design = np.vstack([np.ones_like(labels), rule_matrix])
    design[1:] -= means[:, None]
    step_size = 4 * len(labels) / np.linalg.eigvalsh(design @ design.T)[-1]
    weights = lookahead = np.array([prior] + [0] * len(rule_matrix), np.float32)
    for step in range(_LASSO_STEPS):
        updated = lookahead - step_size * (
            design @ (_logistic(lookahead @ design) - labels)
        ) / len(labels)
        updated[1:] -= np.clip(updated[1:], -step_size * penalty, step_size * penalty)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return float(weights[0] - weights[1:] @ means), weights[1:]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
