"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRUNING_FRACTION = 1 / 3
_MIN_RULE_COVERAGE = 3


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: `feature > limit` if `above` is true, otherwise `feature <= limit`."""

    feature: str
    above: bool
    limit: float

    def holds(
        self, features: Mapping[str, np.ndarray] | Mapping[str, Column]
    ) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds and the label predicted for rows that match it."""

    thresholds: tuple[Threshold, ...]
    verdict: bool

    def holds(
        self, features: Mapping[str, np.ndarray] | Mapping[str, Column]
    ) -> np.ndarray | Column:
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule sets the prediction; `default` applies if none match."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression returning the `verdict` and the matching `rule` text (null for the default)."""
        case_expr = F.when(F.lit(False), None)
        for rule in self.rules:
            case_expr = case_expr.when(
                rule.holds(features), make_decision_struct(rule.verdict, str(rule))
            )
        return case_expr.otherwise(make_decision_struct(self.default, None))


def make_decision_struct(verdict: bool, rule: str | None) -> Column:
    """Build a literal struct in the output format of `DecisionList.decide`."""
    return F.struct(
        F.lit(verdict).alias("verdict"), F.lit(rule).cast("string").alias("rule")
    )


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_rules: int = 20,
    seed: int = 0,
) -> DecisionList:
    """Learn rules for the minority class one at a time, stopping when a rule fails on the held-out pruning set.

    The default prediction is the majority class, or true if the classes are tied or the input is empty.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered = np.ones(len(labels), bool)
    rng, rules = np.random.default_rng(seed), []
    while len(rules) < max_rules:
        pruning_mask = uncovered & (rng.random(len(labels)) < _PRUNING_FRACTION)
        thresholds = _grow_rule(features, is_target, uncovered & ~pruning_mask)
        if not thresholds:
            break
        shortest_first = (
            Rule(tuple(thresholds[: i + 1]), not default)
            for i in range(len(thresholds))
        )
        rule = max(
            shortest_first,
            key=lambda rule: _laplace_precision(
                is_target[pruning_mask & rule.holds(features)]
            ),
        )
        covered = uncovered & rule.holds(features)
        if (
            _laplace_precision(is_target[covered & pruning_mask]) <= 0.5
            or is_target[covered].sum() < _MIN_RULE_COVERAGE
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules), default)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, covered: np.ndarray
) -> Sequence[Threshold]:
    """Greedily add thresholds by information gain until only target rows are covered or no gain is positive."""
    thresholds = []
    while is_target[covered].any() and not is_target[covered].all():
        candidates = (
            _find_best_threshold(name, above, values[covered], is_target[covered])
            for name, values in features.items()
            for above in (True, False)
        )
        gain, threshold = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(features)
    return thresholds


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Threshold]:
    """Return the highest FOIL gain and its threshold, placed at the midpoint of two adjacent values."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_target[order])[:-1]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / np.arange(1, len(values)) / is_target.mean()
    )
    gains[np.isclose(values[:-1], values[1:], rtol=1e-12, atol=0)] = 0
    best_idx = gains.argmax()
    return float(gains[best_idx]), Threshold(
        feature, above, float(values[best_idx] + values[best_idx + 1]) / 2
    )


def _laplace_precision(is_correct: np.ndarray) -> float:
    """Return precision with Laplace smoothing, which discounts rules with low coverage."""
    return (is_correct.sum() + 1) / (len(is_correct) + 2)
