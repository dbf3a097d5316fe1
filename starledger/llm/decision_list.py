"""Ordered threshold rules, learnt by sequential covering with reduced-error pruning (Cohen, 1995).

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
remaining third. The rules target examples with a false label; everything else is accepted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule's margin (correct minus incorrect predictions) must be at least _MIN_MARGIN, and at least
# _MIN_Z_SCORE standard deviations above chance.
_MIN_MARGIN = 2
_MIN_Z_SCORE = 1.4
_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction, with coverage and error counts over examples that no earlier rule covers."""

    conditions: tuple[Condition, ...]
    covered: int
    errors: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a ``CASE`` expression for the text of the first matching rule, or null if none."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicates = (
                condition.holds(F.col(condition.feature))
                for condition in rule.conditions
            )
            case_expr = case_expr.when(reduce(and_, predicates), str(rule))
        return case_expr

    def __str__(self) -> str:
        lines = [
            f"reject if {r}  -- {r.covered} examples, {r.errors} wrong"
            for r in self.rules
        ]
        return "\n".join([*lines, "otherwise keep"])


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the shortest decimal in the middle half of the interval from ``low`` to ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _find_best_condition(
    examples: dict[str, np.ndarray], is_negative: np.ndarray, indices: np.ndarray
) -> Condition | None:
    """Find the condition with the highest information gain, breaking ties by the widest gap."""
    negatives = is_negative[indices]
    size = len(indices)
    best_condition, best_score = None, (1e-9, 0.0)
    for feature, values in examples.items():
        order = np.argsort(values[indices], kind="stable")
        sorted_values = values[indices[order]]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        negatives_below = np.cumsum(negatives[order])[splits]
        sides = (
            (False, negatives_below, splits + 1),
            (True, negatives.sum() - negatives_below, size - splits - 1),
        )
        for above, hits, covered in sides if len(splits) else ():
            gains = hits * np.log2(np.maximum(hits, 1) / covered / negatives.mean())
            low, high = sorted_values[splits[gains.argmax()] :][:2]
            score = (
                round(gains.max(), 9),
                (high - low) / (sorted_values[-1] - sorted_values[0]),
            )
            if score > best_score:
                best_condition = Condition(
                    feature, above, _rounded_midpoint(float(low), float(high))
                )
                best_score = score
    return best_condition


def _grow_rule(
    examples: dict[str, np.ndarray], is_negative: np.ndarray, indices: np.ndarray
) -> list[Condition]:
    """Add conditions until only negative examples are covered or no condition yields a gain."""
    conditions = []
    while is_negative[indices].any() and (
        condition := _find_best_condition(examples, is_negative, indices)
    ):
        conditions.append(condition)
        indices = indices[condition.holds(examples[condition.feature][indices])]
    return conditions


def _prefix_coverage(
    conditions: Sequence[Condition],
    examples: dict[str, np.ndarray],
    indices: np.ndarray,
) -> np.ndarray:
    """Return a coverage mask over ``indices`` for each prefix of ``conditions``."""
    masks = [
        condition.holds(examples[condition.feature][indices])
        for condition in conditions
    ]
    return np.logical_and.accumulate(masks)


def _drop_redundant_conditions(
    conditions: Sequence[Condition],
) -> tuple[Condition, ...]:
    """Keep only the last, and therefore strictest, condition per feature and direction."""
    return tuple({(c.feature, c.above): c for c in conditions}.values())


def fit_decision_list(
    examples: dict[str, np.ndarray], labels: np.ndarray
) -> DecisionList:
    """Fit a decision list to named feature arrays. The rows must be in random order.

    Training stops at the first rule that fails validation on its pruning set or is not
    statistically significant, so random or constant labels produce no rules.
    """
    is_negative, rules = ~labels, []
    indices = np.arange(len(labels))
    while True:
        # Stratify by label, so that even a few negative examples are split 2:1.
        indices = indices[np.argsort(labels[indices], kind="stable")]
        pruning_mask = np.arange(len(indices)) % _PRUNING_STRIDE == _PRUNING_STRIDE - 1
        conditions = _grow_rule(examples, is_negative, indices[~pruning_mask])
        if not conditions:
            break
        coverage = _prefix_coverage(conditions, examples, indices)
        votes = np.where(is_negative[indices], 1, -1)
        pruning_margins = coverage[:, pruning_mask] @ votes[pruning_mask]
        best_index = pruning_margins.argmax()
        covered = coverage[best_index]
        support = int(covered.sum())
        margin = int(votes[covered].sum())
        is_validated = pruning_margins[best_index] > 0 or (
            pruning_margins[best_index] == 0 and len(conditions) == 1
        )
        if not is_validated or margin < max(_MIN_MARGIN, _MIN_Z_SCORE * support**0.5):
            break
        rules.append(
            Rule(
                _drop_redundant_conditions(conditions[: best_index + 1]),
                support,
                (support - margin) // 2,
            )
        )
        indices = indices[~covered]
    return DecisionList(tuple(rules))
