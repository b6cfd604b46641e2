"""Learn an ordered list of threshold rules by sequential covering (Cohen 1995).

Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the
other third. The list is compiled into a single Spark CASE expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.functions.columns import first_match


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, statistics: Mapping[str, T]) -> T:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds[T: (Column, np.ndarray)](self, statistics: Mapping[str, T]) -> T:
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string, or null if no rule matches."""
    if not rules:
        return F.lit(None).cast("string")
    return first_match((rule.holds(statistics), str(rule)) for rule in rules)


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    wanted: np.ndarray,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the positive examples, marked by the boolean mask `wanted`.

    Examples should be in random order. Learning stops at the first rule that covers fewer than
    `min_support` positives, or whose precision is below `min_precision` on either all remaining
    examples or the pruning set.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(wanted), bool)
    while (wanted & remaining).any():
        # Stratified split: hold out every third example of each class for pruning.
        class_rank = np.where(
            wanted, np.cumsum(wanted & remaining), np.cumsum(~wanted & remaining)
        )
        prune_mask = remaining & (class_rank % 3 == 0)
        conditions = _grow_rule(statistics, wanted, remaining & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, statistics, wanted, prune_mask)
        covered = remaining & rule.holds(statistics)
        if wanted[covered].sum() < min_support or any(
            wanted[mask].sum() < min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    statistics: Mapping[str, np.ndarray], wanted: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest FOIL gain until no negative example is covered."""
    conditions: list[Condition] = []
    while not wanted[mask].all():
        candidates = [
            candidate
            for name, values in statistics.items()
            for above in (True, False)
            if (candidate := _find_best_split(name, above, values[mask], wanted[mask]))
        ]
        if not candidates:
            break
        _, condition = max(candidates, key=lambda candidate: candidate[0])
        conditions.append(condition)
        mask = mask & condition.holds(statistics)
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, wanted: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return `((gain, gap), condition)` for the best split, or None if no split has positive gain.

    `gap` is the normalized distance between the values around the threshold, used as a tiebreaker.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    n_covered = np.cumsum(np.bincount(value_indices))[:-1]
    true_positives = np.cumsum(np.bincount(value_indices, wanted))[:-1]
    if above:
        n_covered = len(wanted) - n_covered
        true_positives = wanted.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / wanted.mean()
    )
    if not (gains > 1e-9).any():
        return None
    best = gains.argmax()
    low, high = unique_values[best : best + 2].tolist()
    return (gains[best], (high - low) / values.std()), Condition(
        name, above, _choose_threshold(low, high)
    )


def _choose_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (n for n in rounded if abs(n - midpoint) < (high - low) / 4 and n < high), low
    )


def _prune_rule(
    conditions: Sequence[Condition],
    statistics: Mapping[str, np.ndarray],
    wanted: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of `conditions` that minimizes errors on the rows in `mask`."""

    def count_errors(rule: Rule) -> int:
        return int((rule.holds(statistics) != wanted)[mask].sum())

    return min(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=count_errors,
    )
