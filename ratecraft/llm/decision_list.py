"""Decision lists: ordered rules, each a conjunction of thresholds, learned by sequential covering.

Each rule is grown on two thirds of the examples by greedily adding the threshold with the highest
information gain, then pruned on the held-out third. Covered examples are removed before the next
rule is learned.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Example(NamedTuple):
    """A training example: a document's statistics and whether it should be rejected."""

    statistics: Mapping[str, float]
    bad: bool


class Condition(NamedTuple):
    """A predicate comparing a statistic to a threshold with ``>`` or ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def test(self, statistics: Mapping[str, float | Column]) -> bool | Column:
        """Evaluate the condition, returning a bool for numbers or an expression for columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first match gives the reason; unmatched documents are kept."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "keep"]
        )

    @classmethod
    def learn(
        cls,
        examples: Sequence[Example],
        max_conditions: int = 4,
        min_precision: float = 0.8,
        min_coverage: float = 0.001,
    ) -> "DecisionList":
        """Learn rules until the next one falls below ``min_precision`` or ``min_coverage``."""
        rules = []
        min_support = max(2, min_coverage * len(examples))
        # Sort by label so that taking every third example gives a stratified split.
        remaining = sorted(examples, key=lambda example: not example.bad)
        while _count_bad(remaining) >= min_support:
            grow_set = remaining[0::3] + remaining[1::3]
            prune_set = remaining[2::3]
            rule = _prune_rule(_grow_rule(grow_set, max_conditions), prune_set)
            covered, held_out = _covered_examples(rule, remaining), _covered_examples(
                rule, prune_set
            )
            is_precise = all(
                _count_bad(x) >= min_precision * len(x) for x in (covered, held_out)
            )
            if not rule or not is_precise or _count_bad(covered) < min_support:
                break
            rules.append(rule)
            remaining = [
                example for example in remaining if not _matches_rule(rule, example)
            ]
        return cls(tuple(rules))

    def reason(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression returning the first matching rule's description, or null."""
        reason = when(lit(False), "")
        for rule in self.rules:
            predicates = (condition.test(statistics) for condition in rule)
            reason = reason.when(reduce(and_, predicates), _format_rule(rule))
        return reason


def _grow_rule(examples: list[Example], max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and 0 < _count_bad(examples) < len(examples):
        gain, _, condition = max(_candidate_splits(examples), default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        examples = _covered_examples((condition,), examples)
    return rule


def _candidate_splits(
    examples: list[Example],
) -> Iterator[tuple[float, float, Condition]]:
    """Yield ``(gain, margin, condition)`` for each candidate split. The margin breaks ties."""
    n_bad = _count_bad(examples)
    for name in examples[0].statistics:
        ordered = sorted(
            (example.statistics[name], example.bad) for example in examples
        )
        n_bad_below = 0
        for n_below, ((low, is_bad), (high, _)) in enumerate(
            pairwise(ordered), start=1
        ):
            n_bad_below += is_bad
            if low == high:
                continue
            margin = (high - low) / (ordered[-1][0] - ordered[0][0])
            sides = (False, n_bad_below, n_below), (
                True,
                n_bad - n_bad_below,
                len(examples) - n_below,
            )
            for above, true_pos, n_covered in sides:
                if true_pos * len(examples) > n_bad * n_covered:
                    gain = true_pos * math.log(
                        true_pos * len(examples) / (n_bad * n_covered)
                    )
                    yield gain, margin, Condition(name, above, (low + high) / 2)


def _prune_rule(rule: Rule, examples: list[Example]) -> Rule:
    """Return the shortest rule prefix with the best score on the held-out examples."""

    def score(prefix: Rule) -> int:
        return sum(
            1 if example.bad else -1 for example in _covered_examples(prefix, examples)
        )

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score, default=()
    )


def _matches_rule(rule: Rule, example: Example) -> bool:
    return all(condition.test(example.statistics) for condition in rule)


def _covered_examples(rule: Rule, examples: list[Example]) -> list[Example]:
    return [example for example in examples if _matches_rule(rule, example)]


def _count_bad(examples: list[Example]) -> int:
    return sum(example.bad for example in examples)


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
