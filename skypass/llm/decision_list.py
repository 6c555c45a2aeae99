"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned to the prefix that scores best on
the held-out third. Covered examples are removed and the next rule is learned from the rest. The model can be
inspected, edited and stored, and is evaluated as a single ``CASE`` expression.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.llm.corpus import collect_hash_sample

_COMPARISONS = {">": operator.gt, "<": operator.lt}


class Condition(NamedTuple):
    """A comparison of one feature against a threshold."""

    feature: str
    comparison: str
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a Spark column or an array of feature values."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. Each is a conjunction of conditions that classifies a row as positive."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Return the first matching rule as a string, or null if none matches. A null feature satisfies no condition."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                operator.and_,
                (condition.holds(F.col(condition.feature)) for condition in rule),
            )
            case_expr = case_expr.when(is_match, " AND ".join(map(str, rule)))
        return case_expr


def _coverage_mask(examples: pd.DataFrame, rule: Rule) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.feature].to_numpy()) for condition in rule]
    )


def _find_best_condition(
    examples: pd.DataFrame, features: Sequence[str]
) -> Condition | None:
    """Return the condition with the highest FOIL information gain, or None if no gain is positive.

    Candidate thresholds are the midpoints between adjacent feature values.
    """
    best_condition = None
    best_gain = 0.0
    log_prior = np.log2(examples["positive"].mean())
    for feature in features:
        counts = examples.groupby(feature)["positive"].agg(["sum", "size"])
        values = counts.index.to_numpy()
        cum_counts = counts.cumsum().to_numpy()
        if len(values) < 2:
            continue
        for comparison, (positives, total) in (
            ("<", cum_counts[:-1].T),
            (">", (cum_counts[-1] - cum_counts[:-1]).T),
        ):
            gains = positives * (np.log2(np.maximum(positives, 1) / total) - log_prior)
            if gains[split := gains.argmax()] > best_gain:
                best_condition = Condition(
                    feature, comparison, float(values[split : split + 2].mean())
                )
                best_gain = gains[split]
    return best_condition


def _grow_rule(examples: pd.DataFrame, features: Sequence[str]) -> Rule:
    rule = ()
    while not examples["positive"].all() and (
        condition := _find_best_condition(examples, features)
    ):
        rule += (condition,)
        examples = examples[_coverage_mask(examples, (condition,))]
    return rule


def _smoothed_precision(examples: pd.DataFrame, rule: Rule) -> float:
    """Return the rule's precision on the examples with Laplace (add-one) smoothing."""
    covered_labels = examples["positive"][_coverage_mask(examples, rule)]
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _run_sequential_covering(
    examples: pd.DataFrame, features: Sequence[str], min_support: int
) -> DecisionList:
    rules = []
    while (grow_set := examples[~examples["held_out"]])["positive"].any() and (
        rule := _grow_rule(grow_set, features)
    ):
        prune_set = examples[examples["held_out"]]
        rule = max(
            (rule[:length] for length in range(1, len(rule) + 1)),
            key=lambda prefix: _smoothed_precision(prune_set, prefix),
        )
        covered = _coverage_mask(examples, rule)
        meets_min_precision = (
            _smoothed_precision(prune_set, rule) >= 0.5
            and _smoothed_precision(examples, rule) > 0.5
        )
        if not meets_min_precision or examples["positive"][covered].sum() < min_support:
            break
        rules.append(rule)
        examples = examples[~covered]
    return DecisionList(tuple(rules))


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    max_examples: int = 100_000,
    min_support: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that predict ``positive`` from a DataFrame with that column, ``doc_id`` and numeric features.

    At most ``max_examples`` rows are collected to the driver, sampled by a hash of their id. Rows with nulls are dropped.
    Training stops at the first rule that is wrong more often than right or covers fewer than ``min_support`` positives.
    Ties go to the earlier feature and the shorter rule. The list is empty unless both classes are present.
    """
    examples = examples.select(
        "doc_id", "positive", *(F.col(name).cast("double") for name in features)
    ).dropna()
    examples = examples.withColumn(
        "held_out", F.pmod(F.xxhash64(F.lit(f"prune/{seed}"), "doc_id"), 3) == 0
    )
    return _run_sequential_covering(
        collect_hash_sample(examples, "doc_id", max_examples, seed).to_pandas(),
        features,
        min_support,
    )
