"""Learn an ordered list of threshold rules from labelled rows, by sequential covering.

Each rule is grown greedily, one condition at a time, on two thirds of the rows that no earlier rule
covers, and is pruned on the held-out third. Spark aggregates all labelled rows for every decision;
only a histogram per feature is collected to the driver.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from lakemirror.frames import collect_bounded

# Log-scale bins are about four percent wide, so _BINS of them cover the full range of doubles.
_BIN_SQL = "signum(value) * floor(16 * log2(1 + 256 * abs(value)))"
_BINS = 2**16


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold}"

    def holds(self) -> Column:
        """Return the predicate as a boolean column that is false if the feature is null."""
        compare = operator.gt if self.is_above else operator.le
        return coalesce(compare(col(self.feature), self.threshold), lit(False))


class Rule(NamedTuple):
    """A conjunction of conditions, with label counts for the rows it was the first to cover."""

    conditions: Sequence[Condition]
    positives: int = 0
    negatives: int = 0

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self) -> Column:
        return reduce(
            operator.and_, (cond.holds() for cond in self.conditions), lit(True)
        )


@dataclass(frozen=True)
class CoveringConfig:
    """Covering limits. Learning stops at a rule below ``min_positives`` or ``min_precision``."""

    max_rules: int = 16
    max_conditions: int = 4
    min_positives: int = 3
    min_precision: float = 0.7


class _Split(NamedTuple):
    """A candidate split. Ties in gain are broken by the wider gap around the threshold."""

    gain: float
    gap: float
    condition: Condition
    negatives: int


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE WHEN expression that returns the text of the first matching rule, or null."""
    cases = when(lit(False), lit(""))
    for rule in rules:
        cases = cases.when(rule.holds(), lit(str(rule)))
    return cases


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    config: CoveringConfig = CoveringConfig(),
) -> list[Rule]:
    """Learn rules over numeric ``features`` that cover the rows whose boolean ``label`` is true.

    ``examples`` is scanned once per condition, so it should be materialized. Unlabelled rows are
    ignored. If there are no labelled rows, no rules are returned.
    """
    rules: list[Rule] = []
    in_growing_set = pmod(xxhash64(*features), lit(3)) > 0
    remaining = examples.select(
        *features, col(label).alias("_positive"), in_growing_set.alias("_growing")
    ).where("_positive is not null")
    while len(rules) < config.max_rules:
        conditions = _grow_rule(
            remaining.where("_growing"), features, config.max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(remaining, conditions)
        precision = rule.positives / (rule.positives + rule.negatives)
        if rule.positives < config.min_positives or precision < config.min_precision:
            break
        rules.append(rule)
        remaining = remaining.where(~rule.holds())
    return rules


def _grow_rule(
    df: DataFrame, features: Sequence[str], max_conditions: int
) -> list[Condition]:
    """Add the condition with the greatest information gain until no negative row is covered."""
    values = posexplode(array(*(col(name).cast("double") for name in features)))
    conditions: list[Condition] = []
    while len(conditions) < max_conditions:
        histogram = (
            df.where(Rule(conditions).holds())
            .select("_positive", values.alias("feature", "value"))
            .where("abs(value) < 1e300")
            .groupBy("feature", expr(_BIN_SQL))
            .agg(
                *(F.min("value").alias("low"), F.max("value").alias("high")),
                count_if("_positive").alias("positives"),
                count_if(~col("_positive")).alias("negatives"),
            )
        )
        bins = sorted(
            collect_bounded(histogram, _BINS * len(features), "histogram bins")
        )
        splits = [
            split
            for feature_idx, feature_bins in groupby(
                bins, operator.attrgetter("feature")
            )
            for split in _candidate_splits(features[feature_idx], list(feature_bins))
        ]
        if not splits:
            break
        conditions.append(max(splits).condition)
        if not max(splits).negatives:
            break
    return conditions


def _candidate_splits(feature: str, bins: Sequence[Row]) -> Iterator[_Split]:
    """Yield a split for each side of a bin boundary whose precision exceeds the base rate."""
    positives = sum(b.positives for b in bins)
    negatives = sum(b.negatives for b in bins)
    positives_below = negatives_below = 0
    for lower, upper in pairwise(bins):
        positives_below += lower.positives
        negatives_below += lower.negatives
        counts_by_side = {
            False: (positives_below, negatives_below),
            True: (positives - positives_below, negatives - negatives_below),
        }
        for is_above, (true_pos, false_pos) in counts_by_side.items():
            if true_pos * negatives > false_pos * positives:
                lift = (
                    true_pos
                    / (true_pos + false_pos)
                    * (positives + negatives)
                    / positives
                )
                gap = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
                condition = Condition(
                    feature, is_above, _round_midpoint(lower.high, upper.low)
                )
                yield _Split(true_pos * math.log2(lift), gap, condition, false_pos)


def _round_midpoint(low: float, high: float) -> float:
    """Return a number with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if abs(x - midpoint) <= (high - low) / 4 and x < high), low
    )


def _prune_rule(df: DataFrame, conditions: Sequence[Condition]) -> Rule:
    """Keep the shortest prefix of ``conditions`` with the best smoothed holdout precision."""
    prefixes = [Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))]
    is_positive = col("_positive")
    is_holdout = ~col("_growing")
    subsets = (
        is_positive,
        ~is_positive,
        is_positive & is_holdout,
        ~is_positive & is_holdout,
    )
    counts = df.agg(
        *(
            array(*(count_if(rule.holds() & subset) for subset in subsets))
            for rule in prefixes
        )
    ).first()
    precisions = [
        (true_pos + 1) / (true_pos + false_pos + 2)
        for *_, true_pos, false_pos in counts
    ]
    best_idx = precisions.index(max(precisions))
    return Rule(prefixes[best_idx].conditions, *counts[best_idx][:2])
