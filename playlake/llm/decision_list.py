"""Decision lists learned by sequential covering.

A rule is a conjunction of threshold tests on numeric columns. Rules are grown
one at a time on two thirds of the labelled rows, each condition chosen by its
information gain, then pruned on the remaining third. Rows that a rule covers
are left out when the next rule is grown. Thresholds are quantiles of the rows
that are left and of the true ones among them, so that rare rows can be told
apart as well. All counting is done by Spark; only counts per column and bin reach
the driver, about three times ``bins`` rows per column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.tables import stored


@dataclass(frozen=True)
class Condition:
    """``column >= threshold``, or ``column < threshold`` when ``below``."""

    column: str
    threshold: float
    below: bool

    def expression(self, columns: dict[str, Column]) -> Column:
        value = columns[self.column]
        return value < F.lit(self.threshold) if self.below else value >= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def matches(rule: Rule, columns: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.expression(columns) for c in rule])


def first_match(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """Number of the first rule that a row meets, from 1; NULL when none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, start=1))):
        found = F.when(matches(rule, columns), F.lit(number)).otherwise(found)
    return found


def _best_condition(counts: dict, thresholds: dict[str, list[float]], hits: int, misses: int):
    """The condition with the highest information gain, or None when no condition gains; of equal ones on a column, the widest."""
    before = math.log2(hits / (hits + misses))
    best = (1e-9, 0, None)
    for column, cuts in thresholds.items():
        low_hits = low_misses = 0
        for k, cut in enumerate(cuts):
            h, m = counts.get((column, k), (0, 0))
            low_hits, low_misses = low_hits + h, low_misses + m
            for below, p, n in ((True, low_hits, low_misses), (False, hits - low_hits, misses - low_misses)):
                if p:
                    gain = p * (math.log2(p / (p + n)) - before)
                    best = max(best, (gain, k if below else -k, Condition(column, cut, below)), key=lambda x: x[:2])
    return best[2]


def learn(
    labelled: DataFrame,
    target: str,
    features: list[str],
    *,
    max_rules: int = 8,
    max_conditions: int = 3,
    bins: int = 32,
    min_precision: float = 0.97,
    min_covered: int = 4,
) -> list[Rule]:
    """Learn rules for the rows where the boolean column ``target`` is true.

    A rule is accepted while at least ``min_precision`` of the held-back rows it
    covers, and ``min_covered`` of them, are true. Without labelled rows, or
    with only one kind, the list is empty. Rows where ``target`` is NULL are
    left out; a NULL feature meets no condition.
    """
    rows = labelled.where(F.col(target).isNotNull()).select(target, *[F.col(c).cast("double") for c in features])

    def cuts(left: DataFrame) -> dict[str, list[float]]:
        """Per column the inner quantiles of all rows, and each quantile of the true rows with the next number above it."""
        inner, every = [i / bins for i in range(1, bins)], [i / bins for i in range(bins + 1)]
        row = left.agg(*[F.struct(F.percentile_approx(c, inner, 2000).alias("all"),
                                  F.percentile_approx(F.when(F.col("hit"), F.col(c)), every, 2000).alias("true")).alias(c)
                         for c in features]).first()
        return {c: sorted({*(row[c]["all"] or []), *(t for v in row[c]["true"] or [] for t in (v, math.nextafter(v, math.inf)))})
                for c in features}

    def bin_of(column: str, thresholds: list[float]) -> Column:
        return reduce(lambda a, b: a + b, [(F.col(column) >= t).cast("int") for t in thresholds], F.lit(0))

    # Equal statistics, as copies of a text have, stay on one side of the split.
    held_back = F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    table = stored(
        rows.select(F.col(target).alias("hit"), held_back.alias("held_back"), *features), "labelled-statistics",
    )
    columns = {c: F.col(c) for c in features}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = table.where(first_match(rules, columns).isNull())
        thresholds = cuts(left)
        binned_columns = F.array(*[F.struct(F.lit(c).alias("column"), bin_of(c, thresholds[c]).alias("bin")) for c in features])
        rule: Rule = ()
        while len(rule) < max_conditions:
            growing = left.where(~F.col("held_back"))
            growing = growing.where(matches(rule, columns)) if rule else growing
            binned = (
                growing.select("hit", F.explode(binned_columns).alias("b")).groupBy("b.column", "b.bin")
                .agg(F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("misses")).collect()
            )
            counts = {(r["column"], r["bin"]): (r["hits"], r["misses"]) for r in binned}
            first = [v for (c, _), v in counts.items() if c == features[0]]
            hits, misses = sum(h for h, _ in first), sum(m for _, m in first)
            if not hits or not misses:
                break
            condition = _best_condition(counts, thresholds, hits, misses)
            if condition is None or condition in rule:
                break
            rule += (condition,)
        if not rule:
            break
        # Prune: keep the leading conditions that do best on the held-back rows.
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        tested = left.where("held_back").agg(*[
            F.struct(F.count_if(matches(p, columns) & F.col("hit")).alias("hits"),
                     F.count_if(matches(p, columns)).alias("covered")).alias(f"p{k}")
            for k, p in enumerate(prefixes)
        ]).first()
        precision, covered, size = max(
            ((t["hits"] / t["covered"], t["covered"], -k) for k, t in enumerate(tested) if t["covered"]),
            default=(0.0, 0, 0),
        )
        if precision < min_precision or covered < min_covered:
            break
        rules.append(prefixes[-size])
    return rules
