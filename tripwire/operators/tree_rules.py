"""A fitted tree's rules in the units of its input columns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel, VectorIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.operators.tree import label_values, tree_stage


@dataclass
class Split:
    """A question about one column: is its value at most `limit`, or one of `values`?"""
    column: str
    limit: float | None = None
    values: tuple[float, ...] = ()
    #: Whether the question is if the value is none of `values` instead.
    negated: bool = False

    def text(self, yes: bool) -> str:
        if self.limit is not None:
            return f"{self.column} {'<=' if yes else '>'} {self.limit!r}"
        return f"{self.column} {'in' if yes != self.negated else 'not in'} ({', '.join(map(repr, self.values))})"


@dataclass
class Rule:
    """A leaf: its number, the conditions from the root down, and the class value that it predicts."""
    number: int
    conditions: list[str]
    prediction: int


#: A line of a tree's printed form: a question, or what a leaf predicts.
LINE = re.compile(r"\s*(?:If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)|Predict: (\S+))")


def _original(scaled: float, factor: float) -> float:
    """A scaled value in the column's own units, without the last digits' rounding."""
    return float(f"{scaled / factor:.15g}")


def read_rules(model: PipelineModel, cols: Sequence[str]) -> tuple[list[Rule], Column]:
    """The rules of a fitted tree pipeline, from the leftmost leaf on, and the
    number of the rule that a row of the columns `cols` meets.

    Thresholds and categories are turned back from scaled and numbered values.
    Values that were never seen in training stand on the side on which the tree
    puts them."""
    scaler = next(s for s in model.stages if isinstance(s, StandardScalerModel))
    indexer = next(s for s in model.stages if isinstance(s, VectorIndexerModel))
    factors = [1 / std if std else 0.0 for std in scaler.std.toArray().tolist()]
    categories = {int(f): {int(number): value for value, number in dict(numbers).items()}
                  for f, numbers in dict(indexer.categoryMaps).items()}
    labels = [int(float(v)) for v in label_values(model)]
    rules: list[Rule] = []
    # Per node its column, limit, listed values, whether they are excluded, and the next node for no and yes.
    # A leaf is its own next node and has its rule's number.
    nodes: list[tuple[int, float, tuple[float, ...], bool]] = []
    following: list[list[int]] = []
    numbers: list[int] = []
    # The whole tree comes in one call. An Else only repeats the question of its If.
    lines = (line for line in map(LINE.match, tree_stage(model).toDebugString.splitlines()) if line)

    def split_of(feature: int, threshold: str | None, left_categories: str | None) -> Split:
        column, factor, known = cols[feature], factors[feature], categories.get(feature)
        if threshold is not None:
            return Split(column, limit=_original(float(threshold), factor))
        left = {int(float(c)) for c in left_categories.split(",") if c}
        negated = bool(left - set(known))
        listed = set(known) - left if negated else left
        return Split(column, values=tuple(sorted(_original(known[c], factor) if factor else 0.0 for c in listed)),
                     negated=negated)

    def walk(conditions: list[str]) -> int:
        feature, threshold, left_categories, predicted = next(lines).groups()
        at = len(nodes)
        following.append([at, at])
        if predicted is not None:
            rules.append(Rule(len(rules) + 1, conditions, labels[int(float(predicted))]))
            nodes.append((0, np.nan, (), False))
            numbers.append(len(rules))
            return at
        split = split_of(int(feature), threshold, left_categories)
        nodes.append((int(feature), np.nan if split.limit is None else split.limit, split.values, split.negated))
        numbers.append(0)
        following[at][1] = walk([*conditions, split.text(True)])
        following[at][0] = walk([*conditions, split.text(False)])
        return at

    walk([])
    return rules, _rule_number(model, cols, nodes, np.array(following), np.array(numbers))


def _rule_number(model: PipelineModel, cols: Sequence[str], nodes: list[tuple[int, float, tuple[float, ...], bool]],
                 following: np.ndarray, numbers: np.ndarray) -> Column:
    """The number of the leaf that a row reaches. All rows of a batch go down the tree together, a level at a time."""
    most = max(1, *(len(values) for _, _, values, _ in nodes))
    listed = np.array([[*values, *[np.nan] * (most - len(values))] for _, _, values, _ in nodes])
    column, limit, negated = (np.array([node[i] for node in nodes]) for i in (0, 1, 3))
    levels = tree_stage(model).depth

    @F.pandas_udf("int")
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for pdf in batches:
            values, at = pdf.to_numpy(dtype=np.float64), np.zeros(len(pdf), dtype=np.int64)
            for _ in range(levels):
                own = values[np.arange(len(at)), column[at]]
                inside = (own[:, None] == listed[at]).any(axis=1) != negated[at]
                at = following[at, np.where(np.isnan(limit[at]), inside, own <= limit[at]).astype(np.int64)]
            yield pd.Series(numbers[at])

    return number(F.struct(*[F.col(c).cast("double") for c in cols]))


def rule_coverage(model: PipelineModel, df: DataFrame, cols: Sequence[str], label: str = "class") -> DataFrame:
    """One row per rule: rule, conditions, prediction, and how many rows of `df`
    meet it (`cases`), and of those how many have the label 1 (`anomalies`)."""
    rules, number = read_rules(model, cols)
    listed = df.sparkSession.createDataFrame([(r.number, r.conditions, r.prediction) for r in rules],
                                             "rule int, conditions array<string>, prediction int")
    counted = df.groupBy(number.alias("rule")).agg(F.count("*").alias("cases"),
                                                   F.count(F.when(F.col(label) == 1, 1)).alias("anomalies"))
    return listed.join(counted, "rule", "left").fillna(0, ["cases", "anomalies"])
