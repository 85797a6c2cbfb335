"""Splits and samples driven by keyed draws, and exact splits by position.

Exact positions are found by counting, with `tripwire.operators.selection`,
so that no split sorts its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.draws import uniform
from tripwire.operators.selection import at_most, row_at


def random_split(df: DataFrame, id_col: str = "record_id", train_fraction: float = 0.8, seed: int = 1234,
                 out: str = "split") -> DataFrame:
    """`train` with probability `train_fraction`, else `test`, by a keyed draw."""
    u = uniform(seed, "split", id_col)
    return df.withColumn(out, F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def _first_k(df: DataFrame, columns: list[str], k: int) -> Column:
    """Whether a row is among the first `k` in the order of `columns`, whose values are unique together."""
    return at_most(columns, row_at(df, columns, k - 1)) if k > 0 else F.lit(False)


def exact_split(df: DataFrame, id_col: str = "record_id", test_fraction: float = 0.2, seed: int = 1234,
                out: str = "split") -> DataFrame:
    """Exactly ceil(test_fraction * n) rows, drawn uniformly without
    replacement by keyed draws, are `test`; the rest `train`."""
    n = df.count()
    k = math.ceil(round(test_fraction * n, 9))
    staged = df.withColumn("_draw", (uniform(seed, "exact_split", id_col) * 2 ** 52).cast("bigint"))
    first = _first_k(staged, ["_draw", id_col], k)
    return staged.withColumn(out, F.when(first, F.lit("test")).otherwise(F.lit("train"))).drop("_draw")


def validation_tail(df: DataFrame, order_col: str = "record_id", train_fraction: float = 0.8,
                    out: str = "split") -> DataFrame:
    """The first floor(train_fraction * n) rows in `order_col` order are
    `train`, the remaining ones `validation`."""
    n = df.count()
    k = math.floor(round(train_fraction * n, 9))
    return df.withColumn(out, F.when(_first_k(df, [order_col], k), F.lit("train")).otherwise(F.lit("validation")))
