"""Turning scores into classes and routes, and counting what was routed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.draws import uniform
from tripwire.schema import ANOMALY_TOPIC, CLASS_THRESHOLD, HIGH_THRESHOLD, LOW_THRESHOLD, NORMAL_TOPIC


def numeric(col: str) -> Column:
    """True when the column holds a number: not null and not NaN."""
    return F.col(col).isNotNull() & ~F.isnan(col)


def binarize(df: DataFrame, score: str = "score", threshold: float = CLASS_THRESHOLD,
             out: str = "predicted") -> DataFrame:
    """1 when the score is strictly above `threshold`, else 0; null for a null or NaN score."""
    return df.withColumn(out, F.when(numeric(score), (F.col(score) > threshold).cast("int")))


def route_by_label(df: DataFrame, prediction: str = "prediction", out: str = "topic") -> DataFrame:
    """Class 1 goes to `anomalies`, class 0 to `normal_data`, anything else nowhere."""
    p = F.col(prediction)
    return df.withColumn(out, F.when(p == 1, F.lit(ANOMALY_TOPIC)).when(p == 0, F.lit(NORMAL_TOPIC)))


def route_by_score(df: DataFrame, score: str = "score", high: float = HIGH_THRESHOLD,
                   low: float = LOW_THRESHOLD, uncertain: str | None = None, out: str = "topic") -> DataFrame:
    """Above `high` goes to `anomalies`, at most `low` to `normal_data`. Scores in
    between go to `uncertain` when it names a topic, else nowhere (null topic).
    Null and NaN scores are never routed."""
    s = F.col(score)
    routed = (F.when(~numeric(score), F.lit(None).cast("string"))
              .when(s > high, F.lit(ANOMALY_TOPIC))
              .when(s <= low, F.lit(NORMAL_TOPIC)))
    if uncertain is not None:
        routed = routed.otherwise(F.lit(uncertain))
    return df.withColumn(out, routed)


def anomaly_rate(df: DataFrame, by: Sequence[str] = ("model",), score: str = "score",
                 high: float = HIGH_THRESHOLD) -> DataFrame:
    """All rows, rows scored above `high` and their ratio rounded half-up to 4
    places (null for no rows). Unrouted, null and NaN scores count in the total."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(numeric(score) & (F.col(score) > high), F.lit(1))).alias("anomalies"),
    )
    return agg.withColumn("anomaly_ratio", rounded_ratio("anomalies", "total_rows"))


def rounded_ratio(num: str, den: str, places: int = 4) -> Column:
    """num / den rounded half-up to `places` decimals, null when den is 0."""
    exact = F.col(num).cast("decimal(20,0)") / F.col(den).cast("decimal(20,0)")
    return F.when(F.col(den) > 0, F.round(exact, places).cast("double"))


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                  rank: str = "rank") -> DataFrame:
    """The first `n` rows of each group in the given order, numbered from 1.
    The rank filter lets Spark keep a partial top-n in each task before the
    shuffle, so no group is gathered whole."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def sample_rows(df: DataFrame, by: Sequence[str], keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """`n` rows per group drawn uniformly without replacement by a keyed draw
    over the row's own values, so the sample does not depend on partitioning.
    Identical rows are numbered and drawn each for itself."""
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    draw = uniform(seed, "sample", *keys, "_copy")
    return top_per_group(copies.withColumn("_draw", draw), by, [F.col("_draw"), *[F.col(k) for k in keys]], n,
                         rank="_rank").drop("_draw", "_rank", "_copies", "_copy")
