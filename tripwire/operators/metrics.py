"""Evaluation of scores and predicted classes against the true class.

Every metric starts from one aggregation of the scored rows, so the heavy
work is a single pass with map-side partial aggregation; the per-class and
per-model arithmetic then runs on tables of a few rows per model. Order-based
metrics (ROC curve, AUC) aggregate tied scores first and walk the distinct
scores with the bucketed scan of `tripwire.operators.ordering`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.operators.ordering import scan_in_order
from tripwire.schema import CLASS_THRESHOLD, HIGH_THRESHOLD, LABEL

# Scores are clipped to [EPSILON, 1 - EPSILON] before taking logarithms.
EPSILON = 1e-7


def labelled_scores(scores: DataFrame, cases: DataFrame, label: str = LABEL,
                    threshold: float = CLASS_THRESHOLD) -> DataFrame:
    """Score rows joined to their case's true class.

    Returns record_id, model, score, label and prediction (1 when the score
    is strictly above `threshold`). Score rows without a case and rows whose
    score is null or NaN are left out; repeated score rows are kept.
    """
    usable = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select("record_id", "model", "score")
    truth = cases.select("record_id", F.col(label).cast("int").alias("label"))
    return usable.join(truth, "record_id").withColumn(
        "prediction", (F.col("score") > F.lit(threshold)).cast("int"))


def confusion_counts(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per observed (label, prediction) pair; unseen pairs are absent."""
    return (df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("rows")))


def class_statistics(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Per class: support, rows predicted as it, true positives, precision,
    recall and F1 (0/0 counts as 0), from a confusion-count table."""
    parts = F.explode(F.array(
        F.struct(F.col("label").alias("cls"), F.col("rows").alias("support"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("tp")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("support"), F.col("rows").alias("predicted"),
                 F.lit(0).cast("long").alias("tp")),
    ))
    per_class = (counts.select(*by, parts.alias("p")).select(*by, "p.*")
                 .groupBy(*by, "cls").agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                                          F.sum("tp").alias("tp")))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    scored = per_class.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return scored.withColumn("f1", f1)


def classification_metrics(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1."""
    stats = class_statistics(counts, by)
    total = F.sum("support")
    return stats.groupBy(*by).agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("weighted_f1"),
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Per class precision, recall, F1 and support, then `accuracy`,
    `macro avg` and `weighted avg` rows."""
    stats = class_statistics(counts, by)
    class_rows = stats.select(*by, F.col("cls").cast("string").alias("row_label"), "precision", "recall", "f1",
                              F.col("support").cast("long").alias("support"))
    total = F.sum("support")
    summary = stats.groupBy(*by).agg(
        (F.sum("tp") / total).alias("accuracy"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"), F.avg("f1").alias("macro_f"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("w_f"),
        total.cast("long").alias("n"),
    )
    null = F.lit(None).cast("double")

    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("row_label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), F.col("n").alias("support"))

    extra = summary.select(*by, F.explode(F.array(
        row("accuracy", null, null, F.col("accuracy")),
        row("macro avg", F.col("macro_p"), F.col("macro_r"), F.col("macro_f")),
        row("weighted avg", F.col("w_p"), F.col("w_r"), F.col("w_f")),
    )).alias("r")).select(*by, "r.*")
    return class_rows.unionByName(extra)


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ("model",), classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Dense matrix: one row per class seen as a label or a prediction,
    `predicted_<c>` columns for the given classes, zeros filled."""
    seen = (counts.select(*by, F.explode(F.array("label", "prediction")).alias("label")).distinct())
    cells = counts.groupBy(*by, "label").agg(
        *[F.sum(F.when(F.col("prediction") == c, F.col("rows")).otherwise(F.lit(0))).cast("long").alias(f"predicted_{c}")
          for c in classes])
    out = seen.join(cells, on=[*by, "label"], how="left")
    return out.fillna(0, subset=[f"predicted_{c}" for c in classes])


def loss_and_accuracy(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label", score: str = "score",
                      prediction: str = "prediction") -> DataFrame:
    """Rows, mean binary cross-entropy of clipped scores, and accuracy."""
    p = F.least(F.greatest(F.col(score), F.lit(EPSILON)), F.lit(1 - EPSILON))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(loss).alias("log_loss"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
    )


def regression_metrics(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                       score: str = "score") -> DataFrame:
    """RMSE, MAE and R squared of the score as an estimate of the label."""
    e = F.col(score) - F.col(label)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        F.var_pop(F.col(label).cast("double")).alias("var"),
    )
    r2 = F.when(F.col("var") > 0, F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("rows")))
    return agg.select(*by, "rows", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def score_counts(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                 score: str = "score") -> DataFrame:
    """Positive and negative rows per distinct score."""
    return df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve (ties count one half), with the
    positive and negative counts. Null when a model has only one class."""
    return auc_from_score_counts(score_counts(df, by, label, score), by, score)


def auc_from_score_counts(counted: DataFrame, by: Sequence[str] = ("model",), score: str = "score") -> DataFrame:
    """ROC AUC from positive and negative rows per distinct score (`pos`, `neg`)."""
    walked = scan_in_order(counted, by, score, sums=["pos"], descending=True)
    # Each distinct score adds a trapezoid: its negatives times the positives
    # ranked above it, plus half of its own positives.
    area = F.col("neg") * (F.col("before_pos") + F.col("pos") / 2.0)
    agg = walked.groupBy(*by).agg(F.sum("pos").cast("long").alias("positives"),
                                  F.sum("neg").cast("long").alias("negatives"),
                                  F.sum(area).alias("area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("area") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


def roc_curve(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label", score: str = "score",
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points at each distinct score, descending, after a first point at
    +Infinity. With `drop_intermediate`, an interior point is dropped when
    the false and true positive counts grow by the same amounts into it as
    out of it."""
    counted = score_counts(df, by, label, score)
    walked = scan_in_order(counted, by, score, sums=["pos", "neg"], leads=["pos", "neg"], descending=True)
    totals = counted.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max(score).alias("top"))
    pts = walked.join(totals, on=list(by))
    keep = F.lit(True)
    if drop_intermediate:
        interior = (F.col(score) != F.col("top")) & F.col("next_pos").isNotNull()
        collinear = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
        keep = ~(interior & collinear)
    tp = F.col("before_pos") + F.col("pos")
    fp = F.col("before_neg") + F.col("neg")
    points = pts.where(keep).select(
        *by, F.col(score).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, fp / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, tp / F.col("P")).alias("tpr"))
    origin = totals.select(*by, F.lit(math.inf).alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(points)


def roc_auc_approx(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label", score: str = "score",
                   buckets: int = 2000) -> DataFrame:
    """ROC AUC from a histogram of scores, without walking every distinct score.

    Each model's scores are cut at `buckets` approximate quantiles; pairs in
    different buckets are ordered exactly, pairs within one bucket count one
    half, which is exact for a bucket holding one distinct score. The error
    is at most half the largest share of one model's rows in one bucket with
    several distinct scores, about 1 / (2 * buckets).
    """
    probs = [i / buckets for i in range(1, buckets)]
    rows = df.groupBy(*by).agg(F.percentile_approx(score, probs, 10 * buckets).alias("q")).collect()
    bounds = sorted({float(x) for r in rows for x in (r["q"] or []) if x is not None and math.isfinite(x)})
    splits = [-math.inf] + bounds + [math.inf]
    staged = df.withColumn("_s", F.col(score).cast("double"))
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep").transform(staged)
    hist = binned.groupBy(*by, "_b").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    return auc_from_score_counts(hist, by, "_b")


def share(part: Column, whole: Column) -> Column:
    """part / whole, null for a whole of 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def limit_table(df: DataFrame, limits: Sequence[float], by: Sequence[str] = ("model",), label: str = "label",
                score: str = "score") -> DataFrame:
    """What each possible limit would do: one row per `by` and `limit` (its
    number in `limits`, which ascend) with above_share, the share of rows scored
    above it, their precision and recall, and the same for the rest as
    below_share and missed_share. Shares of no rows are null."""
    passed = F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit < F.col(score)))
    # At most one row more than there are limits.
    counted = df.groupBy(*by, passed.alias("passed")).agg(
        F.count("*").alias("rows"), F.count(F.when(F.col(label) == 1, 1)).alias("anomalies"))
    groups = counted.groupBy(*by).agg(F.collect_list(F.struct("passed", "rows", "anomalies")).alias("own"))
    total = lambda rows, field: F.aggregate(rows, F.lit(0).cast("bigint"), lambda sum_, r: sum_ + r[field])
    above = F.filter("own", lambda r: r["passed"] > F.col("limit"))
    rows = groups.select(*by, "own", F.explode(F.sequence(F.lit(0), F.lit(len(limits) - 1))).alias("limit")).select(
        *by, "limit", total(F.col("own"), "rows").alias("rows"), total(F.col("own"), "anomalies").alias("anomalies"),
        total(above, "rows").alias("above"), total(above, "anomalies").alias("found"))
    below, missed = F.col("rows") - F.col("above"), F.col("anomalies") - F.col("found")
    return rows.select(*by, "limit", share(F.col("above"), F.col("rows")).alias("above_share"),
                       share(F.col("found"), F.col("above")).alias("precision"),
                       share(F.col("found"), F.col("anomalies")).alias("recall"),
                       share(below, F.col("rows")).alias("below_share"), share(missed, below).alias("missed_share"))


def calibration(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label", score: str = "score",
                bins: int = 10) -> DataFrame:
    """Mean score beside the observed share of the label 1, per `by` and equal
    part (`bin`, from 0) of the score range [0, 1]. Other scores are left out."""
    reached = F.filter(F.array(*[F.lit(i / bins) for i in range(1, bins)]), lambda edge: edge <= F.col(score))
    return df.where(F.col(score).between(0, 1)).groupBy(*by, F.size(reached).alias("bin")).agg(
        F.count("*").alias("rows"), F.avg(score).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("anomaly_share"))
