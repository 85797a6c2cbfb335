"""Jobs that show what moves over time: the feed's readings away from the
training cases, and one model version's scores away from another's."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import cleaning, metrics, profiling
from tripwire.operators.ordering import scan_in_order
from tripwire.plans.feed import CLEAN_FEED_SQL, KEYS
from tripwire.plans.monitoring import latest_scores
from tripwire.plans.outcomes import utc_week
from tripwire.schema import FEATURES, FEED_TOPIC, LABEL
from tripwire.session import run_dir
from tripwire.sources.tables import feed_messages, labelled_cases, model_scores


def _value_counts(df: DataFrame, keys: list[str], count: str) -> DataFrame:
    """How often each finite value of each feature occurs: keys, feature, value and `count`."""
    long = df.select(*keys, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                                for c in FEATURES])).alias("own")).select(*keys, "own.*")
    finite = F.col("value").isNotNull() & (F.abs("value") < float("inf")) & ~F.isnan("value")
    return long.where(finite).groupBy(*keys, "feature", "value").agg(F.count("*").alias(count))


def distribution_gaps(own: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of `own` (`keys` and feature) the number and mean of its values,
    the mean of the feature's values in `other`, and `distance`: the largest
    difference between the shares of both that are at most some number.

    Both tables hold counts (`own_count`, `other_count`) of distinct values. One
    pass in order of value gives the shares of `other` for all groups, a second
    one each group's own. The largest difference always lies at a value of the
    group, or just below one."""
    values = own.select("feature", "value", F.lit(0).cast("bigint").alias("other_count")).unionByName(
        other.select("feature", "value", "other_count"))
    values = values.groupBy("feature", "value").agg(F.sum("other_count").alias("other_count"))
    others = scan_in_order(values, ["feature"], "value", sums=["other_count"])
    sides = others.groupBy("feature").agg(
        F.sum("other_count").alias("other_values"),
        F.try_divide(F.sum(F.col("value") * F.col("other_count")), F.sum("other_count")).alias("other_mean"))
    groups = own.groupBy(*keys, "feature").agg(
        F.sum("own_count").alias("own_values"),
        (F.sum(F.col("value") * F.col("own_count")) / F.sum("own_count")).alias("own_mean"))
    walked = scan_in_order(own, [*keys, "feature"], "value", sums=["own_count"])
    both = walked.join(others, ["feature", "value"]).join(groups, [*keys, "feature"]).join(sides, "feature")
    gap = lambda mine, theirs: F.abs(mine / F.col("own_values") - F.try_divide(theirs, F.col("other_values")))
    below = gap(F.col("before_own_count"), F.col("before_other_count"))
    reached = gap(F.col("before_own_count") + F.col("own_count"), F.col("before_other_count") + F.col("other_count"))
    distances = both.groupBy(*keys, "feature").agg(F.max(F.greatest(below, reached)).alias("distance"))
    return groups.join(distances, [*keys, "feature"]).join(sides.select("feature", "other_mean"), "feature")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week (Monday, UTC) and feature, how far the accepted records of topic
    `generated` have moved away from the training cases: week_start, feature,
    feed_values, feed_mean, case_mean and distance, which lies between 0 (equal
    distributions) and 1 (ranges that do not overlap)."""
    feed = feed_messages(spark, data_dir).where(F.col("topic") == FEED_TOPIC).select(*KEYS, "timestamp", "value")
    staged = cleaning.classified_cases(cleaning.decoded(feed), [*KEYS, "timestamp"]).where("outcome = 'accepted'")
    path = os.path.join(run_dir(spark, "feature_drift"), "records")
    staged.select(*KEYS, utc_week("timestamp").alias("week_start"), *FEATURES).dropDuplicates(KEYS).write.parquet(path)
    records = spark.read.parquet(path)
    cases = _value_counts(labelled_cases(spark, data_dir), [], "other_count")
    gaps = distribution_gaps(_value_counts(records, ["week_start"], "own_count"), cases, ["week_start"])
    case_means = cases.groupBy("feature").agg(
        (F.sum(F.col("value") * F.col("other_count")) / F.sum("other_count")).alias("case_mean"))
    rows = records.select("week_start").distinct().select(
        "week_start", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    return rows.join(gaps, ["week_start", "feature"], "left").join(case_means, "feature", "left").select(
        "week_start", "feature", F.coalesce("own_values", F.lit(0)).alias("feed_values"), F.col("own_mean").alias("feed_mean"),
        "case_mean", "distance")


QUANTILES = {"minimum": 0.0, "p05": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95, "maximum": 1.0}


def shared_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, model_a, model_b, score_a and score_b for every case and pair of
    versions that both scored it. The latest finite score of a case counts."""
    scores = latest_scores(model_scores(spark, data_dir).where(F.abs("score") < float("inf")))
    side = lambda name: scores.select("record_id", F.col("model").alias(f"model_{name}"), F.col("score").alias(f"score_{name}"))
    return side("a").join(side("b"), "record_id").where("model_a < model_b")


def model_score_drift(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per pair of model versions, how the second one's scores differ from the
    first one's over the cases that both scored: model_a, model_b, cases, mean,
    stddev and quantiles of the difference. The differences of all cases are
    written to `differences`."""
    path = os.path.join(output_dir or run_dir(spark, "model_score_drift"), "differences")
    shared_scores(spark, data_dir).withColumn("difference", F.col("score_b") - F.col("score_a")).write.parquet(path)
    pairs = spark.read.parquet(path).select(F.struct("model_a", "model_b").alias("column"), F.col("difference").alias("value"))
    quantiles = profiling.exact_quantiles(profiling.value_counts(pairs), list(QUANTILES.values()))
    moments = pairs.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    return quantiles.join(moments, "column").select(
        "column.*", F.col("rows").alias("cases"), "mean", "stddev",
        *[F.col(f"q{i}").alias(name) for i, name in enumerate(QUANTILES)])


def auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of model versions, whether one ranks anomalies reliably better than
    the other (DeLong's test): positives, negatives, auc_a, auc_b, difference,
    standard_error, and the limits `low` and `high` of its 95% confidence interval.

    A case's placement is the share of the other class on the right side of it.
    One pass in order of score counts the cases below each score, so that no
    pairs of cases are made."""
    pair = ["model_a", "model_b"]
    path = os.path.join(run_dir(spark, "auc_difference"), "scores")
    labels = labelled_cases(spark, data_dir).select("record_id", F.col(LABEL).alias("label"))
    shared_scores(spark, data_dir).join(labels, "record_id").write.parquet(path)
    cases = spark.read.parquet(path)
    both = cases.select(*pair, "record_id", "label", F.explode(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])).alias("own")).select(
            *pair, "record_id", "label", "own.*")
    groups = [*pair, "side"]
    walked = scan_in_order(metrics.score_counts(both, groups), groups, "score", sums=["pos", "neg"])
    totals = cases.groupBy(*pair).agg(F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
                                      F.count(F.when(F.col("label") != 1, 1)).alias("negatives"))
    below = F.try_divide(F.col("before_neg") + F.col("neg") / 2, F.col("negatives"))
    above = F.try_divide(F.col("positives") - F.col("before_pos") - F.col("pos") / 2, F.col("positives"))
    placed = both.join(walked, [*groups, "score"]).join(totals, pair).select(
        *pair, "record_id", "label", "side", F.when(F.col("label") == 1, below).otherwise(above).alias("placement"))
    of_side = lambda s: F.max(F.when(F.col("side") == s, F.col("placement"))).alias(s)
    per_case = placed.groupBy(*pair, "record_id", "label").agg(of_side("a"), of_side("b"))
    positive, gap = F.col("label") == 1, F.col("b") - F.col("a")
    found = per_case.groupBy(*pair).agg(
        F.avg(F.when(positive, F.col("a"))).alias("auc_a"), F.avg(F.when(positive, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(positive, gap)).alias("v1"), F.var_samp(F.when(~positive, gap)).alias("v0"))
    error = F.sqrt(F.col("v1") / F.col("positives") + F.col("v0") / F.col("negatives"))
    found = found.join(totals, pair).withColumn("difference", F.col("auc_b") - F.col("auc_a")).withColumn("standard_error", error)
    return found.select(*pair, "positives", "negatives", "auc_a", "auc_b", "difference", "standard_error",
                        (F.col("difference") - 1.96 * F.col("standard_error")).alias("low"),
                        (F.col("difference") + 1.96 * F.col("standard_error")).alias("high"))


# The same results in DuckDB SQL.
FEATURE_DRIFT_SQL = f"""
WITH accepted AS ({CLEAN_FEED_SQL}),
weeks AS (SELECT DISTINCT partition, "offset", CAST(date_trunc('week', timestamp AT TIME ZONE 'UTC') AS DATE) AS week_start
          FROM feed_messages WHERE topic = 'generated'),
f AS (UNPIVOT (SELECT week_start, {", ".join(FEATURES)} FROM accepted JOIN weeks USING (partition, "offset"))
      ON {", ".join(FEATURES)} INTO NAME feature VALUE value),
c AS (UNPIVOT (SELECT {", ".join(FEATURES)} FROM labelled_cases) ON {", ".join(FEATURES)} INTO NAME feature VALUE value),
w AS (SELECT DISTINCT week_start FROM accepted JOIN weeks USING (partition, "offset")),
u AS (SELECT week_start, feature, value, 1 AS own, 0 AS other FROM f WHERE isfinite(value)
      UNION ALL SELECT week_start, feature, value, 0, 1 FROM c, w WHERE isfinite(value)),
s AS (SELECT *, sum(own) OVER v / sum(own) OVER g - sum(other) OVER v / sum(other) OVER g AS gap FROM u
      WINDOW g AS (PARTITION BY week_start, feature), v AS (PARTITION BY week_start, feature ORDER BY value))
SELECT week_start, feature, sum(own)::BIGINT AS feed_values, avg(value) FILTER (own = 1) AS feed_mean,
       avg(value) FILTER (other = 1) AS case_mean, max(abs(gap)) AS distance
FROM s GROUP BY ALL"""

MODEL_SCORE_DRIFT_SQL = """
WITH l AS (SELECT record_id, model, max_by(score, (scored_at, score)) AS score
           FROM model_scores WHERE isfinite(score) GROUP BY ALL),
d AS (SELECT a.model AS model_a, b.model AS model_b, b.score - a.score AS d
      FROM l a JOIN l b USING (record_id) WHERE a.model < b.model)
SELECT model_a, model_b, count(*)::BIGINT AS cases, avg(d) AS mean, stddev_samp(d) AS stddev, min(d) AS minimum,
       quantile_cont(d, 0.05) AS p05, quantile_cont(d, 0.25) AS p25, median(d) AS median, quantile_cont(d, 0.75) AS p75,
       quantile_cont(d, 0.95) AS p95, max(d) AS maximum
FROM d GROUP BY ALL"""

AUC_DIFFERENCE_SQL = """
WITH l AS (SELECT record_id, model, max_by(score, (scored_at, score)) AS score
           FROM model_scores WHERE isfinite(score) GROUP BY ALL),
c AS (SELECT a.model AS model_a, b.model AS model_b, record_id, class, a.score AS a, b.score AS b
      FROM l a JOIN l b USING (record_id) JOIN labelled_cases USING (record_id) WHERE a.model < b.model),
x AS (SELECT model_a, model_b, p.record_id AS positive, n.record_id AS negative,
             (p.a > n.a)::INTEGER + (p.a = n.a)::INTEGER / 2 AS a, (p.b > n.b)::INTEGER + (p.b = n.b)::INTEGER / 2 AS b
      FROM c p JOIN c n USING (model_a, model_b) WHERE p.class = 1 AND n.class = 0),
p AS (SELECT model_a, model_b, avg(a) AS a, avg(b) AS b FROM x GROUP BY model_a, model_b, positive),
n AS (SELECT model_a, model_b, avg(b) - avg(a) AS d FROM x GROUP BY model_a, model_b, negative),
r AS (SELECT model_a, model_b, count(*)::BIGINT AS positives, avg(a) AS auc_a, avg(b) AS auc_b, var_samp(b - a) AS v
      FROM p GROUP BY ALL),
q AS (SELECT model_a, model_b, count(*)::BIGINT AS negatives, var_samp(d) AS v FROM n GROUP BY ALL)
SELECT model_a, model_b, positives, negatives, auc_a, auc_b, auc_b - auc_a AS difference,
       sqrt(r.v / positives + q.v / negatives) AS standard_error, difference - 1.96 * standard_error AS low,
       difference + 1.96 * standard_error AS high
FROM r JOIN q USING (model_a, model_b)"""
