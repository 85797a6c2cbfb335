"""Routing jobs over model scores: classes, topics, anomaly rates, previews,
samples, and the LSTM job's publishing of routed cases as row messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import encoding, routing
from tripwire.operators.metrics import labelled_scores
from tripwire.schema import DEFAULT_SEED, FEATURES, LABEL
from tripwire.session import run_dir
from tripwire.sources import outputs
from tripwire.sources.tables import labelled_cases, model_scores


def binarize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score row with its predicted class (1 above 0.5, null for null or NaN)."""
    return routing.binarize(model_scores(spark, data_dir)).select(
        "record_id", "model", "score", "scored_at", "predicted")


def route_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a numeric score, routed by predicted class."""
    scored = model_scores(spark, data_dir).where(routing.numeric("score"))
    predicted = routing.binarize(scored, out="prediction")
    return routing.route_by_label(predicted).select("record_id", "model", "score", "prediction", "topic")


def route_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score row with its topic: above 0.8 anomalies, at most 0.2 normal_data, else null."""
    return routing.route_by_score(model_scores(spark, data_dir)).select(
        "record_id", "model", "score", "scored_at", "topic")


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, all rows, rows above 0.8 and their ratio to four places."""
    return routing.anomaly_rate(model_scores(spark, data_dir)).select(
        "model", "total_rows", "anomalies", "anomaly_ratio")


def preview_anomalies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per model, the `n` highest-scoring rows routed to anomalies."""
    # The explicit score filter reaches the Parquet scan; routing then tags the rows.
    high = model_scores(spark, data_dir).where(F.col("score") > 0.8)
    routed = routing.route_by_score(high).where(F.col("topic") == "anomalies")
    order = [F.col("score").desc(), F.col("record_id").asc(), F.col("scored_at").asc()]
    return routing.top_per_group(routed, ["model"], order, n).select(
        "model", F.col("rank").cast("int"), "record_id", "score", "scored_at")


def sample_predictions(spark: SparkSession, data_dir: str, n: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per model, `n` random scored rows with true class, predicted class and score."""
    scored = model_scores(spark, data_dir).where(routing.numeric("score"))
    joined = scored.join(labelled_cases(spark, data_dir).select("record_id", LABEL), "record_id")
    picked = routing.sample_rows(joined, ["model"], ["model", "record_id", "scored_at", "score"], n, seed)
    return picked.select("model", "record_id", F.col(LABEL).cast("int").alias(LABEL),
                         (F.col("score") > 0.5).cast("int").alias("predicted"), "score")


def routed_row_messages(scores: DataFrame, cases: DataFrame) -> DataFrame:
    """Score rows joined to their case and routed by the 0.8 and 0.2
    thresholds; unrouted rows are dropped. `value` is the case as row text."""
    joined = scores.join(cases, "record_id")
    routed = routing.route_by_score(joined).where(F.col("topic").isNotNull())
    return routed.select("record_id", "model", "score", "topic",
                         encoding.row_message(FEATURES, LABEL).alias("value"))


def lstm_detect_publish(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """Route scored cases, publish each routed case as a row message to its
    topic, and write the per-model anomaly rate of the scored cases beside the
    messages. Scores without a case count in neither.

    Without Kafka servers the topics are Parquet folders in a run folder under
    the session's shared folder; the result is read back from there.
    """
    cases = labelled_cases(spark, data_dir)
    scores = model_scores(spark, data_dir).join(cases.select("record_id"), "record_id", "left_semi")
    messages = routed_row_messages(scores, cases)
    out = run_dir(spark, "lstm_detect_publish")
    topics = os.path.join(out, "topics")
    outputs.publish(messages, servers=servers, path=topics, extra=("record_id", "model", "score"))
    outputs.write_csv(routing.anomaly_rate(scores), os.path.join(out, "anomaly_rate"), single_file=True)
    if servers:
        return messages
    return spark.read.parquet(topics).select("record_id", "model", "score", "topic", "value")


# DuckDB statements stating the same results over the same tables.
BINARIZE_SCORES_SQL = """
SELECT record_id, model, score, scored_at,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted
FROM model_scores"""

ROUTE_BY_PREDICTION_SQL = """
SELECT record_id, model, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN score > 0.5 THEN 'anomalies' ELSE 'normal_data' END AS topic
FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)"""

ROUTE_BY_SCORE_SQL = """
SELECT record_id, model, score, scored_at,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 0.8 THEN 'anomalies'
            WHEN score <= 0.2 THEN 'normal_data' END AS topic
FROM model_scores"""

ANOMALY_RATE_SQL = """
SELECT model, count(*)::BIGINT AS total_rows,
       count(CASE WHEN NOT isnan(score) AND score > 0.8 THEN 1 END)::BIGINT AS anomalies,
       CAST(round(CAST(count(CASE WHEN NOT isnan(score) AND score > 0.8 THEN 1 END) AS DECIMAL(38, 18))
                  / count(*), 4) AS DOUBLE) AS anomaly_ratio
FROM model_scores GROUP BY model"""

PREVIEW_ANOMALIES_SQL = """
SELECT model, rank::INTEGER AS rank, record_id, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, record_id, scored_at) AS rank
  FROM model_scores WHERE score > 0.8 AND NOT isnan(score)) WHERE rank <= 20"""
