"""Reading the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripwire.schema import FEATURES, LABEL


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed case table: record_id, the 21 features and class."""
    return read_table(spark, data_dir, "labelled_cases").select("record_id", *FEATURES, LABEL)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores that model versions gave to cases: record_id, model, score, scored_at."""
    return read_table(spark, data_dir, "model_scores").select("record_id", "model", "score", "scored_at")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the message topic with Kafka's source schema."""
    return read_table(spark, data_dir, "feed_messages")


def feed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes that staff confirmed for records: outcome_id, partition, offset, class, confirmed_at."""
    return read_table(spark, data_dir, "feed_outcomes").select("outcome_id", "partition", "offset", LABEL, "confirmed_at")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of CSV files landed from the topic: file_name, line_no, line."""
    return read_table(spark, data_dir, "landed_lines").select("file_name", "line_no", "line")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
