"""Streaming jobs over model scores: routing to per-topic outputs and a
running per-model anomaly rate."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwire.operators import routing
from tripwire.plans.routing import ANOMALY_RATE_SQL, ROUTE_BY_SCORE_SQL
from tripwire.session import run_dir
from tripwire.sources import streams
from tripwire.sources.tables import table_path
from tripwire.streaming.feed import start_writer

SCORE_COLUMNS = ["record_id", "model", "score", "scored_at"]


def route_stream(scores: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Route each score row by the 0.8 and 0.2 thresholds and append routed
    rows to Parquet folders partitioned by topic; unrouted rows are not written."""
    routed = routing.route_by_score(scores.select(*SCORE_COLUMNS)).where(F.col("topic").isNotNull())
    return start_writer(routed.writeStream.format("parquet").partitionBy("topic").outputMode("append"), checkpoint,
                        trigger, path)


def rate_stream(scores: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep per-model totals and anomalies in streaming state; after every
    micro-batch the complete table of running rates is written to
    `<path>/batch=<id>`, so the folder with the highest id is current. A
    re-run batch replaces only its own folder."""
    rates = routing.anomaly_rate(scores)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))

    return start_writer(rates.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


def stream_route_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        trigger: str | None = None) -> DataFrame:
    """model_scores read as a stream and routed into per-topic folders; the
    result is what the folders hold once the stream is drained.

    A run with the `output_dir` of an earlier one continues where it stopped.
    With a `trigger` such as "5 seconds" the stream runs until it is stopped."""
    out = output_dir or run_dir(spark, "stream_route_scores")
    scores = streams.read_files(spark, table_path(data_dir, "model_scores"))
    route_stream(scores, os.path.join(out, "topics"), os.path.join(out, "checkpoint"), trigger).awaitTermination()
    return spark.read.parquet(os.path.join(out, "topics")).select(*SCORE_COLUMNS, "topic")


def stream_anomaly_rate(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        trigger: str | None = None) -> DataFrame:
    """Running per-model anomaly rate over model_scores read as a stream.
    `output_dir` and `trigger` are as in `stream_route_scores`."""
    out = output_dir or run_dir(spark, "stream_anomaly_rate")
    scores = streams.read_files(spark, table_path(data_dir, "model_scores"))
    rate_stream(scores, os.path.join(out, "rates"), os.path.join(out, "checkpoint"), trigger).awaitTermination()
    return current_rates(spark, os.path.join(out, "rates"))


def current_rates(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete table of running rates written by `rate_stream`."""
    rates = spark.read.parquet(path)
    latest = rates.agg(F.max("batch")).first()[0]
    return rates.where(F.col("batch") == latest).select("model", "total_rows", "anomalies", "anomaly_ratio")


# The same results in DuckDB SQL over the scores table.
STREAM_ROUTE_SCORES_SQL = f"SELECT * FROM ({ROUTE_BY_SCORE_SQL}) WHERE topic IS NOT NULL"

STREAM_ANOMALY_RATE_SQL = ANOMALY_RATE_SQL
