"""Streaming jobs: drained results equal the batch statements, and restarts
from a checkpoint neither lose nor repeat records."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripwire.streaming import scores as score_streams


def _split_feed(spark, folder, parts):
    """Write the feed as `parts` Parquet files, each its own arrival."""
    feed = spark.read.parquet(data_dir("odd") + "/feed_messages.parquet")
    chunks = feed.randomSplit([1.0] * parts, seed=5)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"chunk{i}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(src, dst):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dst, os.path.basename(src) + "-" + name))


def test_rate_restart_does_not_double_count(spark, scratch_dir):
    scores = spark.read.parquet(data_dir("odd") + "/model_scores.parquet")
    inbox = os.path.join(scratch_dir, "scores")
    halves = scores.randomSplit([1.0, 1.0], seed=3)
    halves[0].write.parquet(os.path.join(inbox, "a"))
    out, ck = os.path.join(scratch_dir, "rates"), os.path.join(scratch_dir, "ck")

    def run():
        stream = spark.readStream.schema(scores.schema).parquet(os.path.join(inbox, "*"))
        score_streams.rate_stream(stream, out, ck).awaitTermination()

    run()
    halves[1].write.parquet(os.path.join(inbox, "b"))
    run()
    got = {r["model"]: (r["total_rows"], r["anomalies"]) for r in score_streams.current_rates(spark, out).collect()}
    want = {r["model"]: (r["n"], r["a"]) for r in scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~F.isnan("score") & (F.col("score") > 0.8), 1)).alias("a")).collect()}
    assert got == want
