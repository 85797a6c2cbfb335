"""Alarm episodes equal the batch statement whatever the order of arrival and
across restarts, and late alarms join episodes."""

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.conftest import assert_matches_sql, assert_same_rows, data_dir, duckdb_frame, rows_of
from tripwire.streaming import alarms

COLUMNS = ["device", "started_at", "ended_at", "alarms"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    assert_matches_sql(alarms.alarm_episodes(spark, data_dir(folder)), alarms.ALARM_EPISODES_SQL, data_dir(folder))


def test_order_of_arrival_and_restarts_change_nothing(spark, scratch_dir):
    feed = spark.read.parquet(data_dir("odd") + "/feed_messages.parquet")
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "changes")
    for i, chunk in enumerate(feed.randomSplit([1.0] * 4, seed=8)):
        # Random chunks: every device's alarms arrive out of order, and copies in other batches.
        chunk.unionByName(feed.sample(0.1, seed=i)).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(feed.schema).parquet(inbox).where("topic = 'generated'")
        alarms.write_episodes(stream, out, os.path.join(scratch_dir, "ck")).awaitTermination()
    found = alarms.current_episodes(spark, out).toPandas()
    assert_same_rows(rows_of(found, COLUMNS), rows_of(duckdb_frame(alarms.ALARM_EPISODES_SQL, data_dir("odd")), COLUMNS))


def test_a_late_alarm_joins_two_episodes(spark, scratch_dir):
    # Payloads made up for the test: all features 0, class 1.
    value, start = (",".join(["0"] * 21) + ",1").encode(), datetime(2026, 1, 5, 12)
    minutes = [[0, 100], [50], [-59, 160]]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp, timestampType int"
    inbox, out, seen = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "changes"), []
    for i, batch in enumerate(minutes):
        rows = [(b"icu", value, 0, 10 * i + m % 7, start + timedelta(minutes=m), 0) for m in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        alarms.write_episodes(stream, out, os.path.join(scratch_dir, "ck")).awaitTermination()
        seen.append(sorted(((r["started_at"] - start).seconds // 60 - 1440 * (r["started_at"] < start),
                            (r["ended_at"] - start).seconds // 60, r["alarms"])
                           for r in alarms.current_episodes(spark, out).collect()))
    assert seen == [[(0, 0, 1), (100, 100, 1)], [(0, 100, 3)], [(-59, 100, 4), (160, 160, 1)]]


def test_merging_in_any_order():
    draw = random.Random(3)
    for _ in range(50):
        times = [draw.randrange(400) for _ in range(draw.randrange(1, 60))]
        want = []
        for t in sorted(times):
            if want and t - want[-1][1] < 10:
                want[-1] = (want[-1][0], t, want[-1][2] + 1)
            else:
                want.append((t, t, 1))
        episodes = np.zeros((3, 0), np.int64)
        while times:
            batch, times = np.array(times[:7]), times[7:]
            episodes = alarms.merge_episodes(np.concatenate([episodes, [batch, batch, np.ones_like(batch)]], axis=1), 10)
        assert list(zip(*episodes.tolist())) == want
