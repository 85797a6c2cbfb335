"""Alarm episodes: each device's anomalous records, grouped while they follow
each other closely, so that staff get one alert per disturbance.

The stream keeps every device's episodes in its state. New alarms are merged
with them as intervals are, so an alarm that comes late counts as if it had
come on time, and may join two episodes into one. What changes is written out
per micro-batch; the last change of an episode holds."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripwire.operators import cleaning
from tripwire.plans.feed import DECODED_VALUE_SQL, OUTCOME_SQL, TYPED_CASE_COLUMNS_SQL, cleaning_cells_sql
from tripwire.schema import LABEL
from tripwire.session import run_dir, ship_package
from tripwire.streaming.feed import decode_records, raw_feed, start_writer

QUIET_MINUTES = 60


def merge_episodes(episodes: np.ndarray, quiet: int) -> np.ndarray:
    """Episodes (rows: first time, last time, alarms) in order of time, joined
    where the next one begins less than `quiet` after all earlier ones end."""
    starts, ends, alarms = episodes[:, np.argsort(episodes[0], kind="stable")]
    if not len(starts):
        return episodes
    heads = np.append(0, 1 + np.flatnonzero(starts[1:] - np.maximum.accumulate(ends)[:-1] >= quiet))
    return np.stack([starts[heads], np.maximum.reduceat(ends, heads), np.add.reduceat(alarms, heads)])


def episode_changes(alarms: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Changes of episodes for a stream of `device` and `timestamp`: device,
    started_at, ended_at and alarms. An episode that begins at another time now,
    or has become part of one, is listed with 0 alarms."""
    ship_package(alarms.sparkSession)
    quiet = quiet_minutes * 60_000_000

    def merge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = np.array(state.get, np.int64) if state.exists else np.zeros((3, 0), np.int64)
        now = before
        for frame in frames:
            times = frame["time"].to_numpy(np.int64)
            now = merge_episodes(np.concatenate([now, [times, times, np.ones_like(times)]], axis=1), quiet)
        state.update(tuple(row.tolist() for row in now))
        known, left = set(zip(*before.tolist())), set(now[0].tolist())
        changed = [e for e in zip(*now.tolist()) if e not in known]
        changed += [(start, end, 0) for start, end, _ in known if start not in left]
        yield pd.DataFrame([(key[0], *e) for e in changed], columns=["device", "started_at", "ended_at", "alarms"])

    times = alarms.select("device", F.unix_micros("timestamp").alias("time"))
    changes = times.groupBy("device").applyInPandasWithState(
        merge, "device string, started_at bigint, ended_at bigint, alarms bigint",
        "started_at array<bigint>, ended_at array<bigint>, alarms array<bigint>", "append", GroupStateTimeout.NoTimeout)
    return changes.select("device", F.timestamp_micros("started_at").alias("started_at"),
                          F.timestamp_micros("ended_at").alias("ended_at"), "alarms")


def write_episodes(feed: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                   quiet_minutes: int = QUIET_MINUTES) -> StreamingQuery:
    """Clean a Kafka-shaped stream, and keep the episodes of the records labelled 1
    that have a device: every micro-batch writes its changes to a folder of its
    own below `path`, which a batch that is run again replaces.

    Redelivered copies count once. Only the offsets of alarms are remembered for that."""
    records = decode_records(feed).withColumnRenamed("key", "device")
    cases = cleaning.classified_cases(records, ["partition", "offset", "device", "timestamp"])
    alarms = cases.where((F.col("outcome") == "accepted") & (F.col(LABEL) == 1) & F.col("device").isNotNull())
    alarms = alarms.select("partition", "offset", "device", "timestamp").dropDuplicates(["partition", "offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))

    return start_writer(episode_changes(alarms, quiet_minutes).writeStream.foreachBatch(write), checkpoint, trigger)


def current_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The episodes as they stand after the last micro-batch written to `path`."""
    last = F.max_by(F.struct("ended_at", "alarms"), "batch").alias("last")
    return (spark.read.parquet(path).groupBy("device", "started_at").agg(last)
            .where("last.alarms > 0").select("device", "started_at", "last.ended_at", "last.alarms"))


def alarm_episodes(spark: SparkSession, data_dir: str, servers: str | None = None, output_dir: str | None = None,
                   trigger: str | None = None) -> DataFrame:
    """Each device's alarms in topic `generated`, grouped as long as one comes
    less than an hour after the one before: device, started_at, ended_at and
    the number of alarms.

    A run with the `output_dir` of an earlier one continues where it stopped.
    With a `trigger` such as "5 seconds" the stream runs until it is stopped."""
    out = output_dir or run_dir(spark, "alarm_episodes")
    write_episodes(raw_feed(spark, data_dir, servers), os.path.join(out, "changes"), os.path.join(out, "checkpoint"),
                   trigger).awaitTermination()
    return current_episodes(spark, os.path.join(out, "changes"))


# The same result in DuckDB SQL over the feed table.
ALARM_EPISODES_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") {DECODED_VALUE_SQL.replace("value", "key")} AS device, timestamp,
         {DECODED_VALUE_SQL} AS value
  FROM feed_messages WHERE topic = 'generated'),
p AS (SELECT device, timestamp, {cleaning_cells_sql('value')} AS cells FROM r),
c AS (SELECT device, timestamp, {TYPED_CASE_COLUMNS_SQL} FROM p WHERE {OUTCOME_SQL} = 'accepted'),
a AS (SELECT device, timestamp,
             coalesce(timestamp - lag(timestamp) OVER w >= INTERVAL 60 MINUTE, true)::INTEGER AS opens
      FROM c WHERE class = 1 AND device IS NOT NULL WINDOW w AS (PARTITION BY device ORDER BY timestamp)),
e AS (SELECT device, timestamp, sum(opens) OVER (PARTITION BY device ORDER BY timestamp) AS episode FROM a)
SELECT device, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*)::BIGINT AS alarms
FROM e GROUP BY device, episode"""
