"""Writers: CSV exports, topic outputs and small reports."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

#: Keeps text as it is: blanks at its ends, line breaks and quotes, the latter doubled.
KEEP_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def new_version(output_dir: str) -> str:
    """A folder below `output_dir` for one run. Names sort by time, so a new run
    replaces earlier output for readers without removing any file."""
    return os.path.join(output_dir, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")


def current_version(spark: SparkSession, output_dir: str, last_written: str) -> str | None:
    """The newest complete version below `output_dir`: the last one in which
    Spark has finished writing `last_written`, the output that a run writes last."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(output_dir, "*", last_written, "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = sorted(str(f.getPath().getParent().getParent().getName()) for f in found or ())
    return os.path.join(output_dir, versions[-1]) if versions else None


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header to a new folder (an existing one is an error:
    jobs write into folders made for their own run). `single_file`
    coalesces to one task and is meant only for small exports. Text reads back
    unchanged with the same options, `multiLine`, and a `nullValue` other than
    the empty text: nulls are empty cells, and empty texts are quoted ones."""
    out = df.coalesce(1) if single_file else df
    out.write.options(**KEEP_TEXT).csv(path)


def publish(df: DataFrame, value: str = "value", topic: str = "topic", key: str | None = None,
            servers: str | None = None, path: str | None = None, extra: tuple[str, ...] = ()) -> None:
    """Send each row to the topic named in its `topic` column; rows with a
    null topic are not sent.

    With `servers`, rows go to Kafka (key, value, topic); Kafka delivery is at
    least once. Otherwise rows are appended to Parquet files under `path`,
    one folder per topic, together with the `extra` columns.
    """
    routed = df.where(df[topic].isNotNull())
    if servers:
        cols = [routed[value].cast("string").alias("value"), routed[topic].alias("topic")]
        if key is not None:
            cols.insert(0, routed[key].cast("string").alias("key"))
        (routed.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).save())
        return
    if path is None:
        raise ValueError("publish needs Kafka servers or an output path")
    cols = [*extra, *([key] if key else []), value, topic]
    routed.select(*cols).write.mode("append").partitionBy(topic).parquet(path)
