"""Token ids in Parquet files that allow selective reads.

`<path>/tokens` holds one row per document in ascending key order: the key,
the file part, the document's first position in its part, its number of ids
and the list of ids. `<path>/parts` holds the position at which each part
starts. Keys and positions are delta-encoded, ids dictionary-encoded; row
groups and pages are small and indexed, so a reader of a few documents, or of
the lengths only, touches little of the files."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwire.llm.token_ids import broadcast_tokenizer, encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
BATCH = 250


def write_token_files(df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode `text` of every row and write the files to the new folder `path`.

    `end_id` follows each document's ids; null and empty texts hold it alone.
    Rows with equal keys stand next to each other in the order of their
    texts' hashes, null keys first. Other columns are not written."""
    source = broadcast_tokenizer(df.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, own = TaskContext.get().partitionId(), 0, encoder(source)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                rows = own.encode(batch.column(1).to_pylist(), end_id)
                sizes = np.array([len(r) // own.dtype.itemsize for r in rows], dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = np.frombuffer(b"".join(rows), dtype=own.dtype).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
                yield pa.record_batch([batch.column(0), pa.array(np.full(len(rows), part, dtype=np.int32)),
                                       pa.array(start + ends - sizes), pa.array(sizes), lists],
                                      names=[key, "part", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    rows = df.select(F.col(key), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("hash"))
    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
    ordered = rows.repartitionByRange(key, "hash").sortWithinPartitions(key, "hash")
    tokens = os.path.join(path, "tokens")
    (ordered.select(key, "text").mapInArrow(encode, schema).write
     .option("compression", "zstd")
     .option("parquet.compression.codec.zstd.level", 1)
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .parquet(tokens))
    parts = df.sparkSession.read.parquet(tokens).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file part: the only sums that need one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start")).write.parquet(
        os.path.join(path, "parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to `path`: key, start (number of ids of all
    documents before it), n_tokens and ids. Columns that are not selected are
    not read, and filters on the key skip row groups and pages."""
    tokens = spark.read.parquet(os.path.join(path, "tokens"))
    parts = spark.read.parquet(os.path.join(path, "parts"))
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return tokens.join(parts, "part").select(tokens.columns[0], start, "n_tokens", "ids")
