"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal segments. Every shard owns several segments (its
virtual nodes), and a key belongs to the first owned segment at or clockwise
of its own. A shard takes rows only up to its capacity; rows that find it full
continue clockwise to the next shard with room. Adding rows or shards
therefore moves few rows, while no shard exceeds its share.

Which shard a row gets depends on how many rows each segment holds, so only
those counts (one per segment, a fixed number) reach the driver. Rows are
ranked within their segment and look up the shard that takes their rank.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEGMENT_BITS = 12


def clockwise_shards(shards: int, virtual_nodes: int, segments: int) -> list[list[int]]:
    """For each segment, all shards in the order in which its rows ask them."""
    owner: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            at = int.from_bytes(hashlib.md5(f"{shard}:{node}".encode()).digest()[:8], "big") % segments
            owner.setdefault(at, shard)
    marks = sorted(owner)
    after = []
    for i in range(len(marks)):
        turn = dict.fromkeys(owner[m] for m in marks[i:] + marks[:i])
        after.append([*turn, *(s for s in range(shards) if s not in turn)])
    orders, i = [], 0
    for segment in range(segments):
        while i < len(marks) and marks[i] < segment:
            i += 1
        orders.append(after[i % len(marks)])
    return orders


def allot(counts: dict[int, int], orders: list[list[int]], capacity: Sequence[int]) -> list[dict]:
    """Runs of ranks per segment with the shard that takes them.

    First every segment offers its rows to its own shard, then what was
    refused to the next shard clockwise, and so on. `slot` is the position in
    the shard of the run's first row; slots of a shard have no gaps."""
    room, used = list(capacity), [0] * len(capacity)
    placed = dict.fromkeys(counts, 0)
    runs = []
    for turn in range(len(capacity)):
        for segment in sorted(counts):
            shard = orders[segment][turn]
            take = min(counts[segment] - placed[segment], room[shard])
            if take > 0:
                first = placed[segment]
                runs.append({"segment": segment, "first": first, "last": first + take - 1,
                             "shard": shard, "slot": used[shard]})
                placed[segment] += take
                room[shard] -= take
                used[shard] += take
    return runs


def ring_shards(df: DataFrame, key: str | Column, shards: int = 16, virtual_nodes: int = 64,
                slack: float = 0.0) -> DataFrame:
    """`df` with the columns `shard` (int, from 0) and `slot` (long, gapless
    from 0 in each shard), which replace columns of those names.

    A shard's capacity is its even share of the rows times 1 + `slack`; with
    no slack, shard sizes differ by one row at most. Rows with a null key form
    one more key. Rows with equal keys are placed one after the other. An
    empty input gives an empty result. Pass narrow rows: all columns are
    shuffled once."""
    spark = df.sparkSession
    ring_key = F.col(key) if isinstance(key, str) else key
    rows = df.drop("shard", "slot")
    names = rows.columns
    rows = rows.select(F.struct(*[rows[c] for c in names]).alias("row"), F.xxhash64(ring_key).alias("place"))
    rows = rows.withColumn("segment", F.shiftrightunsigned("place", 64 - SEGMENT_BITS).cast("int"))
    counts = {r["segment"]: r["count"] for r in rows.groupBy("segment").count().collect()}
    total = sum(counts.values())
    places = max(total, int(total * (1 + slack)))
    capacity = [places // shards + (s < places % shards) for s in range(shards)]
    runs = allot(counts, clockwise_shards(shards, virtual_nodes, 1 << SEGMENT_BITS), capacity)
    fields = "array<struct<segment:int,first:bigint,last:bigint,shard:int,slot:bigint>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(runs)), fields)))
    in_segment = Window.partitionBy("segment").orderBy("place")
    ranked = rows.withColumn("rank", F.row_number().over(in_segment).cast("long") - 1)
    # A segment has at most one run per shard, so this table's size is fixed by the parameters.
    placed = ranked.join(F.broadcast(table), [ranked["segment"] == table["segment"],
                                              ranked["rank"].between(table["first"], table["last"])])
    return placed.select(*[F.col("row").getField(c).alias(c) for c in names], table["shard"],
                         (table["slot"] + ranked["rank"] - table["first"]).alias("slot"))
