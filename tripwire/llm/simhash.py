"""Near-duplicate detection with SimHash fingerprints.

A document's 64-bit fingerprint sums up its word shingles. To find
fingerprints that differ in few bits, each is embedded as the bit counts of its
32 segments of two bits. Two fingerprints are at least as many bits apart as
the Manhattan distance of their counts, so close ones lie close on the grid of
counts: if the segments are divided into enough parts, the counts of one part
differ by one at most. Fingerprints are therefore joined on the grid cells of
each part, their own and the next ones, and pairs are verified bit by bit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.llm.scratch import written
from tripwire.session import ship_package

SEED = 42
SEGMENTS = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    if it is in over half of the shingles' hashes. A text of fewer words is one
    shingle; a text without words has the fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = [xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles]
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1)
    common = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int.from_bytes(np.packbits(common).tobytes(), "big", signed=True)


def _long(bits: int) -> Column:
    """A 64-bit pattern as a literal of Spark's signed type."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("bigint")


def grid_cells(code: str, max_bits: int) -> tuple[Column, Column]:
    """For a fingerprint column: the cells that it lies in, one per part of the
    grid, and the same with the cells next to them in which one count is higher."""
    low, high = F.col(code), F.shiftrightunsigned(code, 1)
    one, two = low.bitwiseXOR(high), low.bitwiseAND(high)
    every_other = _long(0x5555555555555555)
    # 32 counts of two bits each: 00, 01 or 10.
    counts = one.bitwiseAND(every_other).bitwiseOR(F.shiftleft(two.bitwiseAND(every_other), 1))
    parts = max_bits // 2 + 1
    own, near = [], []
    for part in range(parts):
        segments = range(part * SEGMENTS // parts, (part + 1) * SEGMENTS // parts)
        cell = counts.bitwiseAND(_long(sum(3 << 2 * s for s in segments)))
        at = lambda c: F.struct(F.lit(part).alias("part"), c.alias("cell"))
        own.append(at(cell))
        near.append(at(cell))
        for s in segments:
            count = F.shiftrightunsigned(counts, 2 * s).bitwiseAND(F.lit(3))
            near.append(F.when(count == 0, at(cell.bitwiseXOR(_long(1 << 2 * s))))
                        .when(count == 1, at(cell.bitwiseXOR(_long(3 << 2 * s)))))
    return F.array(*own), F.array_compact(F.array(*near))


def close_pairs(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs `a`, `b` of different values of the column `code` that differ in at
    most `max_bits` bits. `codes` holds every value once. A pair can be listed
    more than once."""
    own, near = grid_cells("code", max_bits)
    at_home = codes.select(F.inline(own), F.col("code").alias("a"))
    nearby = codes.select(F.inline(near), F.col("code").alias("b"))
    return (at_home.join(nearby, ["part", "cell"])
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_duplicates(df: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """`key`, `fingerprint` (16 hexadecimal digits) and `component_id` for every
    row of `df`: the smallest key among the documents that are linked to it,
    directly or through others, by fingerprints `max_bits` or fewer bits apart.

    Null, empty and blank texts share the fingerprint zero. Rows with a null
    key belong to groups like others but never name them; a group without any
    key has a null id. Repeated rows each get a row. Other columns are not kept."""
    spark = df.sparkSession
    ship_package(spark)
    kind = df.schema[key].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(codes, pa.int64())], names=["key", "code"])

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    docs = written(rows.mapInArrow(fingerprints, f"key {kind}, code bigint"), "fingerprints")
    classes = written(docs.groupBy("code").agg(F.min("key").alias("first")), "fingerprint-classes")
    groups = connected_components(close_pairs(classes.select("code"), max_bits))
    linked = written(classes.join(groups, classes["code"] == groups["node"]).select("code", "first", "component"),
                     "linked-classes")
    named = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = linked.join(named, "component").select("code", "smallest", F.lit(True).alias("linked"))
    named = written(classes.join(linked, "code", "left").select(
        "code", F.when(F.col("linked"), F.col("smallest")).otherwise(F.col("first")).alias("component_id")),
        "named-classes")
    return docs.join(named, "code").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("code"), 16, "0"))
                                           .alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """`df` with one document of each group of near duplicates, the one with the
    smallest `key` (nulls first, ties by a hash of the text). All columns are
    kept; of repeated rows one stays, and so does one of all texts without words."""
    own = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("id")
    docs = df.select(own, F.struct(*df.columns).alias("doc"))
    groups = near_duplicates(df.select(own, F.col(text).alias("text")), shingle, max_bits, "id", "text")
    first = groups.select(F.col("component_id").alias("first")).distinct()
    return (docs.join(first, F.col("id").eqNullSafe(F.col("first")), "left_semi").dropDuplicates(["id"]).select("doc.*"))
