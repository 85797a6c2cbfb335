"""Removal of passages that occur again anywhere, found with suffix arrays.

Every string of the given length holds one anchor: the short string in it whose
hash is smallest. Equal strings have equal anchors, so the starts of all strings
are dealt out by anchor, as stretches of text around each of its occurrences.
Equal stretches are counted and kept once. Where different stretches share an
anchor, a suffix array over them shows which of their strings are equal: those
next to each other in order whose common prefix is long enough.

An anchor of a very common passage has more different stretches than one task
should sort. Those are cut into shorter ones, dealt out by the text that all
strings of a piece share, and handled in the same way. Pieces of one string each
need no more sorting, so this ends, and the result is exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.lines import let
from tripwire.llm.scratch import written
from tripwire.llm.suffixes import common_prefixes, suffix_array
from tripwire.session import ship_package

LENGTH = 400
#: Bytes of an anchor, a power of two.
ANCHOR = 64
#: Starts of strings looked at in one go.
STARTS_AT_ONCE = 1 << 20
#: Different stretches of one anchor that are sorted in one task, and bytes of text sorted together.
STRETCHES = 512
SORTED_BYTES = 256 << 10
ROWS_AT_ONCE = 256
#: Starts per piece when stretches are cut, first and then again.
PIECES = (16, 1)

CLASS = ["anchor", "a", "b"]
RUNS = "array<struct<first:int,last:int>>"


def hash_grams(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every string of `size` bytes (a power of two) in `text`."""
    hashes, factor, done = text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while done < size:
        hashes = hashes[:-done] * np.uint64(factor) + hashes[done:]
        factor, done = factor * factor % (1 << 64), done * 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def anchored_stretches(text: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The strings of `length` bytes in texts that end at `ends`, as runs with the
    same anchor: first start, number of starts, place of the anchor and its hash."""
    count = len(text) - length + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes, width = hash_grams(text, gram), length - gram + 1
    # The upper half of a hash decides; on a tie the place does, so that the first one wins.
    ranks = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.append(ranks, np.full(-len(ranks) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(onward[:count], up_to[width - 1:width - 1 + count])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(count)
    anchors[starts + length > ends[np.searchsorted(ends, starts, "right")]] = -1
    heads = np.flatnonzero(np.diff(anchors, prepend=-2))
    numbers = np.diff(np.append(heads, count))
    inside = anchors[heads] >= 0
    heads, numbers = heads[inside], numbers[inside]
    return heads, numbers, anchors[heads], hashes[anchors[heads]].view(np.int64)


def _places(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each text: id, at, starts, lead (from the first start to the anchor), anchor, and a hash."""
    for batch in batches:
        ids, texts = batch.columns
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        data, ends = b"".join(texts.to_pylist()), np.cumsum(sizes)
        for at in range(0, len(data), STARTS_AT_ONCE):
            piece = data[at:at + STARTS_AT_ONCE + length - 1]
            heads, numbers, anchors, hashes = anchored_stretches(np.frombuffer(piece, np.uint8), ends - at, length,
                                                                  gram)
            digests = b"".join(xxhash.xxh3_128_digest(piece[s:s + n + length - 1])
                               for s, n in zip(heads.tolist(), numbers.tolist()))
            a, b = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            docs = np.searchsorted(ends, heads + at, "right")
            yield pa.record_batch([ids.take(pa.array(docs)), pa.array(heads + at - (ends - sizes)[docs]),
                                   pa.array(numbers.astype(np.int32)), pa.array((anchors - heads).astype(np.int32)),
                                   pa.array(hashes), pa.array(a.copy()), pa.array(b.copy())],
                                  names=["id", "at", "starts", "lead", *CLASS])


def _sorted_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts in stretches, which come ordered by anchor."""
    for table in _whole_anchors(batches):
        stretches, starts = table["bytes"].to_pylist(), table["starts"].to_numpy()
        data = b"".join(stretches)
        begins = np.cumsum([0, *map(len, stretches)])[:-1]
        own = np.concatenate([np.arange(b, b + n) for b, n in zip(begins, starts)])
        is_own = np.zeros(len(data), bool)
        is_own[own] = True
        order = suffix_array(data, length)
        order = order[is_own[order]]
        equal = common_prefixes(data, order, length) == length
        again = np.zeros(len(data) + 1, bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        for b, n, copies in zip(begins, starts, table["copies"].to_numpy()):
            again[b:b + n] |= copies > 1
        runs = []
        for b, n in zip(begins, starts):
            edges = np.flatnonzero(np.diff(again[b:b + n].astype(np.int8), prepend=0, append=0))
            runs.append([{"first": f, "last": e - 1} for f, e in edges.reshape(-1, 2).tolist()])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        yield pa.record_batch([*[table[c].combine_chunks() for c in CLASS], pa.array(runs, kind)], names=[*CLASS, "runs"])


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come ordered by anchor, in tables of about SORTED_BYTES that never split an anchor's rows."""
    held = None
    for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if pc.sum(pc.binary_length(held["bytes"])).as_py() >= SORTED_BYTES:
            last = pc.index(held["anchor"], held["anchor"][-1]).as_py()
            if last:
                yield held.slice(0, last)
                held = held.slice(last)
    if held is not None:
        yield held


def _pieces(stretches: DataFrame, step: int, length: int) -> DataFrame:
    """Stretches cut into pieces of `step` starts, counted from the anchor back.
    The text that all strings of a full piece share stands in for the anchor."""
    number = F.sequence(F.floor((F.col("lead") - F.col("starts") + 1) / step), F.floor(F.col("lead") / step))
    latest = F.col("lead") - F.col("number") * step
    first = F.greatest(latest - step + 1, F.lit(0))
    last = F.least(latest, F.col("starts") - 1)
    cut = stretches.select(F.struct(*CLASS).alias("id"), "copies", "lead", "starts", "bytes", F.explode(number).alias("number"))
    cut = cut.select("id", "copies", "bytes", latest.cast("int").alias("latest"), first.cast("int").alias("at"),
                     (last - first + 1).cast("int").alias("starts"))
    shared = F.substring("bytes", F.col("latest") + 1, F.lit(length - step + 1))
    own = F.substring("bytes", F.col("at") + 1, F.col("starts") + length - 1)
    return cut.select("id", F.col("at").cast("bigint").alias("at"), "starts", (F.col("latest") - F.col("at")).alias("lead"),
                      F.xxhash64(shared).alias("anchor"), F.xxhash64(own).alias("a"),
                      F.xxhash64(F.lit("second"), own).alias("b"), "copies")


def _repeated(places: DataFrame, texts: DataFrame, length: int, most: int, steps: tuple[int, ...]) -> DataFrame:
    """Per different stretch (`anchor`, `a`, `b`) of `places` the runs of starts
    whose strings occur again; stretches without any are left out. `texts` has
    the bytes of every `id`."""
    classes = places.groupBy(*CLASS).agg(F.sum("copies").alias("copies"), F.min(F.struct("id", "at")).alias("sample"),
                                         F.first("starts").alias("starts"), F.first("lead").alias("lead"))
    classes = written(classes, "stretches")
    shared = written(classes.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "shared-anchors")
    alone = classes.where("copies > 1").join(shared, "anchor", "left_anti").select(
        *CLASS, F.array(F.struct(F.lit(0).alias("first"), (F.col("starts") - 1).alias("last"))).alias("runs"))
    wanted = classes.join(shared, "anchor").groupBy("sample.id").agg(F.collect_list(
        F.struct(*CLASS, "copies", "starts", "lead", "kinds", "sample.at")).alias("wanted"))
    size = lambda w: w["starts"] + length - 1
    cut = let(F.col("bytes"), lambda own: F.transform("wanted", lambda w: F.struct(
        *[w[c].alias(c) for c in (*CLASS, "copies", "starts", "lead", "kinds")],
        F.substring(own, (w["at"] + 1).cast("int"), size(w)).alias("bytes"))))
    # Repeated rows have one id, so their stretches are read several times.
    stretches = written(texts.join(wanted, "id").select(F.inline(cut)).dropDuplicates(CLASS), "shared-stretches")
    few = stretches.where(F.col("kinds") <= most).select(*CLASS, "copies", "starts", "bytes")
    runs = alone.unionByName(few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _sorted_runs(batches, length), f"anchor bigint, a bigint, b bigint, runs {RUNS}"))
    many = stretches.where(F.col("kinds") > most)
    if steps and not many.isEmpty():
        pieces = written(_pieces(many, steps[0], length), "pieces")
        found = _repeated(pieces, many.select(F.struct(*CLASS).alias("id"), "bytes"), length, most, steps[1:])
        moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("at")).cast("int").alias("first"),
                                                       (r["last"] + F.col("at")).cast("int").alias("last")))
        runs = runs.unionByName(pieces.join(found, CLASS).select("id", moved.alias("runs")).groupBy("id").agg(
            F.flatten(F.collect_list("runs")).alias("runs")).select("id.*", "runs"))
    return written(runs.where(F.size("runs") > 0), "repeated-runs")


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    spans_kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, spans = [], []
        for text, firsts, lasts in zip(*(c.to_pylist() for c in batch.columns[1:])):
            merged: list[list[int]] = []
            for first, last in sorted(zip(firsts or (), lasts or ())):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last + length)
                else:
                    merged.append([first, last + length])
            edges = [0, *(e for span in merged for e in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, spans_kind)],
                              names=["key", "kept", "removed"])


def drop_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                           anchor: int = ANCHOR, most_stretches: int = STRETCHES) -> DataFrame:
    """For every row of `df` its `key`, `kept` (the UTF-8 bytes that remain) and
    `removed` (array of `start` and `end` of the maximal runs of bytes removed).

    A byte goes if a string of `length` bytes that covers it starts at any other
    place too, in the same text or another. All copies go, the first one as
    well. Texts are compared byte by byte, so a cut can fall inside a character.
    Null texts are empty. Repeated rows are copies of each other. Other columns
    are not kept. `most_stretches` is how much one task sorts; results do not
    depend on it, nor on `anchor`, a power of two below `length`."""
    ship_package(df.sparkSession)
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    own = F.struct(F.col(key).alias("key"), F.xxhash64(data).alias("hash"))
    docs = df.select(own.alias("id"), data.alias("bytes"))
    kind = docs.schema["id"].dataType.simpleString()
    places = docs.where(F.octet_length("bytes") >= length).mapInArrow(
        lambda batches: _places(batches, length, anchor),
        f"id {kind}, at bigint, starts int, lead int, anchor bigint, a bigint, b bigint")
    places = written(places.withColumn("copies", F.lit(1).cast("bigint")), "anchored-stretches")
    steps = tuple(s for s in PIECES if s <= length // 2)
    runs = _repeated(places, docs, length, most_stretches, steps)
    place = lambda end: F.transform("runs", lambda r: r[end] + F.col("at"))
    found = places.join(runs, CLASS).select("id", place("first").alias("first"), place("last").alias("last")).groupBy("id").agg(
        F.flatten(F.collect_list("first")).alias("first"), F.flatten(F.collect_list("last")).alias("last"))
    joined = docs.join(found, "id", "left").select("id.key", "bytes", "first", "last")
    return joined.mapInArrow(lambda batches: _cut(batches, length),
                             f"key {docs.schema['id'].dataType['key'].dataType.simpleString()}, kept binary, "
                             "removed array<struct<start:bigint,end:bigint>>").withColumnRenamed("key", key)
