"""Short codes for vectors: each is cut into parts, and each part is replaced by
the number of the nearest entry of that part's codebook.

The nearest entry is found with pivots, fixed points whose distances to all
parts are computed once and kept. In each round only the pivots' distances to
the codebook's entries are new. The difference between a part's and an entry's
distance to a pivot never exceeds the distance between them, so the largest
difference is a lower bound. Entries are tried in the order of their bounds,
and those whose bound exceeds the best distance found are never compared."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.scratch import written
from tripwire.session import ship_package

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 16
#: Components lie within these bounds, so that squared distances of parts of up to 2048 components fit 64 bits.
LIMIT = 1 << 24
#: Vectors compared at once, and entries compared with each before the others are ruled out.
AT_ONCE = 2048
TRIED_FIRST = 8


@dataclass
class Codebooks:
    """Per part the entries (rows of integers), as they stand after the last round."""
    entries: list[np.ndarray]

    def sha256(self) -> str:
        """Of all components as decimal numbers joined by commas, by part, entry and position."""
        return hashlib.sha256(",".join(str(c) for e in self.entries for c in e.ravel().tolist()).encode()).hexdigest()


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two integer matrices."""
    return np.sqrt(((points[:, None, :] - others[None, :, :]) ** 2).sum(axis=2))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: the first one, then each time the one farthest from those chosen."""
    chosen = [0]
    nearest = distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    entries_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `points` the number of its nearest entry, the smaller one
    on a tie, and the squared distance. Exact: bounds are only used to skip."""
    bounds = np.zeros((len(points), len(entries)), np.float32)
    for mine, theirs in zip(to_pivots.T, entries_to_pivots.T):
        np.maximum(bounds, np.abs(mine[:, None].astype(np.float32) - theirs[None, :].astype(np.float32)), out=bounds)
    first = np.argpartition(bounds, min(TRIED_FIRST, len(entries)) - 1, axis=1)[:, :TRIED_FIRST]
    squared = ((points[:, None, :] - entries[first]) ** 2).sum(axis=2)
    best = squared.min(axis=1)
    number = np.where(squared == best[:, None], first, len(entries)).min(axis=1)
    # Rounding moves a bound by less than a millionth of the distances it is made of.
    slack = 1 + 1e-6 * (to_pivots.max(axis=1) + entries_to_pivots.max())
    open_pairs = bounds <= (np.sqrt(best) + slack)[:, None]
    np.put_along_axis(open_pairs, first, False, axis=1)
    rows, others = np.nonzero(open_pairs)
    if len(rows):
        squared = ((points[rows] - entries[others]) ** 2).sum(axis=1)
        order = np.lexsort((others, squared, rows))
        rows, others, squared = rows[order], others[order], squared[order]
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        rows, others, squared = rows[heads], others[heads], squared[heads]
        better = (squared < best[rows]) | ((squared == best[rows]) & (others < number[rows]))
        best[rows[better]], number[rows[better]] = squared[better], others[better]
    return number, best


def cut_points(width: int, parts: int) -> list[tuple[int, int]]:
    """Where the parts of a vector begin and end; the first ones are longer if the width does not divide."""
    ends = np.cumsum([len(p) for p in np.array_split(np.arange(width), parts)]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def encode_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (),
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """`key`, the columns `keep`, `code` (array of entry numbers, one per part)
    and `error` (the summed squared distances to those entries) for every usable
    vector, and the codebooks.

    A component x counts as the integer floor(1024 x), held within 2^24 to both
    sides. Codebooks begin as the vectors with the smallest keys (nulls last,
    ties by the vectors' components). In each round every entry becomes the
    floor of its parts' mean; an entry without parts stays.

    Vectors that are null, empty, or hold null or non-finite components are left
    out, and so are those of another length than the commonest (the longest on a
    tie). Repeated rows each get a row. Without any vector the result is empty."""
    spark = df.sparkSession
    ship_package(spark)
    ints = F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(
        x.cast("double") * SCALE))).cast("int"))
    usable = F.size(vector) > 0
    usable &= ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.where(F.coalesce(usable, F.lit(False))).select(
        F.struct(F.col(key).alias("key"), *keep).alias("row"), ints.alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else parts
    rows = rows.where(F.size("vector") == width)
    first = rows.orderBy(F.col("row.key").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), width)
    cuts = cut_points(width, parts)
    books = [start[:, a:b] for a, b in cuts]
    out = df.select(F.col(key), *keep).schema.simpleString()[len("struct<"):-1]
    if not first:
        return spark.createDataFrame([], f"{out}, code array<int>, error bigint"), Codebooks(books)
    pivots = [choose_pivots(b) for b in books]

    def vectors_of(column: pa.ListArray, kind: type) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            points = vectors_of(batch.column(1), np.int64)
            far = np.concatenate([distances(points[:, a:b], p) for (a, b), p in zip(cuts, pivots)], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(far) + 1, dtype=np.int32) * far.shape[1], pa.array(far.ravel()))
            yield pa.record_batch([*batch.columns, lists], names=["row", "vector", "to_pivots"])

    kind = rows.schema["row"].dataType.simpleString()
    measured = written(rows.mapInArrow(measure, f"row {kind}, vector array<int>, to_pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, books: list[np.ndarray], known: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The batch's vectors, and per part their entries' numbers and squared distances."""
        points, far = vectors_of(batch.column(1), np.int64), vectors_of(batch.column(2), np.float64)
        fars = np.split(far, np.cumsum([len(p) for p in pivots])[:-1], axis=1)
        found = [nearest_entries(points[:, a:b], f, e, k) for (a, b), f, e, k in zip(cuts, fars, books, known)]
        return points, np.stack([n for n, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def sums(books: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = [distances(e, p) for e, p in zip(books, pivots)]
            totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books]
            for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
                points, numbers, _ = assigned(batch, books, known)
                for (a, b), number, total in zip(cuts, numbers.T, totals):
                    np.add.at(total[:, :-1], number, points[:, a:b])
                    total[:, -1] += np.bincount(number, minlength=len(total))
            for part, total in enumerate(totals):
                used = np.flatnonzero(total[:, -1])
                at = np.tile(np.arange(total.shape[1]), len(used))
                yield pa.record_batch([pa.array(np.full(len(at), part, np.int32)),
                                       pa.array(np.repeat(used, total.shape[1]).astype(np.int32)),
                                       pa.array(at.astype(np.int32)), pa.array(total[used].ravel())],
                                      names=["part", "entry", "position", "total"])
        return run

    for _ in range(rounds):
        # As many rows as the codebooks have components, and a count per entry, reach the driver.
        found = (measured.mapInArrow(sums(books), "part int, entry int, position int, total bigint")
                 .groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).toPandas())
        books = [b.copy() for b in books]
        for (part, entry), own in found.groupby(["part", "entry"]):
            *total, count = own.sort_values("position")["total"].tolist()
            books[part][entry] = [t // count for t in total]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [distances(e, p) for e, p in zip(books, pivots)]
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            _, numbers, errors = assigned(batch, books, known)
            codes = pa.ListArray.from_arrays(np.arange(len(numbers) + 1, dtype=np.int32) * parts,
                                             pa.array(numbers.astype(np.int32).ravel()))
            yield pa.record_batch([batch.column(0), codes, pa.array(errors.sum(axis=1))], names=["row", "code", "error"])

    coded = measured.mapInArrow(encode, f"row {kind}, code array<int>, error bigint")
    return coded.select(F.col("row.key").alias(key), *[F.col("row")[c].alias(c) for c in keep], "code",
                        "error"), Codebooks(books)
