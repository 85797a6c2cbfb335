"""Codes, codebooks and errors equal those of comparing every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from tripwire.llm import queries, vector_codes


def brute_force(rows, parts=4, entries=256, rounds=4):
    """(codes, errors, codebooks) by plain comparison of all parts with all entries."""
    ints = {k: [math.floor(1024 * x) for x in v] for k, v, _ in rows}
    size = len(next(iter(ints.values()))) // parts
    cut = {k: [v[p * size:(p + 1) * size] for p in range(parts)] for k, v in ints.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e
                        for i, e in enumerate(books[p])]
    found = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: [i for _, i in f] for k, f in found.items()}, {k: sum(d for d, _ in f) for k, f in found.items()}, books


def vectors(count, width, seed=1):
    draw = random.Random(seed)
    rows = [(i * 3, [float(np.float32(draw.gauss(0, 0.2))) for _ in range(width)], draw.choice([1, 2, None]))
            for i in range(count)]
    # Repeats and near repeats, so that many distances are equal.
    return rows + [(i * 3 + 1, v if i % 2 else [round(x, 1) for x in v], label) for i, v, label in rows[::3]]


SCHEMA = "vec_id long, embedding array<float>, label int"


def test_query_equals_brute_force(spark, scratch_dir):
    rows = vectors(330, 8)
    odd = [(-1, None, 1), (-2, [], 1), (-3, [1.0, None] * 4, 1), (-4, [float("nan")] * 8, 1), (-5, [float("inf")] * 8, 1),
           (-6, [0.5] * 12, 1)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(scratch_dir + "/embeddings.parquet")
    codes, errors, books = brute_force(rows)
    sha = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    labels = {}
    for k, _, label in rows:
        labels[label] = labels.get(label, 0) + errors[k]
    found = {r["vec_id"]: tuple(r)[1:] for r in queries.vector_codes(spark, scratch_dir).collect()}
    assert found == {k: ("".join(f"{i:02x}" for i in codes[k]), errors[k], labels[label], sha) for k, _, label in rows}


def test_fewer_vectors_than_entries_and_uneven_parts(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (1, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (None, [1e30, -1e30, 0.0, 0.0, 0.0], 1)]
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["error"] for r in coded.collect())) == [0, 0, 0]
    assert [b.shape for b in books.entries] == [(3, 2), (3, 1), (3, 1), (3, 1)]


def test_no_vectors(spark, scratch_dir):
    spark.createDataFrame([(1, None, 1)], SCHEMA).write.parquet(scratch_dir + "/embeddings.parquet")
    assert queries.vector_codes(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("spread", [1, 1000])
def test_pruning_never_changes_the_nearest_entry(spread):
    draw = np.random.default_rng(3)
    points, entries = draw.integers(-spread, spread + 1, (500, 6)), draw.integers(-spread, spread + 1, (40, 6))
    pivots = vector_codes.choose_pivots(entries, 5)
    number, squared = vector_codes.nearest_entries(points, vector_codes.distances(points, pivots), entries,
                                                   vector_codes.distances(entries, pivots))
    every = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (squared == every.min(1)).all()
