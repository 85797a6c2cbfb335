"""The counts of every order of filters equal those of applying the filters one by one."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tripwire.llm import filter_audit, queries

SCHEMA = "doc_id long, text string, source string, n int, a boolean, b boolean, c boolean"


def applied(rows, filters, lost):
    """Apply the filters in every order to the rows of each part."""
    out = {}
    parts = {r["source"] for r in rows}
    shapley = {}
    for part in parts:
        own = [r for r in rows if r["source"] == part]
        for order in permutations(filters):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if filters[name](r)]
                redundant = [r for r in gone if filters[name](r)]
                left, gone = [r for r in left if not filters[name](r)], gone + removed
                alone = [r for r in own if filters[name](r) and sum(map(bool, (f(r) for f in filters.values()))) == 1]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                out[part, "".join(order), step] = (len(left), len(removed), len(redundant), len(alone),
                                                   sum(map(bool, (lost(r) for r in removed))))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_applying_filters_one_by_one(spark):
    draw = random.Random(4)
    rows = [dict(doc_id=i, text="x", source=draw.choice(["web", "web", "books", None]), n=draw.choice([0, 1, None]),
                 **{f: draw.choice([True, False, None]) for f in "abc"}) for i in range(200)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    found = filter_audit.audit_filters(df, {f: F.col(f) for f in "abc"}, "source", {"n_lost": F.col("n") == 1}).collect()
    want = applied(rows, {f: lambda r, f=f: r[f] for f in "abc"}, lambda r: r["n"] == 1)
    assert {(r["part"], "".join(r["filter_order"]), r["step"]): tuple(r)[3:] for r in found} == want
    assert len(found) == len(want) == 3 * 6 * 3


def test_no_rows_and_too_many_filters(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_filters(empty, {"a": F.col("a")}, "source").count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(empty, {str(i): F.col("a") for i in range(8)}, "source")


def test_copies_have_a_smaller_key(spark):
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (5, "x"), (None, "x"), (7, "y")]
    df = spark.createDataFrame([(k, t, None, i, None, None, None) for i, (k, t) in enumerate(rows)], SCHEMA)
    found = {r["n"]: r["again"] for r in filter_audit.mark_copies(df, "again").collect()}
    assert found == {0: False, 1: True, 2: False, 3: False, 4: True, 5: False, 6: False}


def words(text):
    return text.translate(str.maketrans("\t\n\x0b\f\r", " " * 5)).split(" ")


def test_document_filters(spark, scratch_dir):
    # Texts made up for the test; each is meant to fail other filters.
    texts = ["", None, "word " * 60, " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}" for i in range(60)),
             "\t".join(f"w{i}" for i in range(50)) + "\n", "costs 5 $", "w w " * 30 + "é", "word " * 60,
             " ".join(f"w{i % 39}" for i in range(60)), " ".join(f"w{i % 38}" for i in range(60)), "x", "x"]
    docs = [(i, t, None, ["a", "b", None, ""][i % 4], 0) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        scratch_dir + "/documents.parquet")
    labels = {i: (i % 2, i % 3 // 2) for i in range(0, len(texts), 2)}
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        scratch_dir + "/labels.parquet")
    rows = []
    for i, t, _, source, _ in docs:
        text = t or ""
        own = [w for w in words(text) if w]
        rows.append(dict(source=source or "", toxic=labels.get(i, (0, 0))[1] == 1, A=len(own) < 50,
                         B=100 * len(set(own)) < 65 * len(own), C=100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                         D=any(c in "#$%&*|" for c in text), E=any((o or "") == text for o in texts[:i])))
    want = applied(rows, {f: lambda r, f=f: r[f] for f in "ABCDE"}, lambda r: r["toxic"])
    found = queries.filter_interactions(spark, scratch_dir).collect()
    assert len(found) == 3 * 600
    assert {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"],
                                                        r["toxic_lost"], r["shapley"]) for r in found} == want
