"""Suffix arrays equal sorted suffixes, and the removal equals looking up every string of the length."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tripwire.llm import passages, queries, suffixes


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\x00a\xff", bytes(range(256))])
def test_suffix_array_equals_sorted_suffixes(letters):
    draw = random.Random(2)
    for size in [0, 1, 2, 3, *range(10, 200, 7)]:
        data = bytes(draw.choice(letters) for _ in range(size))
        order = suffixes.suffix_array(data, 1000).tolist() if size else []
        assert order == sorted(range(size), key=lambda i: data[i:])


def test_common_prefixes():
    data = b"banana-bandana-banana"
    order = np.array([i for i in suffixes.suffix_array(data, 5) if i <= len(data) - 5])
    found = suffixes.common_prefixes(data, order, 5)
    pairs = [(data[a:a + 5], data[b:b + 5]) for a, b in zip(order, order[1:])]
    assert found.tolist() == [next((i for i in range(5) if x[i] != y[i]), 5) for x, y in pairs]


def brute_force(texts, length):
    """(kept bytes, removed runs) of each text, by counting every string of the length."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = [i for i in range(len(d) + 1) if gone[i] != (i > 0 and gone[i - 1])]
        out.append((bytes(c for c, g in zip(d, gone) if not g), list(zip(runs[::2], runs[1::2]))))
    return out


def texts_with_passages(count, seed=5):
    """Texts made up for the test: random words around shared passages, of which one is in half of them."""
    draw = random.Random(seed)
    prose = lambda n: " ".join(draw.choice(["où", "le", "chat", "a", "dort", "ici", "zut", "Ω"]) + str(draw.randrange(99))
                               for _ in range(n))
    shared = [prose(12) for _ in range(4)]
    texts = [prose(draw.randrange(12)) + draw.choice([shared[0], draw.choice(shared), prose(9)])
             + prose(draw.randrange(12)) for _ in range(count)]
    return [*texts, None, "", "x" * 39, "é" * 300, " " * 200, texts[0], texts[0] + "!", shared[0] + shared[1], "ab" * 90]


@pytest.mark.parametrize("most", [512, 2])
def test_removal_equals_brute_force(spark, most):
    texts = texts_with_passages(120)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bytes string").repartition(7)
    found = passages.drop_repeated_passages(df, length=40, anchor=8, most_stretches=most).collect()
    want = brute_force(texts, 40)
    assert len(found) == len(texts)
    for r in found:
        assert (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) == want[r["doc_id"]], texts[r["doc_id"]]


def test_repeated_rows_null_keys_and_no_rows(spark):
    text = texts_with_passages(1)[0]
    own = "".join(chr(200 + i) for i in range(100))
    rows = [(1, text), (1, text), (None, own), (None, None), (2, own[:19])]
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=40, anchor=8)
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found.collect())
    assert kept == [(0, ""), (0, own), (1, ""), (1, ""), (2, own[:19])]
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_digests(spark, scratch_dir):
    texts = [t and t * 9 for t in texts_with_passages(12)] + ["".join(map(chr, range(300, 800)))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(scratch_dir + "/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.documents_without_repeated_passages(spark, scratch_dir).collect()}
    want = brute_force(texts, 400)
    assert found == {i: (len((t or "").encode()), sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest())
                     for i, (t, (kept, runs)) in enumerate(zip(texts, want))}
