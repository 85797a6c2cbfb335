import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tripwire.llm import search
from tripwire.llm.queries import related_documents


def brute_force(docs, queries, k):
    """BM25 of every query with every document."""
    words = [re.findall(r"[^\W_]+", (text or "").lower()) for _, text in docs]
    held = Counter(w for own in words for w in set(own))
    mean = sum(map(len, words)) / len(words)
    found = {}
    for key, text in queries:
        scores = []
        for (doc, _), own in zip(docs, words):
            counts, score = Counter(own), 0
            for word, times in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items():
                if counts[word]:
                    idf = math.log(1 + (len(docs) - held[word] + 0.5) / (held[word] + 0.5))
                    norm = search.K1 * (1 - search.B + search.B * len(own) / mean)
                    score += times * (search.K3 + 1) / (times + search.K3) * idf * counts[word] * (search.K1 + 1) / (counts[word] + norm)
            if score:
                scores.append((-round(score, 9), doc))
        if scores:
            found[key] = sorted(scores)[:k]
    return found


@pytest.mark.parametrize("shard_words", [search.SHARD_WORDS, 4000])
def test_equals_brute_force(spark, shard_words, monkeypatch):
    monkeypatch.setattr(search, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "FIRST_BLOCKS", 3)
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(draw.randint(1, 60))) for _ in range(600)]
    docs = [*enumerate(texts), *((600 + i, texts[7]) for i in range(40)), (640, None), (641, ""), (642, "w1 " * 20_000)]
    rows = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double")
    asked = [d for d in docs if d[0] % 20 in (0, 7)]
    found = {}
    for r in search.search(rows, rows.where("doc_id % 20 in (0, 7)"), k=10).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append((-round(r["score"], 9), r["doc_id"]))
        assert r["rank"] == len(found[r["query"]])
    assert found == brute_force(docs, asked, 10)


def test_building_an_index_needs_little_memory():
    draw = np.random.default_rng(1)
    texts = [search.counted(draw.integers(0, 50_000, 200)) for _ in range(5000)]
    postings = sum(len(words) for words, _ in texts)
    tracemalloc.start()
    index = search.BlockMaxIndex(texts, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.docs) == postings
    assert peak < 55 * postings


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "red fox"), (1, "red fox"), (1, "red fox"), (2, None), (3, "!?")], "doc_id long, text string")
    found = [(r["query"], r["rank"], r["doc_id"]) for r in search.search(rows, rows).orderBy("query", "rank").collect()]
    assert found == [(None, 1, None), (None, 2, 1), (None, 3, 1), (1, 1, None), (1, 2, 1), (1, 3, 1)]
    assert search.search(rows.limit(0), rows).count() == search.search(rows, rows.limit(0)).count() == 0


def test_leading_words(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "a c"), (3, "c d"), (4, "a d d")], "doc_id long, text string")
    query = spark.createDataFrame([(9, "a b")], "doc_id long, text string")
    assert [r["doc_id"] for r in search.search(docs, query, most_words=1).collect()] == [1]
    assert [r["doc_id"] for r in search.search(docs, query, most_words=1, fewest_docs=2).collect()] == [1, 2, 4]


def test_related_documents_ask_with_whole_texts(spark, scratch_dir):
    draw = random.Random(3)
    docs = [(i, " ".join(f"w{draw.randint(1, 300)}" for _ in range(120))) for i in range(1, 80)]
    docs.append((0, "words that nobody else has"))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {}
    for r in related_documents(spark, scratch_dir).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append((-round(r["score"], 9), r["doc_id"]))
    assert found == brute_force(docs, [d for d in docs if d[0] % 20 == 0], 10)
    assert [doc for _, doc in found[0]] == [0]
