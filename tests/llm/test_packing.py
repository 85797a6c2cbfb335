import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tripwire.llm import packing
from tripwire.llm.packing import B, K1, Bm25Index, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, length):
    """Every document comes back from its pieces; sequences have no gaps. Returns the sequences' sizes."""
    plain = Tokenizer.from_file(TOKENIZER)
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        docs[r["doc_id"]][r["start"]] = ids
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    for key, text in texts.items():
        ids = [i for start in sorted(docs[key]) for i in docs[key][start]]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert list(docs[key]) and all(r["doc_tokens"] == len(ids) for r in rows if r["doc_id"] == key)
    for parts in sequences.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= length
    assert set(docs) == set(texts)
    return [sum(p.values()) for p in sequences.values()]


def test_pieces_hold_every_document(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").where("doc_id < 150")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sizes = check(pack_documents(docs, TOKENIZER, 2, length=512).collect(), texts, 512)
    assert sum(s < 512 for s in sizes) <= 1


def test_scores_equal_the_formula():
    texts = [np.array(t, dtype=np.uint16) for t in ([1, 1, 2, 3], [2, 3, 4], [5, 6], [1, 4, 4, 4, 2, 2])]
    held = np.array([0, 20, 30, 4, 50, 6, 7])
    index = Bm25Index(texts, held, 100, 3.5)
    expected = []
    for text in texts:
        score = 0
        for term in set(texts[0].tolist()):
            tf = text.tolist().count(term)
            idf = np.log(1 + (100 - held[term] + 0.5) / (held[term] + 0.5))
            score += idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(text) / 3.5))
        expected.append(score)
    unused = np.array([False, True, True, True])
    ranked = sorted((i for i in range(1, 4) if expected[i] > 0), key=lambda i: -expected[i])
    assert index.neighbours(0, unused).tolist() == ranked and 2 not in ranked


def test_related_documents_share_sequences(spark):
    words = {"a": "river boat water harbour", "b": "flour oven bread yeast", "c": "engine wheel brake gear"}
    texts = {i: " ".join((words["abc"[i % 3]].split() * 10)[i % 4:][:30]) for i in range(60)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = pack_documents(df, TOKENIZER, 2, length=128).collect()
    kinds = defaultdict(set)
    for r in rows:
        kinds[r["sequence_id"]].add(r["doc_id"] % 3)
    assert np.mean([len(k) for k in kinds.values()]) < 1.5


def test_related_documents_meet_in_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 4000)
    draw = random.Random(2)
    topics = [["".join(draw.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(12)] for _ in range(40)]
    texts = {i: " ".join(draw.choices(topics[i % 40], k=12)) for i in range(600)}
    # One large group of equal documents.
    texts |= {i: " ".join(topics[0]) for i in range(600, 840)}
    rows = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), TOKENIZER, 2, length=160).collect()
    check(rows, texts, 160)
    assert len({r["sequence_id"] >> 32 for r in rows}) > 5
    kinds = defaultdict(list)
    for r in rows:
        if r["doc_id"] < 600:
            kinds[r["sequence_id"]].append(r["doc_id"] % 40)
    assert np.mean([len(set(k)) for k in kinds.values()]) < 2


def test_all_terms_of_a_seed_count():
    texts = [np.arange(50, dtype=np.uint16), *(np.array([i], dtype=np.uint16) for i in range(50))]
    index = Bm25Index(texts, np.full(50, 2), 51, 2.0)
    assert len(index.neighbours(0, np.arange(51) > 0)) == 50


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "word " * 30_000, 3), (4, "word", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    check(pack_documents(df, TOKENIZER, 2).collect(), {r[0]: r[1] for r in rows}, 4096)
    same = spark.createDataFrame([(None, "a b c", 1)] * 9, "doc_id long, text string, start int")
    assert sum(r["length"] for r in pack_documents(same, TOKENIZER, 2).collect()) == 9 * 4
    assert pack_documents(df.limit(0), TOKENIZER, 2).count() == 0
