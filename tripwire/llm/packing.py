"""Packing of documents into training sequences with related neighbours.

Documents are encoded once. The parts of long documents that fill whole
sequences stand alone; what remains of each document is packed by lexical
retrieval: documents are dealt by content to shards of bounded size, so that
related ones meet, each shard builds a
BM25 inverted index over its documents with statistics of the whole corpus,
and asks it for the unused neighbours of a seed document, best first. They
fill the seed's sequence; the last one is cut where the sequence is full, and
its rest seeds the next. Only the last sequence of a shard is padded."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.scratch import written
from tripwire.llm.token_ids import broadcast_tokenizer, encoder

SHARD_TOKENS = 4 << 20
#: Numbers that describe a document's content, and documents per shard, on average, that the shards are learned from.
DIMENSIONS, LEARNED_DOCS = 128, 64
K1, B = 1.2, 0.75
BATCH = 250


@lru_cache(maxsize=1)
def term_directions(terms: int) -> np.ndarray:
    """A random vector for every term, the same in all processes."""
    return np.random.default_rng(0).standard_normal((terms, DIMENSIONS), dtype=np.float32)


def content_vectors(texts: list[np.ndarray], docs_with: np.ndarray, documents: int) -> np.ndarray:
    """A vector of length one per text: its weighted terms, projected at random.
    Terms of a single document relate it to no other and do not count."""
    idf = np.where(docs_with > 1, np.log1p((documents - docs_with + 0.5) / (docs_with + 0.5)), 0).astype(np.float32)
    directions = term_directions(len(docs_with))
    vectors = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in enumerate(texts):
        own, counts = np.unique(text, return_counts=True)
        vectors[row] = (idf[own] * (counts * (K1 + 1) / (counts + K1)).astype(np.float32)) @ directions[own]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def split_by_content(vectors: np.ndarray, sizes: np.ndarray, leaves: int) -> tuple | None:
    """A tree of cuts (direction, threshold, subtree below, subtree above) into
    `leaves` groups of about equal total size, each cut across the direction in
    which the vectors differ most."""
    if leaves < 2 or len(vectors) < 2:
        return None
    centred = vectors - vectors.mean(axis=0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    along = vectors @ direction
    order = np.argsort(along, kind="stable")
    running = np.cumsum(sizes[order])
    cut = min(int(np.searchsorted(running, running[-1] * (leaves // 2) / leaves)), len(order) - 2)
    threshold = (along[order[cut]] + along[order[cut + 1]]) / 2
    above = along > threshold
    return (direction, threshold, split_by_content(vectors[~above], sizes[~above], leaves // 2),
            split_by_content(vectors[above], sizes[above], leaves - leaves // 2))


def leaf_numbers(tree: tuple | None, vectors: np.ndarray) -> np.ndarray:
    """The number of each vector's leaf: 1 at the root, doubled at every cut, plus 1 above it."""
    numbers = np.ones(len(vectors), dtype=np.int64)
    branches = [(tree, np.arange(len(vectors)))]
    while branches:
        node, rows = branches.pop()
        if node and len(rows):
            above = vectors[rows] @ node[0] > node[1]
            numbers[rows] = 2 * numbers[rows] + above
            branches += [(node[2], rows[~above]), (node[3], rows[above])]
    return numbers


class Bm25Index:
    """An inverted index over the token ids of one shard's documents.

    `docs_with` counts, per id, the documents of the whole corpus that hold it."""

    def __init__(self, texts: list[np.ndarray], docs_with: np.ndarray, documents: int, mean_length: float):
        idf = np.log1p((documents - docs_with + 0.5) / (docs_with + 0.5)).astype(np.float32)
        terms, weights = [], []
        for text in texts:
            own, counts = np.unique(text, return_counts=True)
            norm = K1 * (1 - B + B * len(text) / mean_length)
            terms.append(own)
            weights.append(idf[own] * (counts * (K1 + 1) / (counts + norm)).astype(np.float32))
        self.terms = terms
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable")
        self.docs = np.repeat(np.arange(len(texts)), [len(t) for t in terms])[order]
        self.scores = np.concatenate(weights)[order]
        self.starts = np.append(0, np.cumsum(np.bincount(term, minlength=len(docs_with))))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share a term with `seed`, best first."""
        scores = np.zeros(len(unused), dtype=np.float32)
        for term in self.terms[seed]:
            of_term = slice(self.starts[term], self.starts[term + 1])
            scores[self.docs[of_term]] += self.scores[of_term]
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def fill_sequences(sizes: np.ndarray, index: Bm25Index, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, size, sequence, offset) that hold every id of
    every document once, in sequences of `length` ids; the last may be shorter."""
    sequence, done = 0, sizes // length * length
    for doc in np.flatnonzero(done):
        for start in range(0, int(done[doc]), length):
            yield int(doc), start, length, sequence, 0
            sequence += 1
    unused, seed = done < sizes, 0

    def candidates() -> Iterator[int]:
        yield seed
        yield from index.neighbours(seed, unused)
        yield from np.flatnonzero(unused)

    while unused.any():
        if not unused[seed]:
            seed = int(np.argmax(unused))
        offset = 0
        for doc in candidates():
            if unused[doc]:
                size = int(min(length - offset, sizes[doc] - done[doc]))
                yield int(doc), int(done[doc]), size, sequence, offset
                offset += size
                done[doc] += size
                unused[doc] = done[doc] < sizes[doc]
                if offset == length:
                    break
        seed = int(doc)  # its rest, if any, begins the next sequence
        sequence += 1


def deal_by_content(docs: DataFrame, corpus: Broadcast, tokens: int, id_type: Callable[[], np.dtype]) -> DataFrame:
    """`docs` (with `row`, `tokens` and `ids`) and the column `shard`. Related
    documents share one; a group too large for a shard is dealt to several."""
    if tokens <= SHARD_TOKENS:
        return docs.withColumn("shard", F.lit(0).cast("long"))
    # Somewhat more leaves than shards are needed, as their sizes vary.
    leaves = math.ceil(1.5 * tokens / SHARD_TOKENS)

    def vectors_of(batch: pa.RecordBatch) -> np.ndarray:
        return content_vectors([np.frombuffer(ids.as_buffer(), id_type()) for ids in batch["ids"]], *corpus.value[:2])

    def with_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tobytes() for v in vectors_of(batch)]
            yield pa.record_batch([batch["row"], batch["tokens"], pa.array(vectors, pa.binary())], names=["row", "tokens", "vector"])

    draw = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / float(1 << 20)
    sample = (docs.where(draw < LEARNED_DOCS * leaves / corpus.value[1]).select("row", "tokens", "ids")
              .mapInArrow(with_vectors, "row bigint, tokens bigint, vector binary").toPandas().sort_values("row"))
    vectors = np.frombuffer(b"".join(map(bytes, sample["vector"])), np.float32).reshape(-1, DIMENSIONS)
    tree = docs.sparkSession.sparkContext.broadcast(split_by_content(vectors, sample["tokens"].to_numpy(), leaves))

    def with_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = leaf_numbers(tree.value, vectors_of(batch))
            yield pa.record_batch([*batch.columns, pa.array(numbers)], names=[*batch.schema.names, "leaf"])

    placed = docs.mapInArrow(with_leaves, docs.withColumn("leaf", F.lit(0).cast("long")).schema)
    # One row per leaf.
    sizes = placed.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).orderBy("leaf").collect()
    first, shards = 0, []
    for leaf in sizes:
        parts = math.ceil(leaf["tokens"] / SHARD_TOKENS)
        shards.append((leaf["leaf"], first, parts))
        first += parts
    shards = docs.sparkSession.createDataFrame(shards, "leaf long, first long, parts long")
    return placed.join(F.broadcast(shards), "leaf").withColumn(
        "shard", F.col("first") + F.pmod(F.xxhash64("row"), F.col("parts"))).drop("leaf", "first", "parts")


def pack_documents(df: DataFrame, tokenizer: str, end_id: int, length: int = 4096, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The pieces of all sequences, as `key`, `start` (ids of the document
    before the piece), `length`, `doc_tokens` (all ids of the document),
    `sequence_id`, `offset` (position in the sequence) and `ids` (binary,
    little-endian unsigned 32-bit integers).

    Every document's ids are followed by `end_id`; null and empty texts hold it
    alone. Rows with equal or null keys are documents of their own. Other
    columns are not kept. A sequence shorter than `length` is to be padded;
    there is one per shard at most. An empty input gives no pieces."""
    spark = df.sparkSession
    source = broadcast_tokenizer(spark, tokenizer)
    kind = df.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(source)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                rows = own.encode(batch.column(2).to_pylist(), end_id)
                sizes = [len(r) // own.dtype.itemsize for r in rows]
                yield pa.record_batch([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(rows, pa.binary())],
                                      names=["row", "key", "tokens", "ids"])

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                     F.col(text).cast("string").alias("text"))
    docs = written(rows.mapInArrow(encode, f"row bigint, key {kind}, tokens bigint, ids binary"), "packing-ids")

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(source)
        counts = np.zeros(own.tokenizer.get_vocab_size(), dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts[np.unique(np.frombuffer(ids.as_buffer(), own.dtype))] += 1
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held), pa.array(counts[held])], names=["term", "docs"])

    totals = docs.agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens")).first()
    # At most one row per entry of the vocabulary.
    held = (docs.select("ids").mapInArrow(document_counts, "term bigint, docs bigint")
            .groupBy("term").agg(F.sum("docs").alias("docs")).toPandas())
    docs_with = np.zeros(int(held["term"].max()) + 1 if len(held) else 1, dtype=np.int64)
    docs_with[held["term"]] = held["docs"]
    corpus = spark.sparkContext.broadcast((docs_with, totals["docs"], (totals["tokens"] or 0) / max(1, totals["docs"])))

    def pack(shard: pa.Table) -> pa.Table:
        dtype = encoder(source).dtype
        texts = [np.frombuffer(ids.as_buffer(), dtype) for ids in shard["ids"]]
        sizes = np.array([len(t) for t in texts])
        pieces = list(fill_sequences(sizes, Bm25Index(texts, *corpus.value), length))
        doc, start, size, sequence, offset = np.array(pieces, dtype=np.int64).T
        ids = [texts[d][s:s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces]
        first = shard["shard"][0].as_py() << 32
        return pa.table({key: shard["key"].take(pa.array(doc)), "start": start, "length": size, "doc_tokens": sizes[doc],
                         "sequence_id": first + sequence, "offset": offset, "ids": pa.array(ids, pa.binary())})

    dealt = deal_by_content(docs, corpus, totals["tokens"] or 0, lambda: encoder(source).dtype)
    return dealt.groupBy("shard").applyInArrow(pack, f"`{key}` {kind}, start bigint, length bigint, doc_tokens bigint, "
                                                     "sequence_id bigint, offset bigint, ids binary")
