"""Exact top-k search with BM25.

Documents are dealt to shards of bounded size. A task builds the inverted index
of a shard, with statistics of the whole corpus, and answers all queries from
it. Each word's postings are divided into blocks of documents with the largest
score a document of the block gets from the word. Blocks whose maxima sum up
to less than the k-th best score so far are never scored. The shards' best
documents are merged into the overall best, which are exact."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import ship_package

#: Words per shard; a task holds 20 to 50 bytes for each, by how many of them repeat in their documents.
SHARD_WORDS = 8 << 20
#: Documents per block of postings, and blocks that are scored to get a first threshold.
BLOCK, FIRST_BLOCKS = 64, 16
K1, B = 1.2, 0.75
#: Dampens repeated words of a query.
K3 = 7.0


def word_hashes(text: Column) -> Column:
    """The words of a text (runs of letters and digits, in lower case) as 64-bit hashes."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def split_by(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with the same number in `column`."""
    cuts = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def counted(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a text, given as hashes, and how often it holds each."""
    words, counts = np.unique(text, return_counts=True)
    return words, counts.astype(np.int32)


class BlockMaxIndex:
    """An inverted index over `counted` documents, whose list it empties."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], mean_length: float):
        self.count = len(texts)
        sizes = np.array([len(words) for words, _ in texts], dtype=np.int64)
        lengths = np.array([counts.sum() for _, counts in texts])
        words = np.concatenate([words for words, _ in texts] or [np.zeros(0, np.int64)])
        counts = np.concatenate([counts for _, counts in texts] or [np.zeros(0, np.int32)])
        texts.clear()
        # Arrays as long as the postings are changed in place or dropped early, for they fill the task's memory.
        self.scores = np.repeat(K1 * (1 - B + B * lengths / mean_length), sizes)
        self.scores += counts
        np.divide(counts * (K1 + 1), self.scores, out=self.scores)
        del counts
        order = np.argsort(words, kind="stable")
        self.scores, words = self.scores[order], words[order]
        self.docs = np.repeat(np.arange(self.count, dtype=np.int32), sizes)[order]
        del order
        new_word = np.append(True, words[1:] != words[:-1])[:len(words)]
        block = self.docs // BLOCK
        # An entry is the part of a word's postings that lies in one block.
        self.entries = np.flatnonzero(new_word | np.append(True, block[1:] != block[:-1])[:len(words)])
        self.blocks = block[self.entries]
        self.maxima = np.maximum.reduceat(self.scores, self.entries) if len(words) else self.scores
        self.words = words[new_word]
        self.word_entries = np.append(np.searchsorted(self.entries, np.flatnonzero(new_word)), len(self.entries))
        self.entries = np.append(self.entries, len(words))

    def _scored(self, entries: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some entries, in order, with their scores."""
        sizes = self.entries[entries + 1] - self.entries[entries]
        ends = np.cumsum(sizes)
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.entries[entries] - ends + sizes, sizes)
        found, scores = self.docs[postings], self.scores[postings] * np.repeat(weights, sizes)
        if len(postings) > self.count // 16:  # long queries meet most documents: sums for all cost less than sorting
            sums = np.bincount(found, scores, self.count)
            docs = np.flatnonzero(sums)
            return docs, sums[docs]
        docs, place = np.unique(found, return_inverse=True)
        return docs, np.bincount(place, scores, len(docs))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The index's numbers of `words`; -1 for unknown ones."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def best(self, numbers: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The `k` documents with the highest scores above zero for words given
        by their numbers, ties in document order, and their scores."""
        known = numbers >= 0
        numbers = numbers[known]
        first, sizes = self.word_entries[numbers], self.word_entries[numbers + 1] - self.word_entries[numbers]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)
        weights = np.repeat(weights[known], sizes)
        blocks = self.blocks[entries]
        bounds = np.bincount(blocks, self.maxima[entries] * weights, self.count // BLOCK + 1)
        if len(bounds) > FIRST_BLOCKS:
            likely = np.zeros(len(bounds), dtype=bool)
            likely[np.argpartition(-bounds, FIRST_BLOCKS)[:FIRST_BLOCKS]] = True
            _, scores = self._scored(entries[likely[blocks]], weights[likely[blocks]])
            if len(scores) >= k:
                # The margin is far above the rounding of sums taken in another order.
                wanted = bounds[blocks] * (1 + 1e-9) >= np.partition(scores, -k)[-k]
                entries, weights = entries[wanted], weights[wanted]
        docs, scores = self._scored(entries, weights)
        top = np.lexsort((docs, -scores))[:k]
        return docs[top], scores[top]


def weighted_queries(queries: DataFrame, docs: DataFrame, documents: int, most_words: int | None,
                     fewest_docs: int) -> DataFrame:
    """`query`, `words` and `weights` for the rows `query`, `text` of `queries`:
    how often a word is in the query, dampened, times its inverse document frequency."""
    held = docs.select(F.explode(F.array_distinct(word_hashes(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("docs"))
    asked = queries.select("query", F.explode(word_hashes(F.col("text"))).alias("word")).groupBy("query", "word").agg(F.count("*").alias("times"))
    weight = F.col("times") * (K3 + 1) / (F.col("times") + K3) * F.log1p((documents - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    words = F.sort_array(F.collect_list(F.struct(weight.alias("weight"), "word")), asc=False).alias("words")
    found = asked.join(held.where(F.col("docs") >= fewest_docs), "word").groupBy("query").agg(words)
    if most_words:
        found = found.withColumn("words", F.slice("words", 1, most_words))
    return found.select("query", F.col("words.word").alias("words"), F.col("words.weight").alias("weights"))


def search(df: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           most_words: int | None = None, fewest_docs: int = 1) -> DataFrame:
    """The `k` rows of `df` that match each row of `queries` best: `query` (its
    key), `rank` from 1, `key` and `score`.

    Both tables hold `key` and `text`. Queries ask for all their words, or for
    the `most_words` with the highest weight that `fewest_docs` documents hold,
    which suits whole documents as queries. Only rows that share a word with the query match. Ties are ranked
    by key, nulls first. Repeated rows of `df` match each for itself; repeated
    queries are asked once. Null and empty texts neither match nor ask."""
    spark = df.sparkSession
    ship_package(spark)
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    totals = docs.agg(F.count("*").alias("docs"), F.sum(F.size(word_hashes(F.coalesce("text", F.lit(""))))).alias("words")).first()
    shards = math.ceil((totals["words"] or 1) / SHARD_WORDS)
    mean_length = max(1.0, (totals["words"] or 0) / max(1, totals["docs"]))
    query = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("query")
    asked = weighted_queries(queries.select(query, F.col(text).alias("text")).dropDuplicates(["query"]), docs, totals["docs"], most_words, fewest_docs)

    # A task gets a shard's documents in the order of their keys, then the queries one after another.
    shard = F.pmod(F.xxhash64("key", "text"), F.lit(shards)).alias("shard")
    stream = docs.select(shard, F.lit(0).alias("step"), "key", "text").unionByName(
        asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                     F.lit(1).alias("step"), "query", "words", "weights"), allowMissingColumns=True)
    stream = (stream.repartition(shards, "shard").sortWithinPartitions("shard", "step", "key")
              .select("shard", "key", "query", F.coalesce("words", word_hashes(F.col("text")), F.array().cast("array<long>")).alias("words"), "weights"))
    kind, query_type = df.schema[key].dataType.simpleString(), asked.schema["query"].dataType

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, index, keys, texts = None, None, [], []
        for whole in batches:
            for part in split_by(whole, "shard"):
                if part["shard"][0] != current:
                    current, index, keys, texts = part["shard"][0], None, [], []
                asking = part["query"].is_valid()
                docs, asked = part.filter(pc.invert(asking)), part.filter(asking)
                keys += docs["key"]
                texts += [counted(own.values.to_numpy()) for own in docs["words"]]
                if not asked.num_rows:
                    continue
                if index is None:
                    index = BlockMaxIndex(texts, mean_length)
                ends = np.append(0, np.cumsum(pc.list_value_length(asked["words"])))
                numbers, weights = index.numbers(asked["words"].flatten().to_numpy()), asked["weights"].flatten().to_numpy()
                places, hits, scores = [], [], []
                for row in np.unique(np.searchsorted(ends, np.flatnonzero(numbers >= 0), side="right") - 1):
                    own = slice(ends[row], ends[row + 1])
                    docs, found = index.best(numbers[own], weights[own], k)
                    places += [row] * len(docs)
                    hits += [keys[doc].as_py() for doc in docs]
                    scores += found.tolist()
                yield pa.record_batch([asked["query"].take(pa.array(places, pa.int64())), pa.array(hits, asked["key"].type),
                                       pa.array(scores, pa.float64())], names=["query", "hit", "score"])

    found = stream.mapInArrow(answer, f"query {query_type.simpleString()}, hit {kind}, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "hit")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query.key").alias("query"), "rank", F.col("hit").alias(key), "score"))
