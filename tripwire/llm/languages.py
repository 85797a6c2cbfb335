"""Language identification with segmentation-marginalised unigrams.

The vocabulary is that of a public sentencepiece model. Each language has a
probability for every piece, learned from labelled texts. A word's probability
in a language is the sum over all ways to cut the word into pieces, which a
forward pass over its letters gives; a text is the product of its words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.words import distinct_words, sums_per_text
from tripwire.session import ship_package

UNDETERMINED = "und"
#: Labelled texts per language that the probabilities are learned from, on average.
LEARNED_TEXTS = 1000
#: Words of more letters are scored in parts of so many.
LONGEST_WORD = 40
SMOOTHING = 0.5
UNKNOWN_LETTER = 1e-6
START = "▁"
BATCH = 4000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Piece probabilities: `chances` has a row per piece and a column per language."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    def __post_init__(self) -> None:
        """Index the pieces by length and hash."""
        by_length = defaultdict(list)
        for number, piece in enumerate(self.pieces):
            by_length[len(piece)].append((piece, number))
        self.index = {}
        for length, found in by_length.items():
            hashes = np.zeros(len(found), dtype=np.uint64)
            for letters in np.array([list(map(ord, p)) for p, _ in found], dtype=np.uint64).T:
                hashes = hashes * _FACTOR + letters
            order = np.argsort(hashes)
            self.index[length] = hashes[order], np.array([n for _, n in found])[order]

    def _forward(self, words: list[str]) -> np.ndarray:
        """Log-probabilities of words of one length, a row per word."""
        size = len(words[0]) + 1
        letters = np.array([START + w for w in words]).view(np.uint32).reshape(-1, size).astype(np.uint64)
        reached = np.zeros((size + 1, len(words), len(self.languages)))
        reached[0] = 1
        for start in range(size):
            hashes = np.zeros(len(words), dtype=np.uint64)
            for end in range(start + 1, size + 1):
                hashes = hashes * _FACTOR + letters[:, end - 1]
                if end == start + 1:
                    reached[end] += reached[start] * UNKNOWN_LETTER
                if end - start in self.index:
                    known, numbers = self.index[end - start]
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    hit = np.flatnonzero(known[at] == hashes)
                    reached[end, hit] += reached[start, hit] * self.chances[numbers[at[hit]]]
        return np.log(reached[size])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word and language, the logarithm of the word's probability."""
        parts, owner = [], []
        for number, word in enumerate(words):
            for at in range(0, len(word), LONGEST_WORD):
                parts.append(word[at:at + LONGEST_WORD])
                owner.append(number)
        lengths, owner = np.array([len(p) for p in parts]), np.array(owner, dtype=np.int64)
        scores = np.zeros((len(words), len(self.languages)))
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            np.add.at(scores, owner[chosen], self._forward([parts[i] for i in chosen]))
        return scores

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Per text the likeliest language and its posterior probability, all
        languages being equally likely beforehand."""
        words, numbers, ends = distinct_words(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        totals = sums_per_text(self.word_scores(words)[numbers], ends)
        totals -= totals.max(axis=1, keepdims=True)
        has_letters = sums_per_text(np.array([[w != ""] for w in words], dtype=float)[numbers], ends)[:, 0] > 0
        found = [self.languages[best] if has else UNDETERMINED for best, has in zip(totals.argmax(axis=1), has_letters)]
        return found, np.where(has_letters, 1 / np.exp(totals).sum(axis=1), 0.0)


def learn_languages(df: DataFrame, vocabulary: str, lang: str = "lang", text: str = "text",
                    learned_texts: int = LEARNED_TEXTS) -> LanguageModel:
    """Learn from the rows of `df` with a language, about `learned_texts` of
    each language (all, if it has fewer), chosen by a hash of their text.
    `vocabulary` is the path of a sentencepiece model."""
    spark = df.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as file:
        source = spark.sparkContext.broadcast(file.read())
    labelled = df.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=source.value)
        counts: dict[tuple[str, int], int] = defaultdict(int)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for name in table["lang"].unique().to_pylist():
                texts = table.filter(pc.equal(table["lang"], name))["text"].combine_chunks()
                words, numbers, _ = distinct_words(texts)
                for pieces, times in zip(processor.encode(words, num_threads=1), np.bincount(numbers, minlength=len(words))):
                    for piece in pieces:
                        counts[name, piece] += int(times)
        yield pa.record_batch([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int64()),
                               pa.array(list(counts.values()), pa.int64())], names=["lang", "piece", "times"])

    processor = sentencepiece.SentencePieceProcessor(model_proto=source.value)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    chances = np.full((len(pieces), len(languages)), SMOOTHING)
    if languages:
        share = F.create_map(*[F.lit(v) for name in languages for v in (name, min(1.0, learned_texts / sizes[name]))])
        draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
        # At most one row per language and entry of the vocabulary.
        found = (labelled.where(draw < share[F.col("lang")]).mapInArrow(count_pieces, "lang string, piece long, times long")
                 .groupBy("lang", "piece").agg(F.sum("times").alias("times")).collect())
        for row in found:
            chances[row["piece"], languages.index(row["lang"])] += row["times"]
    return LanguageModel(languages, pieces, chances / chances.sum(axis=0))


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`df` with `lang_pred`, the likeliest language of `text`, and `score`, its
    probability from 0 to 1. They replace columns of those names.

    Letter case, digits and signs play no part. A text that is null or has no
    letter is `und` with score 0, as is every text if no language was learned."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = df.drop("lang_pred", "score")
    place, names = rows.columns.index(text), [*rows.columns, "lang_pred", "score"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                found, scores = shared.value.identify(batch.column(place))
                yield pa.record_batch([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                      names=names)

    schema = rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(identify, schema)
