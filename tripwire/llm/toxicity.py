"""Toxicity classification by compression distance.

Two zstandard dictionaries are trained: one on ordinary texts, one on what
toxic texts say and ordinary ones do not. Every window of a text is compressed
with the ordinary dictionary alone and with both. The bytes that the toxic part
saves tell how toxic the window is, and a text is as toxic as the most toxic
quarter of its windows. The threshold is calibrated on the labelled texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.scratch import written
from tripwire.session import ship_package

#: Labelled texts of each class that the classifier learns from.
LEARNED_TEXTS = 4000
#: Windows of ordinary texts that their dictionary is trained on, on average.
LEARNED_WINDOWS = 40_000
WINDOW = 256
LEVEL = 12
TOXIC_BYTES, ORDINARY_BYTES = 512, 4096
#: A telling word is in so large a share of the toxic texts, and so many times more often than in ordinary ones.
TELLING_SHARE, TELLING_RATIO = 0.02, 4


def windows(data: bytes, size: int = WINDOW) -> list[bytes]:
    """All of `data` in consecutive windows; the last may be shorter."""
    return [data[at:at + size] for at in range(0, len(data), size)]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """The content of a dictionary for `samples`, its most useful part last.
    Samples that are too few to train on are the content themselves."""
    try:
        return zstandard.train_dictionary(size + 512, samples, level=3).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """Both dictionaries' contents and the calibrated score: texts whose gain is
    `threshold` score one half, and `spread` is how fast scores rise around it."""

    ordinary: bytes
    toxic: bytes
    threshold: float = math.inf
    spread: float = 1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=WINDOW, dict_size=TOXIC_BYTES + ORDINARY_BYTES, write_content_size=0, write_dict_id=0)
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        return made

    def gain(self, text: str | None) -> float:
        """Mean bytes that the toxic dictionary saves in the most toxic quarter of a text's windows."""
        if not text or not self.toxic:
            return 0.0
        without, with_toxic = self.compressors
        saved = sorted(len(without.compress(w)) - len(with_toxic.compress(w)) for w in windows(text.lower().encode()))
        worst = saved[-math.ceil(len(saved) / 4):]
        return sum(worst) / len(worst)


def calibrate(gains: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The threshold with the best F1 measure on labelled gains, and the spread of ordinary gains."""
    order = np.argsort(-gains, kind="stable")
    gains, toxic = gains[order], toxic[order]
    f1 = 2 * np.cumsum(toxic) / (np.arange(len(toxic)) + 1 + toxic.sum())
    last_of_value = np.append(gains[1:] < gains[:-1], True)
    best = int(np.argmax(np.where(last_of_value, f1, -1)))
    below = gains[best + 1] if best + 1 < len(gains) else gains[best] - 1
    return float(gains[best] + below) / 2, float(max(gains[toxic == 0].std(), 0.1))


def choose_labelled(labels: DataFrame, key: str = "doc_id", label: str = "toxic",
                    learned_texts: int = LEARNED_TEXTS) -> DataFrame:
    """At most `learned_texts` keys of each class (0 and 1) in `labels`, by a hash
    of the key: so few that they can be sent to where the texts are."""
    labelled = labels.select(key, F.col(label).cast("int").alias(label))
    chosen = [labelled.where(F.col(label) == kind).orderBy(F.xxhash64(key), key).limit(learned_texts) for kind in (0, 1)]
    return chosen[0].unionByName(chosen[1])


def learn_toxicity(df: DataFrame, label: str = "toxic", text: str = "text",
                   learned_texts: int = LEARNED_TEXTS) -> ToxicityModel:
    """Learn from the rows of `df` whose `label` is 0 or 1: about `learned_texts`
    distinct texts of each class (all, if it has fewer), chosen by a hash.

    Without texts of both classes nothing is learned, and every text scores 0."""
    spark = df.sparkSession
    ship_package(spark)
    labelled = df.select(F.col(label).cast("int").alias("toxic"), F.col(text).alias("text"))
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").rlike(r"\S"))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(b"", b"")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, learned_texts / sizes[1]).otherwise(learned_texts / sizes[0])
    sample = written(labelled.where(draw < share).dropDuplicates(), "toxicity-sample")
    counts = {r["toxic"]: r for r in sample.groupBy("toxic").agg(
        F.count("*").alias("texts"), F.sum(F.ceil(F.octet_length("text") / WINDOW)).alias("windows")).collect()}
    if len(counts) < 2:
        return ToxicityModel(b"", b"")

    words = F.split(F.lower("text"), r"\PL+")
    held = (sample.select("toxic", F.explode(F.array_distinct(words)).alias("word")).where("word != ''")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    texts = counts[1]["texts"], counts[0]["texts"]
    telling = held.where((F.col("toxic") >= max(2.0, TELLING_SHARE * texts[0])) & (
        F.col("toxic") / texts[0] > TELLING_RATIO * (F.col("ordinary") + 1) / texts[1]))
    # Every telling word is in a fixed share of the texts, so their number has a bound.
    telling = {r["word"] for r in telling.select("word").collect()}

    def dictionary_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = LEARNED_WINDOWS / max(1, counts[0]["windows"])
        for batch in batches:
            kinds, found = [], []
            for toxic, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if toxic:
                    own = " ".join(w for w in own.lower().split() if w.strip(".,!?;:") in telling)
                parts = windows(own.lower().encode(), WINDOW // 4 if toxic else WINDOW)
                if not toxic:  # evenly over the text
                    picks = np.random.default_rng(len(own)).random(len(parts)) < wanted
                    parts = [p for p, pick in zip(parts, picks) if pick]
                kinds += [toxic] * len(parts)
                found += parts
            yield pa.record_batch([pa.array(kinds, pa.int32()), pa.array(found, pa.binary())], names=["toxic", "part"])

    parts = sample.mapInArrow(dictionary_samples, "toxic int, part binary").toPandas().sort_values("part")
    parts = parts.sample(frac=1, random_state=0)
    model = ToxicityModel(train_dictionary([bytes(p) for p in parts["part"][parts["toxic"] == 0]], ORDINARY_BYTES),
                          train_dictionary([bytes(p) for p in parts["part"][parts["toxic"] == 1]], TOXIC_BYTES))
    gains = with_gains(sample, model, "text").select("toxic", "gain").toPandas()
    model.threshold, model.spread = calibrate(gains["gain"].to_numpy(), gains["toxic"].to_numpy())
    return model


def with_gains(df: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """`df` with the column `gain` of its texts."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    place, names = df.columns.index(text), [*df.columns, "gain"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = [shared.value.gain(t.as_py()) for t in batch.column(place)]
            yield pa.record_batch([*batch.columns, pa.array(gains, pa.float64())], names=names)

    return df.mapInArrow(measure, df.select("*", F.lit(0.0).alias("gain")).schema)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`df` with `score` from 0 to 1, higher for more toxic texts, and
    `predicted`, 1 if the score is one half or more. They replace columns of
    those names, as well as one named `gain`.

    Whole texts are scored, in any letter case. Null and empty texts save no
    bytes and score like harmless ones; repeated rows score alike."""
    ship_package(df.sparkSession)
    found = with_gains(df.drop("score", "predicted", "gain"), model, text)
    score = 1 / (1 + F.exp((F.lit(model.threshold) - F.col("gain")) / model.spread))
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("gain")
