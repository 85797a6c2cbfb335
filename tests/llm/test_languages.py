import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripwire.llm import languages
from tripwire.llm.languages import LanguageModel, identify_languages, learn_languages

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def over_all_cuts(model, word, column):
    """The probability of a word by listing every way to cut it."""
    if not word:
        return 1.0
    total = 0.0
    for end in range(1, len(word) + 1):
        chance = languages.UNKNOWN_LETTER if end == 1 else 0.0
        if word[:end] in model.pieces:
            chance += model.chances[model.pieces.index(word[:end]), column]
        if chance:
            total += chance * over_all_cuts(model, word[end:], column)
    return total


def test_forward_pass_sums_over_all_cuts():
    pieces = ["▁", "a", "b", "ab", "▁a", "▁ab", "ba", "bab", "aa", "é"]
    draw = np.random.default_rng(3).random((len(pieces), 2))
    model = LanguageModel(["x", "y"], pieces, draw / draw.sum(axis=0))
    words = ["a", "ab", "abab", "babaé", "zab", "aaaa"]
    expected = [[math.log(over_all_cuts(model, "▁" + w, c)) for c in (0, 1)] for w in words]
    assert np.allclose(model.word_scores(words), expected)


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    return learn_languages(docs.where("doc_id % 4 != 2"), VOCABULARY, learned_texts=200)


def test_held_out_accuracy(spark, model):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").where("doc_id % 4 = 2")
    got = identify_languages(docs, model)
    assert got.where(F.col("lang") == F.col("lang_pred")).count() > 0.97 * docs.count()
    assert got.where("score between 0 and 1").count() == docs.count()


def test_odd_rows(spark, model):
    long = "the and of " * 100_000
    rows = [(None, None, "x"), (1, "", "x"), (1, "12 %$ \n", None), (2, long, "x"), (2, long, "x"), (3, "the" * 50_000, "x"),
            (4, "Das ist nicht der Weg", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = identify_languages(df, model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    found = {(r["doc_id"], (r["text"] or "")[:9]): (r["lang_pred"], r["score"]) for r in got.collect()}
    assert got.count() == 7
    assert found[None, ""] == found[1, ""] == found[1, "12 %$ \n"] == ("und", 0)
    assert found[2, long[:9]][0] == "en" and found[4, "Das ist n"][0] == "de"
    assert identify_languages(df.limit(0), model).count() == 0
    none = learn_languages(df.select("text", F.lit(None).cast("string").alias("lang")), VOCABULARY)
    assert {r["lang_pred"] for r in identify_languages(df, none).collect()} == {"und"}
