import random

import numpy as np

from tests.conftest import data_dir
from tripwire.llm import toxicity
from tripwire.llm.queries import document_toxicity

WORDS = "river stone window garden paper morning silver market letter train cloud winter table music forest".split()
# Made up for the test.
RUDE = ["blockhead", "nitwit", "numbskull"]


def made_texts(count, toxic, seed):
    draw = random.Random(seed)
    for _ in range(count):
        words = draw.choices(WORDS, k=60)
        if toxic:
            for at in (5, 20, 35, 50):
                words[at] = draw.choice(RUDE)
        yield " ".join(words)


def test_held_out_texts(spark):
    rows = [(t, y) for y in (0, 1) for t in made_texts(150, y, y)] + [(None, 1), ("", 0), ("a text", None)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    rows = [(t, y, 1.0) for y in (0, 1) for t in made_texts(50, y, y + 2)]
    df = spark.createDataFrame(rows, "text string, truth int, score double")
    found = toxicity.score_toxicity(df, model).collect()
    assert np.mean([r["truth"] == r["predicted"] for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), *[(" ".join(made_texts(500, y, 9)),) for y in (1, 0)]], "text string")
    assert [r["predicted"] for r in toxicity.score_toxicity(odd, model).collect()] == [0, 0, 1, 0]


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("a text", 0), (None, 1)], "text string, toxic int")
    for rows in (df, df.limit(0)):
        model = toxicity.learn_toxicity(rows)
        assert {r["score"] for r in toxicity.score_toxicity(df, model).collect()} == {0.0}
        assert toxicity.score_toxicity(df.limit(0), model).count() == 0


def test_threshold_has_the_best_f1():
    threshold, _ = toxicity.calibrate(np.array([0.0, 1, 1, 2, 3, 4]), np.array([0, 0, 1, 0, 1, 1]))
    assert threshold == 2.5


def test_held_out_documents(spark):
    found = document_toxicity(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").toPandas()
    ranks = rows["score"].rank()
    toxic = rows["toxic"] == 1
    auc = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert auc > 0.85
    assert rows["toxic"][rows["predicted"] == 1].mean() > 0.7


def test_chosen_labels_have_a_bound(spark):
    labels = spark.createDataFrame([(i, i % 10 == 0) for i in range(1000)] + [(None, None)], "doc_id long, toxic boolean")
    chosen = toxicity.choose_labelled(labels, learned_texts=150)
    assert {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()} == {0: 150, 1: 100}
