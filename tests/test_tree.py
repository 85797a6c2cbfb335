"""Decision-tree jobs: laws of the fitted model, save and load, a class-1
majority, and scoring the same in batch and streaming."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripwire.operators import tree as trees
from tripwire.plans import tree
from tripwire.schema import FEATURES


@pytest.fixture(scope="module")
def cases(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/labelled_cases.parquet")


def test_fit_tree_laws(spark, cases):
    row = tree.fit_tree(spark, data_dir("sf0.01")).first()
    complete = cases.dropna(subset=FEATURES)
    majority = complete.groupBy("class").count().agg(F.max("count")).first()[0] / complete.count()
    assert row["depth"] <= 5 and row["nodes"] % 2 == 1 and row["nodes"] <= 63
    assert row["rows"] == complete.count()
    assert row["training_accuracy"] >= majority


def test_score_tree_laws(spark, cases):
    scored = tree.score_tree(spark, data_dir("sf0.01"))
    assert scored.count() == cases.count()
    assert scored.where((F.col("probability") > 0.5) & (F.col("prediction") != 1)).count() == 0
    assert scored.where((F.col("probability") < 0.5) & (F.col("prediction") != 0)).count() == 0
    incomplete = cases.where(" OR ".join(f"{c} IS NULL" for c in FEATURES)).select("record_id")
    nulls = scored.join(incomplete, "record_id")
    assert nulls.where("prediction IS NOT NULL OR probability IS NOT NULL").count() == 0


def test_scores_with_a_tree_of_another_session(spark, cases, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "tree")
    trees.fit_tree(cases, FEATURES).save(path)
    monkeypatch.setattr(tree, "_MODELS", {})
    monkeypatch.setattr(tree, "fit_tree", None)
    assert tree.score_tree(spark, data_dir("sf0.01"), path).count() == spark.read.parquet(
        data_dir("sf0.01") + "/labelled_cases.parquet").count()


def test_save_load_and_stream_give_same_scores(spark, cases, scratch_dir):
    model = trees.fit_tree(cases, FEATURES)
    path = os.path.join(scratch_dir, "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    unlabelled = cases.drop("class")
    a = trees.score_tree(model, unlabelled, FEATURES)
    b = trees.score_tree(loaded, unlabelled, FEATURES)
    assert sorted(a.collect()) == sorted(b.collect())
    stream = spark.readStream.schema(cases.schema).parquet(data_dir("sf0.01") + "/labelled_case[s].parquet")
    live = trees.score_tree(loaded, trees.complete_rows(stream, FEATURES).drop("class"), FEATURES)
    q = live.writeStream.format("memory").queryName("tree_scores").trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.sql("SELECT * FROM tree_scores")
    assert sorted(streamed.collect()) == sorted(a.where("prediction IS NOT NULL").collect())


def test_majority_class_one_still_routes_as_anomaly(spark):
    # Cases made up for the test, with class 1 as the majority.
    rows = [(i, float(i % 4) + (i % 7) / 100, 1 if i % 4 else 0) for i in range(200)]
    df = spark.createDataFrame(rows, "record_id long, x double, class int")
    model = trees.fit_tree(df, ["x"])
    assert trees.label_values(model)[0] == "1"
    scored = trees.score_tree(model, df, ["x"], keep=("record_id", "class"))
    assert scored.where("prediction = class").count() == scored.count()


def test_tune_and_train(spark, cases):
    grid = tree.tune_tree(spark, data_dir("sf0.01")).collect()
    assert len(grid) == 9 and sum(r["best"] for r in grid) == 1
    best = [r for r in grid if r["best"]][0]
    assert best["mean_accuracy"] == max(r["mean_accuracy"] for r in grid)
    row = tree.train_tree_model(spark, data_dir("sf0.01")).first()
    complete = cases.dropna(subset=FEATURES).count()
    assert row["train_rows"] + row["test_rows"] == complete
    check = {r["split"]: r for r in tree.overfit_check(spark, data_dir("sf0.01")).collect()}
    assert check["test"]["rows"] == row["test_rows"] and check["train"]["rows"] == row["train_rows"]
    assert check["test"]["accuracy"] == pytest.approx(row["test_accuracy"])
    published = tree.tree_detect_publish(spark, data_dir("sf0.01"))
    assert published.count() == cases.count()
    assert published.where("(prediction = 1 AND topic != 'anomalies') OR (prediction = 0 AND topic != 'normal_data')"
                           ).count() == 0


def test_tuning_fits_the_deepest_trees_first(cases, monkeypatch):
    fitted = []

    class Tree(trees.DecisionTreeClassifier):
        def fit(self, dataset):
            fitted.append(self.getMaxDepth())
            return super().fit(dataset)

    monkeypatch.setattr(trees, "DecisionTreeClassifier", Tree)
    tuned = trees.tune_tree(cases, FEATURES, depths=(1, 3), min_instances=(1,), folds=2, parallelism=1)
    assert fitted[:4] == [3, 3, 1, 1]
    assert tuned.settings == [(1, 1), (3, 1)] and tuned.mean_accuracy[0] <= tuned.mean_accuracy[1]
