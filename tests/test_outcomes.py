"""Jobs around the saved tree: they load the registered model without training,
and their results equal recounts of the model's own predictions."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripwire.operators import tree as trees
from tripwire.operators import tree_rules
from tripwire.plans import tree
from tripwire.schema import FEATURES
from tripwire.sources import registry

FOLDER = data_dir("sf0.01")

TRUTH_SQL = """
SELECT partition, "offset", max_by(class, (confirmed_at, outcome_id)) AS truth
FROM read_parquet('{}/feed_outcomes.parquet') WHERE class IN (0, 1) GROUP BY ALL"""


@pytest.fixture(scope="module")
def model(spark):
    """A tree registered for the folder, as training would."""
    cases = spark.read.parquet(FOLDER + "/labelled_cases.parquet")
    fitted = trees.fit_tree(cases, FEATURES, max_depth=10)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "outcomes-tree")
    fitted.write().overwrite().save(path)
    tree.keep_tree(spark, FOLDER, path)
    return fitted


@pytest.fixture
def untrained(model, monkeypatch):
    """Training is an error: the jobs must load the saved tree."""
    monkeypatch.setattr(tree, "train_tree_model", None)
    return model


def test_registry_keeps_the_last_promotion(spark):
    assert registry.current(spark, "none") is None
    for path in ("b", "a"):
        registry.promote(spark, "one", path)
    registry.promote(spark, "two", "c")
    assert (registry.current(spark, "one"), registry.current(spark, "two")) == ("a", "c")


def test_every_case_meets_one_rule(spark, untrained):
    cases = trees.complete_rows(spark.read.parquet(FOLDER + "/labelled_cases.parquet"), FEATURES)
    rules = tree.tree_rules(spark, FOLDER).collect()
    assert sorted(r["rule"] for r in rules) == list(range(1, len(rules) + 1))
    assert sum(r["cases"] for r in rules) == cases.count()
    assert sum(r["anomalies"] for r in rules) == cases.where("class = 1").count()
    _, number = tree_rules.read_rules(untrained, FEATURES)
    scored = trees.score_tree(untrained, cases.withColumn("rule", number), FEATURES, keep=("rule",)).distinct().collect()
    predictions = {r["rule"]: r["prediction"] for r in rules}
    assert all(predictions[r["rule"]] == r["prediction"] for r in scored)
    # The written conditions are true of the cases that they are counted for.
    for rule in rules[:5]:
        assert cases.where(" AND ".join(rule["conditions"])).count() == rule["cases"]


def test_the_rules_of_a_large_tree_make_a_small_plan(spark):
    # Classes made up for the test without any pattern, so that nearly every row needs a leaf of its own.
    rows = spark.range(30_000).select(*[(F.xxhash64("id", F.lit(c)) % 10_000).cast("double").alias(c) for c in "xyz"],
                                      (F.xxhash64("id") % 2 == 0).cast("int").alias("class"))
    model = trees.fit_tree(rows, ["x", "y", "z"], max_depth=16)
    counted = tree_rules.rule_coverage(model, rows, ["x", "y", "z"])
    assert len(str(tree_rules.read_rules(model, ["x", "y", "z"])[1])) < 5000
    rules = counted.collect()
    assert len(rules) > 4000 and sum(r["cases"] for r in rules) == 30_000 and min(r["cases"] for r in rules) > 0


def test_rules_of_a_tree_without_a_split(spark):
    rows = spark.createDataFrame([(1.0, 0), (1.0, 0), (2.0, 0)], "x double, class int")
    rules = tree_rules.rule_coverage(trees.fit_tree(rows, ["x"]), rows, ["x"]).collect()
    assert [tuple(r) for r in rules] == [(1, [], 0, 3, 0)]


def test_backfill_scores_what_is_missing_once(spark, untrained, scratch_dir):
    cases = spark.read.parquet(FOLDER + "/labelled_cases.parquet").dropna(subset=FEATURES)
    scores = spark.read.parquet(FOLDER + "/model_scores.parquet")
    done = scores.where("model = 'tree-2026.11' AND score IS NOT NULL AND NOT isnan(score)")
    added = tree.backfill_scores(spark, FOLDER, output_dir=scratch_dir)
    want = trees.score_tree(untrained, cases.join(done, "record_id", "left_anti"), FEATURES)
    assert sorted(added.select("record_id", "score").collect()) == sorted(want.select("record_id", "probability").collect())
    assert tree.backfill_scores(spark, FOLDER, output_dir=scratch_dir).count() == 0
    copy = spark.read.parquet(os.path.join(scratch_dir, *os.listdir(scratch_dir), "model_scores"))
    assert copy.count() == scores.count() + added.count() and added.count() > 0


def test_suspect_labels(spark):
    found = tree.suspect_labels(spark, FOLDER)
    cases = spark.read.parquet(FOLDER + "/labelled_cases.parquet").dropna(subset=FEATURES)
    rows = cases.join(found.drop("class"), "record_id")
    assert found.count() == rows.count() == cases.count()
    sizes = [r["count"] for r in found.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1.3 * min(sizes)
    groups = rows.groupBy(*FEATURES).agg(F.count_distinct("fold").alias("folds"), F.count_distinct("probability").alias("p"))
    assert groups.where("folds > 1 OR p > 1").count() == 0
    wrong = "suspect != (CASE class WHEN 1 THEN probability <= 0.2 ELSE probability > 0.8 END)"
    assert rows.where(wrong).count() == 0 and 0 < rows.where("suspect").count() < 0.2 * cases.count()
