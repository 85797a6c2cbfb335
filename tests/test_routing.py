"""Routing jobs against DuckDB, plus the thresholds' edge cases."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir
from tripwire.operators import routing
from tripwire.plans import routing as jobs

CASES = [
    (jobs.binarize_scores, jobs.BINARIZE_SCORES_SQL),
    (jobs.route_by_prediction, jobs.ROUTE_BY_PREDICTION_SQL),
    (jobs.route_by_score, jobs.ROUTE_BY_SCORE_SQL),
    (jobs.anomaly_rate, jobs.ANOMALY_RATE_SQL),
    (jobs.preview_anomalies, jobs.PREVIEW_ANOMALIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_thresholds(spark):
    # Scores made up for the test, on and around the thresholds.
    df = spark.createDataFrame([(0.2,), (0.200001,), (0.8,), (0.800001,), (None,), (float("nan"),),
                                (0.5,), (0.500001,)], "score double")
    rows = routing.binarize(routing.route_by_score(df)).collect()
    topics = [r["topic"] for r in rows]
    assert topics == ["normal_data", None, None, "anomalies", None, None, None, None]
    assert [r["predicted"] for r in rows] == [0, 0, 1, 1, None, None, 0, 1]


def test_anomaly_rate_of_no_rows(spark):
    empty = spark.createDataFrame([], "model string, score double")
    assert routing.anomaly_rate(empty, by=()).collect()[0].asDict() == {
        "total_rows": 0, "anomalies": 0, "anomaly_ratio": None}


def test_sample_predictions_are_real_rows(spark):
    folder = data_dir("sf0.01")
    got = jobs.sample_predictions(spark, folder)
    scores = spark.read.parquet(f"{folder}/model_scores.parquet")
    cases = spark.read.parquet(f"{folder}/labelled_cases.parquet").select("record_id", "class")
    per_model = {r["model"]: r["count"] for r in got.groupBy("model").count().collect()}
    assert per_model == {m: 5 for m in ["lstm-2026.10", "lstm-2026.12", "tree-2026.11"]}
    real = scores.join(cases, "record_id").select("model", "record_id", "class", "score")
    assert got.select("model", "record_id", "class", "score").subtract(real).count() == 0
    assert got.where(F.col("predicted") != (F.col("score") > 0.5).cast("int")).count() == 0
    again = jobs.sample_predictions(spark, folder).repartition(3)
    assert sorted(got.collect()) == sorted(again.collect())


def test_identical_rows_are_drawn_each_for_itself(spark):
    rows = spark.createDataFrame([("m", i // 2) for i in range(400)], "model string, id int")
    found = [r["id"] for r in routing.sample_rows(rows, ["model"], ["model", "id"], 20, 1).collect()]
    assert len(found) == 20 and len(set(found)) > 15


def test_report_counts_only_scores_with_a_case(spark):
    folder = data_dir("odd")
    published = jobs.lstm_detect_publish(spark, folder)
    report = published.inputFiles()[0].split("/topics/")[0] + "/anomaly_rate"
    rates = {r["model"]: int(r["anomalies"]) for r in spark.read.option("header", True).csv(report).collect()}
    sent = {r["model"]: r["count"] for r in published.where("topic = 'anomalies'").groupBy("model").count().collect()}
    assert rates == sent
