"""LSTM jobs: train with a held-out test set, fit on all cases, report the
training history, and score cases with the saved network and scaler.

`train_lstm_model` splits first (exactly ceil(20%) test cases), oversamples
only the training cases with SMOTE, standardizes with the balanced training
rows' statistics, and validates each epoch on the last 20% of the balanced
rows. Jobs that need the trained network load the one registered for the
input folder, and train it only where there is none.
"""

from __future__ import annotations

import os

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions import lstm_net
from tripwire.operators import augment, features, lstm, metrics, routing, sampling
from tripwire.operators.tree import complete_rows
from tripwire.schema import DEFAULT_SEED, FEATURES, LABEL
from tripwire.session import run_dir
from tripwire.sources import outputs, registry
from tripwire.sources.tables import labelled_cases

EPOCHS = 30

HISTORY_SCHEMA = "epoch int, loss double, accuracy double, val_loss double, val_accuracy double"


def train_lstm_model(spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = EPOCHS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Split, balance, standardize, train and evaluate the LSTM; save the
    network with its scaler, the per-epoch history, the test report,
    confusion matrix and five random test predictions."""
    out = output_dir or run_dir(spark, "train_lstm_model")
    cases = complete_rows(labelled_cases(spark, data_dir), FEATURES)
    split = sampling.exact_split(cases.select("record_id"), seed=seed)
    split.write.parquet(os.path.join(out, "split"))
    assigned = cases.join(spark.read.parquet(os.path.join(out, "split")), "record_id")
    train = assigned.where(F.col("split") == "train").drop("split")
    test = assigned.where(F.col("split") == "test").drop("split")
    balanced = augment.smote(train, "record_id", FEATURES, LABEL, os.path.join(out, "smote"), seed=seed)
    top_id = train.agg(F.max("record_id")).first()[0] or 0
    # Originals in id order, then synthetic rows in the order they were made.
    ordered = balanced.withColumn("seq", F.coalesce(F.col("record_id"), F.lit(top_id + 1) + F.col("synthetic_no")))
    ordered.write.parquet(os.path.join(out, "balanced"))
    ordered = spark.read.parquet(os.path.join(out, "balanced"))
    parts = sampling.validation_tail(ordered, order_col="seq")
    fit_rows = parts.where(F.col("split") == "train")
    val_rows = parts.where(F.col("split") == "validation")
    stats = features.population_stats(ordered, FEATURES)
    means = [stats[c][0] for c in FEATURES]
    stds = [stats[c][1] for c in FEATURES]
    model, history = lstm.fit(fit_rows, FEATURES, LABEL, "seq", validation=val_rows, epochs=epochs, seed=seed,
                              stats=(np.array(means), np.array(stds)))
    lstm.save_model(spark, model, os.path.join(out, "model"))
    spark.createDataFrame(history, HISTORY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(out, "history"))
    registry.promote(spark, registry.name_of("lstm", data_dir), out)
    scored = test.select("record_id", F.col(LABEL).alias("label"), lstm.score_column(spark, model).alias("score"))
    scored.write.parquet(os.path.join(out, "test_scores"))
    scored = spark.read.parquet(os.path.join(out, "test_scores")).withColumn("model", F.lit("lstm"))
    scored = scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    counts = metrics.confusion_counts(scored)
    outputs.write_csv(metrics.classification_report(counts), os.path.join(out, "test_report"), single_file=True)
    outputs.write_csv(metrics.confusion_matrix(counts), os.path.join(out, "test_confusion"), single_file=True)
    outputs.write_csv(routing.sample_rows(scored, ["model"], ["record_id"], 5, seed),
                      os.path.join(out, "test_samples"), single_file=True)
    quality = metrics.loss_and_accuracy(scored).first()
    auc = metrics.roc_auc(scored).first()["auc"]
    n_fit, n_val = fit_rows.count(), val_rows.count()
    row = (quality["log_loss"], quality["accuracy"], auc, n_fit, n_val, quality["rows"])
    return spark.createDataFrame([row], "test_loss double, test_accuracy double, roc_auc double, train_rows bigint, "
                                        "validation_rows bigint, test_rows bigint")


def trained_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the network last trained for the input, also by an earlier
    session; it is trained only where there is none."""
    name = registry.name_of("lstm", data_dir)
    if registry.current(spark, name) is None:
        train_lstm_model(spark, data_dir)
    return registry.current(spark, name)


def saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> lstm.LstmModel:
    """The network saved in `model_dir`, or else the one last trained for the input."""
    if model_dir:
        return lstm.load_model(spark, model_dir)
    return lstm.load_model(spark, os.path.join(trained_dir(spark, data_dir), "model"))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy per epoch on training rows and the validation tail."""
    return spark.read.parquet(os.path.join(trained_dir(spark, data_dir), "history")).select(
        "epoch", "loss", "accuracy", "val_loss", "val_accuracy")


def fit_lstm(spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = EPOCHS,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the network on all complete cases (standardized by their own
    statistics) and save it with its scaler and history; report each
    layer's units and trainable parameters."""
    out = output_dir or run_dir(spark, "fit_lstm")
    cases = complete_rows(labelled_cases(spark, data_dir), FEATURES)
    model, history = lstm.fit(cases, FEATURES, LABEL, "record_id", epochs=epochs, seed=seed)
    lstm.save_model(spark, model, os.path.join(out, "model"))
    spark.createDataFrame(history, HISTORY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(out, "history"))
    return spark.createDataFrame(lstm_net.parameter_counts(model.units, model.dense),
                                 "layer string, units int, parameters bigint")


def score_lstm(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every case scored with the saved network and scaler (never refitted);
    the scored table is written as CSV with a header and read back."""
    model = saved_model(spark, data_dir, model_dir)
    out = run_dir(spark, "score_lstm")
    scored = labelled_cases(spark, data_dir).select("record_id", lstm.score_column(spark, model).alias("predictions"))
    outputs.write_csv(scored, os.path.join(out, "scores"))
    return spark.read.schema("record_id long, predictions double").option("header", True).csv(
        os.path.join(out, "scores"))


def detect_landed_batch(spark: SparkSession, data_dir: str, servers: str | None = None,
                        model_dir: str | None = None) -> DataFrame:
    """Clean landed lines, score accepted cases once with the saved network
    and scaler, and route them by the 0.8 and 0.2 thresholds. Writes the
    quarantine, the scored table as CSV, the routed row messages per topic
    and the anomaly rate; returns the scored table."""
    from tripwire.operators import encoding
    from tripwire.plans.landed import clean_lines
    from tripwire.sources.tables import landed_lines

    model = saved_model(spark, data_dir, model_dir)
    out = run_dir(spark, "detect_landed_batch")
    accepted, rejected = clean_lines(landed_lines(spark, data_dir))
    outputs.write_csv(rejected, os.path.join(out, "quarantine"))
    scored = accepted.withColumn("predictions", lstm.score_column(spark, model))
    routed = routing.route_by_score(scored, score="predictions").withColumn(
        "value", encoding.row_message(FEATURES, LABEL))
    routed.select("file_name", "line_no", LABEL, "predictions", "topic", "value").write.parquet(
        os.path.join(out, "scored"))
    result = spark.read.parquet(os.path.join(out, "scored"))
    outputs.write_csv(result.drop("value"), os.path.join(out, "scored_csv"))
    outputs.publish(result, servers=servers, path=os.path.join(out, "topics"), extra=("file_name", "line_no"))
    rate = routing.anomaly_rate(result, by=(), score="predictions")
    outputs.write_csv(rate, os.path.join(out, "anomaly_rate"), single_file=True)
    return result.select("file_name", "line_no", LABEL, "predictions", "topic")
