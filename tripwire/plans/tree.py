"""Decision-tree jobs: fit, tune, train with a held-out test set, score,
check for overfitting, and detect-and-publish with a saved model.

Training registers its model under the input folder's name, in the session's
shared folder. Jobs that need a trained model load the registered one, also in
later sessions, and train one only where there is none.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.draws import uniform
from tripwire.operators import encoding, metrics, routing, sampling
from tripwire.operators import tree as trees
from tripwire.operators import tree_rules as rules
from tripwire.schema import DEFAULT_SEED, FEATURES, HIGH_THRESHOLD, LABEL, LOW_THRESHOLD
from tripwire.session import run_dir
from tripwire.sources import outputs, registry
from tripwire.sources.files import read_csv
from tripwire.sources.tables import labelled_cases, model_scores

_MODELS: dict[tuple[str, str, str], str] = {}

TRAIN_SCHEMA = ("train_accuracy double, test_accuracy double, weighted_precision double, weighted_recall double, "
                "weighted_f1 double, roc_auc double, max_depth int, min_instances_per_node int, "
                "train_rows bigint, test_rows bigint")


def _key(spark: SparkSession, data_dir: str, kind: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, os.path.abspath(data_dir), kind)


def fit_tree(spark: SparkSession, data_dir: str, max_depth: int = 5, min_instances: int = 1,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit one tree pipeline on the complete cases, save it, and report its
    depth, node count, rows used and training accuracy."""
    cases = trees.complete_rows(labelled_cases(spark, data_dir), FEATURES)
    model = trees.fit_tree(cases, FEATURES, max_depth=max_depth, min_instances=min_instances, seed=seed)
    path = os.path.join(run_dir(spark, "fit_tree"), "model")
    model.write().save(path)
    _MODELS[_key(spark, data_dir, "fit")] = path
    scored = trees.score_tree(model, cases, FEATURES, keep=("record_id", LABEL))
    stats = scored.agg(F.count(F.lit(1)).alias("rows"),
                       F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("acc")).first()
    depth, nodes = trees.tree_shape(model)
    return spark.createDataFrame([(depth, nodes, stats["rows"], stats["acc"])],
                                 "depth int, nodes int, rows bigint, training_accuracy double")


def tune_tree(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """5-fold cross-validated accuracy of each of the 9 settings; the best
    is refitted on all complete cases."""
    cases = labelled_cases(spark, data_dir)
    cv = trees.tune_tree(cases, FEATURES, seed=seed)
    return spark.createDataFrame(trees.grid_results(cv),
                                 "max_depth int, min_instances_per_node int, mean_accuracy double, best boolean")


@dataclass
class Training:
    """A tree that was tuned and fitted on the training rows, with what it reached."""
    model: PipelineModel
    max_depth: int
    min_instances: int
    train_rows: int
    train_accuracy: float
    tested: DataFrame

    def auc(self) -> float | None:
        """The area under the ROC curve on the test rows; null if they hold one class or there are none."""
        row = metrics.roc_auc(self.tested).first()
        return row["auc"] if row else None


def tested_rows(model: PipelineModel, df: DataFrame, features: Sequence[str], key: str, path: str) -> DataFrame:
    """Rows scored by a tree in the form that the metrics take, written to `path`."""
    scored = trees.score_tree(model, df, features, keep=(key, LABEL))
    scored.select(key, F.lit("tree").alias("model"), F.col(LABEL).alias("label"), "prediction",
                  F.col("probability").alias("score")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def train_and_test(cases: DataFrame, features: Sequence[str], key: str, out: str, seed: int = DEFAULT_SEED) -> Training:
    """Split complete cases about 80/20 at random by `key`, tune and fit the tree
    on the training cases only, and score the test cases. Saves `split`, `model`
    and `test_scores` below `out`."""
    assigned = sampling.random_split(cases, key, seed=seed)
    assigned.select(key, "split").write.parquet(os.path.join(out, "split"))
    train = assigned.where(F.col("split") == "train").drop("split")
    tuned = trees.tune_tree(train, features, id_col=key, seed=seed)
    tuned.best_model.write().save(os.path.join(out, "model"))
    tested = tested_rows(tuned.best_model, assigned.where(F.col("split") == "test"), features, key,
                         os.path.join(out, "test_scores"))
    accuracy = trees.score_tree(tuned.best_model, train, features, keep=(key, LABEL)).agg(
        F.count("*"), F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()
    return Training(tuned.best_model, *tuned.settings[tuned.best_index], accuracy[0], accuracy[1], tested)


def train_tree_model(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Split the complete cases about 80/20 at random, tune and fit the tree
    on the training cases only, evaluate it on the test cases, and save the
    model, the split, and the test confusion counts and metrics. Other jobs
    use this model from now on."""
    out = output_dir or run_dir(spark, "train_tree_model")
    cases = trees.complete_rows(labelled_cases(spark, data_dir), FEATURES)
    trained = train_and_test(cases, FEATURES, "record_id", out, seed)
    counts = metrics.confusion_counts(trained.tested)
    outputs.write_csv(counts, os.path.join(out, "test_confusion"), single_file=True)
    quality = metrics.classification_metrics(counts).first()
    outputs.write_csv(metrics.classification_metrics(counts), os.path.join(out, "test_metrics"), single_file=True)
    registry.promote(spark, registry.name_of("training", data_dir), out)
    registry.promote(spark, registry.name_of("tree", data_dir), os.path.join(out, "model"))
    row = (trained.train_accuracy, quality["accuracy"], quality["weighted_precision"], quality["weighted_recall"],
           quality["weighted_f1"], trained.auc(), trained.max_depth, trained.min_instances, trained.train_rows,
           trained.tested.count())
    return spark.createDataFrame([row], TRAIN_SCHEMA)


def _registered(spark: SparkSession, data_dir: str, kind: str) -> str:
    path = registry.current(spark, registry.name_of(kind, data_dir))
    if path is None:
        train_tree_model(spark, data_dir)
        path = registry.current(spark, registry.name_of(kind, data_dir))
    return path


def saved_tree(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> PipelineModel:
    """The tree saved in `model_dir`, or else the one in use for the input folder:
    the last that `train_tree_model` saved or that a retraining kept. It is
    trained only where there is none."""
    return PipelineModel.load(model_dir or _registered(spark, data_dir, "tree"))


def keep_tree(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Let all jobs over the input folder use the tree saved in `model_dir` from now on."""
    registry.promote(spark, registry.name_of("tree", data_dir), model_dir)


def score_tree(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every case scored by the tree saved in `model_dir`, or else by the one
    fitted in this session: predicted class and probability of class 1."""
    key = _key(spark, data_dir, "fit")
    if not model_dir and key not in _MODELS:
        fit_tree(spark, data_dir)
    model = PipelineModel.load(model_dir or _MODELS[key])
    return trees.score_tree(model, labelled_cases(spark, data_dir), FEATURES)


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the tuned tree on its training cases beside its held-out test cases."""
    out = _registered(spark, data_dir, "training")
    model = PipelineModel.load(os.path.join(out, "model"))
    cases = labelled_cases(spark, data_dir).join(spark.read.parquet(os.path.join(out, "split")), "record_id")
    scored = trees.score_tree(model, cases, FEATURES, keep=("record_id", LABEL, "split"))
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                       F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy"))


def tree_detect_publish(spark: SparkSession, data_dir: str, servers: str | None = None,
                        model_dir: str | None = None) -> DataFrame:
    """Score every case with the saved tree model (see `saved_tree`), route predicted anomalies
    and normal cases to their topics with the unscaled feature vector as key
    and value, and write the anomaly rate beside the messages."""
    model = saved_tree(spark, data_dir, model_dir)
    out = run_dir(spark, "tree_detect_publish")
    cases = labelled_cases(spark, data_dir).drop(LABEL)
    scored = trees.score_tree(model, cases, FEATURES, keep=("record_id", *FEATURES))
    text = encoding.vector_message(FEATURES)
    routed = routing.route_by_label(scored).select("record_id", "prediction", "topic", text.alias("key"),
                                                   text.alias("value"))
    routed.write.parquet(os.path.join(out, "scored"))
    result = spark.read.parquet(os.path.join(out, "scored"))
    outputs.publish(result, key="key", servers=servers, path=os.path.join(out, "topics"), extra=("record_id",))
    rate = result.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count(F.when(F.col("prediction") == 1, 1)).alias("anomalies"))
    outputs.write_csv(rate.withColumn("anomaly_ratio", routing.rounded_ratio("anomalies", "total_rows")),
                      os.path.join(out, "anomaly_rate"), single_file=True)
    return result.select("record_id", "prediction", "topic", "key", "value")


def tree_rules(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The saved tree's rules in the cases' own units: rule, conditions from the
    root down, prediction, and the complete cases and anomalies that each covers."""
    cases = trees.complete_rows(labelled_cases(spark, data_dir), FEATURES)
    return rules.rule_coverage(saved_tree(spark, data_dir, model_dir), cases, FEATURES)


# The model version under which the tree's scores stand in the score table.
TREE_VERSION = "tree-2026.11"


def backfill_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None, output_dir: str | None = None,
                    version: str = TREE_VERSION) -> DataFrame:
    """Score the complete cases that have no numeric score of the tree's version
    yet, append the scores to a copy of the score table, and return them.

    The copy stands in `output_dir`. A run that finds one there goes on with it,
    so a second run adds nothing, and a run that broke off is made up for."""
    output_dir = output_dir or run_dir(spark, "backfill_scores")
    copy = outputs.current_version(spark, output_dir, last_written="model_scores")
    if copy is None:
        copy = outputs.new_version(output_dir)
        model_scores(spark, data_dir).write.parquet(os.path.join(copy, "model_scores"))
    table = os.path.join(copy, "model_scores")
    done = spark.read.parquet(table).where((F.col("model") == version) & routing.numeric("score"))
    cases = trees.complete_rows(labelled_cases(spark, data_dir), FEATURES).join(done, "record_id", "left_anti")
    scored = trees.score_tree(saved_tree(spark, data_dir, model_dir), cases, FEATURES)
    added = os.path.join(run_dir(spark, "backfill_scores"), "added")
    scored.select("record_id", F.lit(version).alias("model"), F.col("probability").alias("score"),
                  F.current_timestamp().alias("scored_at")).write.parquet(added)
    spark.read.parquet(added).write.mode("append").parquet(table)
    return spark.read.parquet(added)


def train_on_csv(spark: SparkSession, path: str, label: str, output_dir: str | None = None,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the tree on a CSV file with a header, with every column but `label`
    as a feature, in file order.

    Names and types come from the file. Times count as seconds, and other text
    as categories, numbered by frequency. The label must be 0 and 1, or false
    and true. Rows with a null are left out. Equal rows fall on the same side of
    the split. Saves the model with its feature names in `features`. Returns
    features, rows, anomalies, train_accuracy, test_accuracy and roc_auc."""
    out = output_dir or run_dir(spark, "train_on_csv")
    table = read_csv(spark, path)
    names = [c for c in table.columns if c != label]
    if label not in table.columns or not names:
        raise ValueError(f"the file needs a column {label!r} and others beside it; it has {table.columns}")
    # Any name can stand in a file's header, so the model has its own.
    features = [f"feature_{i}" for i in range(len(names))]
    kinds = dict(table.dtypes)
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    value = lambda name: (F.unix_timestamp(quoted(name)) if kinds[name] in ("date", "timestamp", "timestamp_ntz")
                          else quoted(name))
    cases = table.select(quoted(label).cast("int").alias(LABEL), *[value(n).alias(f) for n, f in zip(names, features)])
    cases = cases.dropna().withColumn("row_hash", F.xxhash64(*features, LABEL))
    texts = [f for n, f in zip(names, features) if kinds[n] == "string"]
    stages = []
    if texts:
        numbered = [f"{f}_number" for f in texts]
        stages = [StringIndexer(inputCols=texts, outputCols=numbered, handleInvalid="keep").fit(cases)]
        cases = stages[0].transform(cases).drop(*texts).withColumnsRenamed(dict(zip(numbered, texts)))
    cases = cases.select("row_hash", LABEL, *[F.col(f).cast("double").alias(f) for f in features])
    cases.write.parquet(os.path.join(out, "cases"))
    cases = spark.read.parquet(os.path.join(out, "cases"))
    trained = train_and_test(cases, features, "row_hash", out, seed)
    for stage in stages:
        stage.write().save(os.path.join(out, "categories"))
    spark.createDataFrame(list(zip(features, names)), "feature string, name string").coalesce(1).write.parquet(
        os.path.join(out, "features"))
    counts = cases.agg(F.count("*"), F.count(F.when(F.col(LABEL) == 1, 1))).first()
    tested = trained.tested.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return spark.createDataFrame(
        [(names, *counts, trained.train_accuracy, tested, trained.auc())],
        "features array<string>, rows bigint, anomalies bigint, train_accuracy double, test_accuracy double, "
        "roc_auc double")


def suspect_labels(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training cases whose class may be wrong: every complete case with its fold,
    the probability of class 1 by a tree fitted on the other folds, and `suspect`,
    whether its class contradicts the routing limits. Cases with equal features
    share a fold, so that a copy cannot confirm its own label."""
    # Adding zero makes one number of the two zeros.
    key = [F.col(c) + 0.0 for c in FEATURES]
    cases = trees.complete_rows(labelled_cases(spark, data_dir), FEATURES).withColumn(
        "fold", F.floor(uniform(seed, "suspect", *key) * trees.FOLDS).cast("int"))
    path = run_dir(spark, "suspect_labels")
    cases.write.parquet(path)
    cases = spark.read.parquet(path)
    scored = []
    for fold in range(trees.FOLDS):
        others, own = cases.where(F.col("fold") != fold), cases.where(F.col("fold") == fold)
        if not own.isEmpty() and not others.isEmpty():
            scored.append(trees.score_tree(trees.fit_tree(others, FEATURES, seed=seed), own, FEATURES,
                                           keep=("record_id", LABEL, "fold")))
    if not scored:
        scored = [cases.select("record_id", LABEL, "fold", F.lit(None).cast("double").alias("probability"))]
    found = reduce(DataFrame.unionByName, [s.select("record_id", LABEL, "fold", "probability") for s in scored])
    contradicts = F.when(F.col(LABEL) == 1, F.col("probability") <= LOW_THRESHOLD).otherwise(F.col("probability") > HIGH_THRESHOLD)
    return found.withColumn("suspect", F.coalesce(contradicts, F.lit(False)))
