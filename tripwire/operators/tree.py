"""The decision-tree anomaly classifier as an MLlib pipeline.

Stages: label index by descending frequency, feature vector, scaling to
unit sample deviation without centring, category indexes for features with
at most four distinct values, and a Gini decision tree with 32 bins. Every
stage is fitted on training rows only and saved together, so scoring reuses
the fitted scaling and indexes and never refits them on the rows it scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.draws import uniform

DEPTHS = (5, 10, 20)
MIN_INSTANCES = (1, 2, 5)
FOLDS = 5


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows without a null in any of the columns."""
    return df.dropna(how="any", subset=list(cols))


def tree_pipeline(cols: Sequence[str], label: str = "class", max_depth: int = 5, min_instances: int = 1,
                  seed: int = 1234) -> tuple[Pipeline, DecisionTreeClassifier]:
    """The unfitted pipeline and its tree stage."""
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="indexedFeatures", impurity="gini", maxBins=32,
                                  maxDepth=max_depth, minInstancesPerNode=min_instances, seed=seed)
    stages = [
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=list(cols), outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaledFeatures", withStd=True, withMean=False),
        VectorIndexer(inputCol="scaledFeatures", outputCol="indexedFeatures", maxCategories=4, handleInvalid="keep"),
        tree,
    ]
    return Pipeline(stages=stages), tree


def fit_tree(df: DataFrame, cols: Sequence[str], label: str = "class", max_depth: int = 5, min_instances: int = 1,
             seed: int = 1234) -> PipelineModel:
    """Fit the pipeline on complete rows."""
    pipeline, _ = tree_pipeline(cols, label, max_depth, min_instances, seed)
    return pipeline.fit(complete_rows(df, cols))


def fold_column(id_col: str, folds: int = FOLDS, seed: int = 1234):
    """Fold number 0..folds-1 by a keyed draw, independent of partitioning."""
    return F.floor(uniform(seed, "fold", id_col) * folds).cast("int")


@dataclass
class TuneResult:
    """Cross-validation outcome: one (max_depth, min_instances) setting and
    mean fold accuracy per grid point, and the best setting refitted on all rows."""
    settings: list[tuple[int, int]]
    mean_accuracy: list[float]
    best_model: PipelineModel

    @property
    def best_index(self) -> int:
        return max(range(len(self.mean_accuracy)), key=lambda i: self.mean_accuracy[i])


def tune_tree(df: DataFrame, cols: Sequence[str], id_col: str = "record_id", label: str = "class",
              depths: Sequence[int] = DEPTHS, min_instances: Sequence[int] = MIN_INSTANCES, folds: int = FOLDS,
              seed: int = 1234, parallelism: int | None = None) -> TuneResult:
    """Choose depth and node minimum by `folds`-fold cross-validated accuracy,
    then refit the best setting on all rows: len(grid) * folds + 1 tree fits.

    In each fold the label index, scaling and category stages are fitted once
    on the fold's training rows (never on its held-out rows) and shared by
    every setting; only the trees differ. All len(grid) * folds trees are
    then fitted `parallelism` at a time (by default as many as the grid has,
    up to the cluster's default parallelism), deepest first: they take longest,
    and at the end only short fits are left to wait for. Each fold keeps only its label and
    indexed features, cached in memory and spilled to disk when they do not
    fit.
    """
    spark = df.sparkSession
    settings = [(d, m) for d in depths for m in min_instances]
    if parallelism is None:
        parallelism = max(1, min(len(settings), spark.sparkContext.defaultParallelism))
    data = complete_rows(df, cols).withColumn("fold", fold_column(id_col, folds, seed)).persist(
        StorageLevel.MEMORY_AND_DISK)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")

    def prepare(fold: int) -> tuple[DataFrame, DataFrame]:
        train = data.where(F.col("fold") != fold)
        held = data.where(F.col("fold") == fold)
        prefix = Pipeline(stages=tree_pipeline(cols, label, seed=seed)[0].getStages()[:-1]).fit(train)
        fitted = prefix.transform(train).select("label", "indexedFeatures").persist(StorageLevel.MEMORY_AND_DISK)
        scored = prefix.transform(held).select("label", "indexedFeatures").persist(StorageLevel.MEMORY_AND_DISK)
        return fitted, scored

    def accuracy_of(task: tuple[int, int]) -> float:
        fold, i = task
        fitted, scored = prepared[fold]
        tree = DecisionTreeClassifier(labelCol="label", featuresCol="indexedFeatures", impurity="gini",
                                      maxBins=32, maxDepth=settings[i][0], minInstancesPerNode=settings[i][1],
                                      seed=seed)
        return evaluator.evaluate(tree.fit(fitted).transform(scored))

    with ThreadPool(parallelism) as pool:
        prepared = pool.map(prepare, range(folds))
        deepest_first = sorted(range(len(settings)), key=lambda i: -settings[i][0])
        tasks = [(fold, i) for i in deepest_first for fold in range(folds)]
        totals = [0.0] * len(settings)
        for (fold, i), acc in zip(tasks, pool.map(accuracy_of, tasks, chunksize=1)):
            totals[i] += acc
    for fitted, scored in prepared:
        fitted.unpersist()
        scored.unpersist()
    means = [t / folds for t in totals]
    best = max(range(len(settings)), key=lambda i: means[i])
    model = fit_tree(data.drop("fold"), cols, label, settings[best][0], settings[best][1], seed)
    data.unpersist()
    return TuneResult(settings, means, model)


def grid_results(result: TuneResult) -> list[tuple[int, int, float, bool]]:
    """(max_depth, min_instances_per_node, mean_accuracy, best) per setting;
    exactly one setting, the first with the highest accuracy, is best."""
    best = result.best_index
    return [(d, m, float(a), i == best) for i, ((d, m), a) in enumerate(zip(result.settings, result.mean_accuracy))]


def tree_stage(model: PipelineModel) -> DecisionTreeClassificationModel:
    return model.stages[-1]


def label_values(model: PipelineModel) -> list[str]:
    """Class values in label-index order."""
    indexer = model.stages[0]
    assert isinstance(indexer, StringIndexerModel)
    return list(indexer.labels)


def score_tree(model: PipelineModel, df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("record_id",),
               positive: str = "1") -> DataFrame:
    """Append `prediction` (the class value, mapped back from the label
    index) and `probability` (of class `positive`). Rows with a null or NaN
    feature get nulls. The label column is not needed."""
    labels = label_values(model)
    positive_index = labels.index(positive) if positive in labels else None
    complete = reduce(and_, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in cols])
    # Missing features go through the model as zeros, so that the input is read once. Each is filled by
    # itself, which keeps the condition on the whole row out of every column.
    filled = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    staged = df.select(F.struct(*keep).alias("_kept"), complete.alias("_complete"), *[filled(c).alias(c) for c in cols])
    scored = model.transform(staged)
    classes = F.array(*[F.lit(int(float(v))) for v in labels])
    prediction = F.element_at(classes, F.col("prediction").cast("int") + 1)
    probability = (vector_to_array("probability")[positive_index] if positive_index is not None
                   else F.lit(0.0))
    return scored.select("_kept.*", F.when(F.col("_complete"), prediction).alias("prediction"),
                         F.when(F.col("_complete"), probability).alias("probability"))


def tree_shape(model: PipelineModel) -> tuple[int, int]:
    """(depth, number of nodes) of the fitted tree."""
    tree = tree_stage(model)
    return int(tree.depth), int(tree.numNodes)


def accuracy(scored: DataFrame, label: str = "class") -> float | None:
    return scored.agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]
