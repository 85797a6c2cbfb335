"""Same-class neighbours of minority cases and SMOTE rebalancing of the
labelled cases (complete cases only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import augment
from tripwire.operators import neighbors as nn
from tripwire.schema import DEFAULT_SEED, FEATURES, LABEL
from tripwire.session import run_dir
from tripwire.sources.tables import labelled_cases

K = 5


def _minority(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = labelled_cases(spark, data_dir).dropna(subset=FEATURES)
    target = nn.minority_class(cases)
    return cases.where(F.col(LABEL) == target).select("record_id", *FEATURES)


def class_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minority-class case, its five nearest same-class cases (exact)."""
    return nn.class_neighbors(_minority(spark, data_dir), "record_id", FEATURES, K,
                              run_dir(spark, "class_neighbors"))


def class_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near same-class cases of each minority case, with exact distances.
    Parts of the class that barely come closer than the fifth distance found so
    far are not searched."""
    return nn.class_neighbors(_minority(spark, data_dir), "record_id", FEATURES, K,
                              run_dir(spark, "class_neighbors_approx"), reach=0.9)


def smote_balance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The complete cases plus synthetic cases that balance the classes."""
    cases = labelled_cases(spark, data_dir)
    return augment.smote(cases, "record_id", FEATURES, LABEL, run_dir(spark, "smote_balance"), K, seed).select(
        "record_id", "synthetic", *FEATURES, LABEL)
