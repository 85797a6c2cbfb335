"""A registry of models: which saved model is in use under a name.

Promotions are rows of a small table in the session's shared folder, and the
last one holds. Adding a row is atomic, so a job always finds a whole model,
and jobs of later sessions find the same one without being told its path."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import shared_dir

SCHEMA = "name string, path string, promoted_at timestamp"


def _table(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "model_registry")


def name_of(kind: str, data_dir: str) -> str:
    """The name for a kind of model trained on an input folder."""
    return f"{kind}:{data_dir.rstrip('/') if '://' in data_dir else os.path.abspath(data_dir)}"


def promote(spark: SparkSession, name: str, path: str) -> None:
    """Use the model saved at `path` under `name` from now on."""
    row = (name, path, datetime.now(timezone.utc))
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(_table(spark))


def promotions(spark: SparkSession) -> DataFrame:
    """All promotions so far: name, path and promoted_at."""
    try:
        return spark.read.schema(SCHEMA).parquet(_table(spark))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def current(spark: SparkSession, name: str) -> str | None:
    """Where the model in use under `name` is saved, if there is one."""
    last = promotions(spark).where(F.col("name") == name).orderBy(F.desc("promoted_at"), F.desc("path")).first()
    return last["path"] if last else None
