"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwire.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet below the shared folder and read back.

    Later steps read the files instead of computing `df` again, also after an
    executor is lost, and Spark knows the table's true size when it plans them."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
