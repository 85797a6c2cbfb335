"""Reading CSV exports and landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV with a header line: typed by `schema` when given, else by
    inference (which costs an extra pass over the files)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files as text lines: file_name, line_no (from 1) and line,
    the shape the landed-file jobs take. A header line stays a line, as does
    a quoted payload; splitting into cells is left to the cleaning rules.

    Each file is read whole and split into its lines in one task, which suits
    landed files: a micro-batch writes each of them, so their size is bounded
    by the batch, not by the data.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("text"))
    # Line breaks end lines; a final break does not start another line.
    body = F.regexp_replace("text", r"(\r?\n)$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
