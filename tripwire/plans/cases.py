"""Jobs over the labelled case table: message encodings, feature scaling
and indexing, LSTM sequences, splits and stand-in anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.draws import uniform_sql
from tripwire.operators import encoding, features, sampling
from tripwire.schema import DEFAULT_SEED, FEATURES, LABEL
from tripwire.sources.tables import labelled_cases


def encode_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case as the feed's payload text: 21 values to six places, then the class."""
    return labelled_cases(spark, data_dir).select("record_id", encoding.csv_message(FEATURES, LABEL).alias("value"))


def encode_vector_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's unscaled feature vector as text, used as message key and value."""
    text = encoding.vector_message(FEATURES)
    return labelled_cases(spark, data_dir).select("record_id", text.alias("key"), text.alias("value"))


def encode_row_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case as the LSTM job's row message: bracketed features and class."""
    return labelled_cases(spark, data_dir).select("record_id", encoding.row_message(FEATURES, LABEL).alias("value"))


def scale_unit_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features divided by their sample deviation, without centring."""
    cases = labelled_cases(spark, data_dir).select("record_id", *FEATURES)
    return features.scale_unit_std(cases, FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features centred and divided by their population deviation."""
    cases = labelled_cases(spark, data_dir).select("record_id", *FEATURES)
    return features.standardize(cases, FEATURES)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values numbered by descending frequency."""
    return features.index_labels(labelled_cases(spark, data_dir)).select(
        F.col(LABEL).cast("int").alias(LABEL), "label_index", "rows")


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with at most four distinct values, with their category indexes."""
    return features.index_categoricals(labelled_cases(spark, data_dir), FEATURES)


def to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case as 21 one-value steps for the LSTM."""
    return labelled_cases(spark, data_dir).select("record_id", features.to_sequences(FEATURES))


def random_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each case in `train` with probability 0.8, else `test`."""
    return sampling.random_split(labelled_cases(spark, data_dir).select("record_id"), seed=seed)


def exact_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ceil(20%) of the cases, drawn at random, as `test`."""
    return sampling.exact_split(labelled_cases(spark, data_dir).select("record_id"), seed=seed)


def validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 80% of cases by record_id train; the rest validate."""
    return sampling.validation_tail(labelled_cases(spark, data_dir).select("record_id"))


def inject_anomalies(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in anomalous data: about half the cases marked, a fifth of their values spiked."""
    return features.inject_anomalies(labelled_cases(spark, data_dir), FEATURES, seed=seed)


_CELLS6 = ", ".join(f"coalesce(CAST(CAST({c} AS DECIMAL(38, 6)) AS VARCHAR), '')" for c in FEATURES)
ENCODE_CSV_MESSAGES_SQL = f"""
SELECT record_id, concat_ws(',', {_CELLS6}, coalesce(CAST(class AS VARCHAR), '')) AS value FROM labelled_cases"""

SCALE_UNIT_STD_SQL = "SELECT record_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE {c} / stddev_samp({c}) OVER () END AS {c}" for c in FEATURES) + " FROM labelled_cases"

STANDARDIZE_FEATURES_SQL = "SELECT record_id, " + ", ".join(
    f"({c} - avg({c}) OVER ()) / CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop({c}) OVER () END AS {c}" for c in FEATURES) + " FROM labelled_cases"

INDEX_LABELS_SQL = """
SELECT class, CAST(row_number() OVER (ORDER BY rows DESC, CAST(class AS VARCHAR)) - 1 AS INTEGER) AS label_index, rows
FROM (SELECT class, count(*)::BIGINT AS rows FROM labelled_cases GROUP BY class)"""

_FEATURE_LONG_SQL = f"""
WITH l AS (UNPIVOT (SELECT {", ".join(FEATURES)} FROM labelled_cases) ON {", ".join(FEATURES)}
           INTO NAME "column" VALUE value)"""

INDEX_CATEGORICALS_SQL = _FEATURE_LONG_SQL + """,
d AS (SELECT DISTINCT "column", value FROM l),
k AS (SELECT "column" FROM d GROUP BY "column" HAVING count(*) <= 4)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY (value <> 0.0)::INTEGER, value) - 1 AS INTEGER)
       AS category_index
FROM d WHERE "column" IN (SELECT "column" FROM k)"""

TO_SEQUENCES_SQL = "SELECT record_id, [" + ", ".join(f"[{c}]" for c in FEATURES) + "] AS steps FROM labelled_cases"

VALIDATION_TAIL_SQL = """
SELECT record_id, CASE WHEN row_number() OVER (ORDER BY record_id) <= floor(0.8 * count(*) OVER ()) THEN 'train'
                       ELSE 'validation' END AS split
FROM labelled_cases"""

# The keyed draws of the random jobs, in DuckDB SQL, for testing them exactly.
RANDOM_SPLIT_SQL = f"""
SELECT record_id, CASE WHEN {uniform_sql(DEFAULT_SEED, 'split', 'record_id')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM labelled_cases"""

EXACT_SPLIT_SQL = f"""
SELECT record_id,
       CASE WHEN row_number() OVER (ORDER BY {uniform_sql(DEFAULT_SEED, 'exact_split', 'record_id')}, record_id)
                 <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split
FROM labelled_cases"""
