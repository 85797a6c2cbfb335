"""Profile and case-table jobs against DuckDB, plus properties of the random jobs."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir
from tripwire.operators import profiling, sampling
from tripwire.plans import cases, profile
from tripwire.schema import FEATURES

CASES = [
    (profile.class_distribution, profile.CLASS_DISTRIBUTION_SQL),
    (profile.feature_histograms, profile.FEATURE_HISTOGRAMS_SQL),
    (profile.box_stats, profile.BOX_STATS_SQL),
    (profile.iqr_outliers, profile.IQR_OUTLIERS_SQL),
    (profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    (profile.kernel_density, profile.KERNEL_DENSITY_SQL),
    (profile.pair_density, profile.PAIR_DENSITY_SQL),
    (cases.encode_csv_messages, cases.ENCODE_CSV_MESSAGES_SQL),
    (cases.scale_unit_std, cases.SCALE_UNIT_STD_SQL),
    (cases.standardize_features, cases.STANDARDIZE_FEATURES_SQL),
    (cases.index_labels, cases.INDEX_LABELS_SQL),
    (cases.index_categoricals, cases.INDEX_CATEGORICALS_SQL),
    (cases.validation_tail, cases.VALIDATION_TAIL_SQL),
    (cases.random_split, cases.RANDOM_SPLIT_SQL),
    (cases.exact_split, cases.EXACT_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_box_stats_example(spark):
    # Values made up for the test.
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    row = profiling.box_stats(df, ["x"]).first()
    assert (row["q1"], row["median"], row["q3"], row["lower_whisker"], row["upper_whisker"]) == (2, 3, 4, 1, 4)
    df2 = df.withColumn("record_id", F.monotonically_increasing_id())
    assert [r["value"] for r in profiling.iqr_outliers(df2, ["x"]).collect()] == [100.0]


def test_exact_quantiles_across_many_buckets(spark):
    # Forces several buckets per column so that offsets between buckets matter.
    import numpy as np
    from tripwire.operators import ordering
    values = [float(v) for v in np.random.default_rng(7).integers(0, 500, 5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    counted = profiling.value_counts(profiling.long_values(df, ["x"]))
    old = ordering.ROWS_PER_BUCKET
    ordering.ROWS_PER_BUCKET = 37
    try:
        got = profiling.exact_quantiles(counted, [0.1, 0.25, 0.5, 0.9]).first()
    finally:
        ordering.ROWS_PER_BUCKET = old
    expected = np.quantile(np.array(values), [0.1, 0.25, 0.5, 0.9])
    assert [got[f"q{i}"] for i in range(4)] == pytest.approx(list(expected))


def test_exact_split_sizes(spark):
    df = spark.range(99).withColumnRenamed("id", "record_id")
    counts = {r["split"]: r["count"] for r in sampling.exact_split(df).groupBy("split").count().collect()}
    assert counts == {"test": 20, "train": 79}
    tail = {r["split"]: r["count"] for r in sampling.validation_tail(
        df.where("record_id < 79")).groupBy("split").count().collect()}
    assert tail == {"train": 63, "validation": 16}


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/labelled_cases.parquet").select("record_id")
    a = sampling.random_split(df).collect()
    b = sampling.random_split(df.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    n = len(a)
    test = sum(1 for r in a if r["split"] == "test")
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_inject_anomalies_laws(spark):
    folder = data_dir("sf0.01")
    base = spark.read.parquet(folder + "/labelled_cases.parquet")
    got = cases.inject_anomalies(spark, folder)
    joined = got.alias("g").join(base.alias("b"), "record_id")
    unmarked = joined.where("g.class = 0")
    for c in FEATURES:
        assert unmarked.where(~F.col(f"g.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0
    marked = got.where("class = 1")
    n, m = got.count(), marked.count()
    assert abs(m / n - 0.5) <= 4 * math.sqrt(0.25 / n)
    replaced = marked.agg(F.sum("injected")).first()[0]
    assert abs(replaced / (21 * m) - 0.2) <= 4 * math.sqrt(0.16 / (21 * m))
    changed = F.array(*[F.when(F.col(f"g.{c}") != F.col(f"b.{c}"), F.col(f"g.{c}")) for c in FEATURES])
    vals = joined.where("g.class = 1").select(F.explode(changed).alias("v")).where("v is not null")
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    assert lo >= 1.5 and hi < 2.0


def test_to_sequences(spark):
    got = cases.to_sequences(spark, data_dir("odd"))
    base = spark.read.parquet(data_dir("odd") + "/labelled_cases.parquet")
    joined = got.join(base, "record_id")
    for i, c in enumerate(FEATURES):
        assert joined.where(~F.col("steps")[i][0].eqNullSafe(F.col(c))).count() == 0
    assert joined.where(F.size("steps") != 21).count() == 0
