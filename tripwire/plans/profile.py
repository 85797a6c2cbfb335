"""Profiles of the labelled case table: the numbers behind the exploratory
plots (histograms, box plots, correlations, class balance and densities).
Profiles cover the 21 features and the class read as a number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import profiling
from tripwire.schema import FEATURES, LABEL, PROFILE_COLUMNS
from tripwire.sources.tables import labelled_cases

# The density plots cover the first six columns.
DENSITY_COLUMNS = FEATURES[:6]


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per class value, repeats included."""
    return profiling.class_distribution(labelled_cases(spark, data_dir)).select(
        F.col(LABEL).cast("int").alias(LABEL), "rows")


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of every column over its own range."""
    return profiling.histograms(labelled_cases(spark, data_dir), PROFILE_COLUMNS, bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles and 1.5 IQR whiskers of every column."""
    return profiling.box_stats(labelled_cases(spark, data_dir), PROFILE_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case value beyond its column's box-plot fences."""
    return profiling.iqr_outliers(labelled_cases(spark, data_dir), PROFILE_COLUMNS)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles within a rank error of 0.01 n, in one pass, for very large inputs."""
    return profiling.approx_quartiles(labelled_cases(spark, data_dir), PROFILE_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, pairwise complete."""
    return profiling.correlation_matrix(labelled_cases(spark, data_dir), PROFILE_COLUMNS)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the first six columns on a 200-point grid."""
    return profiling.kernel_density(labelled_cases(spark, data_dir), DENSITY_COLUMNS)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 joint bin counts for each pair of the first six columns."""
    return profiling.pair_density(labelled_cases(spark, data_dir), DENSITY_COLUMNS)


def profile_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column summarising the profile: non-null and null counts,
    range, mean, deviation, approximate quartiles and fences, the count of
    values beyond the fences, the correlation with the class, and the class-1
    share among rows where the column is non-null. Two passes over the table."""
    cases = labelled_cases(spark, data_dir)
    cols = PROFILE_COLUMNS
    long = profiling.long_values(cases.withColumn("_y", F.col(LABEL).cast("double")), cols, ["_y"])
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000).alias("q"),
        F.try_divide(F.covar_samp("value", "_y"), F.stddev_samp("value") * F.stddev_samp("_y")).alias(
            "class_correlation"),
        F.avg("_y").alias("class_1_share"))
    total = cases.count()
    iqr = F.col("q")[2] - F.col("q")[0]
    stats = stats.select("column", "rows", (F.lit(total) - F.col("rows")).alias("nulls"), "min", "max", "mean",
                         "stddev", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
                         (F.col("q")[0] - 1.5 * iqr).alias("lower_fence"), (F.col("q")[2] + 1.5 * iqr).alias("upper_fence"),
                         "class_correlation",
                         "class_1_share")
    outside = long.join(F.broadcast(stats.select("column", "lower_fence", "upper_fence")), "column").groupBy("column").agg(
        F.count(F.when((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")), 1)).alias(
            "outliers"))
    return stats.join(outside, "column")


_DOUBLES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PROFILE_COLUMNS)
# Non-null cells of the profiled columns as (column, value), in DuckDB SQL.
LONG_VALUES_SQL = f"""
WITH w AS (SELECT record_id, {_DOUBLES} FROM labelled_cases),
l AS (UNPIVOT w ON {", ".join(PROFILE_COLUMNS)} INTO NAME "column" VALUE value)"""

CLASS_DISTRIBUTION_SQL = """
SELECT class, count(*)::BIGINT AS rows FROM labelled_cases GROUP BY class"""

FEATURE_HISTOGRAMS_SQL = LONG_VALUES_SQL + """,
s AS (SELECT "column", min(value) AS lo0, max(value) AS hi0 FROM l GROUP BY "column"),
e AS (SELECT "column", CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s),
e2 AS (SELECT "column", lo, (hi - lo) / 20 AS w FROM e),
b AS (SELECT l."column", CAST(least(floor((value - lo) / w), 19) AS INTEGER) AS bin FROM l JOIN e2 USING ("column")),
c AS (SELECT "column", bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT "column", CAST(bin AS INTEGER) AS bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper
      FROM e2, range(20) t(bin))
SELECT g."column", g.bin, lower, upper, coalesce(n, 0)::BIGINT AS rows FROM g LEFT JOIN c USING ("column", bin)"""

BOX_STATS_SQL = LONG_VALUES_SQL + """,
q AS (SELECT "column", count(*)::BIGINT AS rows, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY "column")
SELECT q."column", rows, q1, median, q3,
       min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
       max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker
FROM q JOIN l USING ("column") GROUP BY ALL"""

IQR_OUTLIERS_SQL = LONG_VALUES_SQL + """,
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY "column")
SELECT record_id, l."column", value FROM l JOIN q USING ("column")
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)"""

CORRELATION_MATRIX_SQL = LONG_VALUES_SQL + """,
p AS (SELECT a."column" AS column_a, b."column" AS column_b, corr(a.value, b.value) AS r
      FROM l a JOIN l b ON a.record_id = b.record_id GROUP BY ALL),
names AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in PROFILE_COLUMNS) + """]) AS "column"),
allp AS (SELECT a."column" AS column_a, b."column" AS column_b FROM names a, names b)
SELECT allp.column_a, allp.column_b,
       CASE WHEN r IS NULL OR isnan(r) THEN NULL WHEN allp.column_a = allp.column_b THEN 1.0 ELSE r END AS correlation
FROM allp LEFT JOIN p USING (column_a, column_b)"""

KERNEL_DENSITY_SQL = LONG_VALUES_SQL + """,
s AS (SELECT "column", count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lo, max(value) AS hi
      FROM l WHERE "column" IN ('dim_0', 'dim_1', 'dim_2', 'dim_3', 'dim_4', 'dim_5') GROUP BY "column"),
g AS (SELECT "column", n, h, CAST(k AS INTEGER) AS point,
             CASE WHEN k = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + k * (((hi + 3 * h) - (lo - 3 * h)) / 199) END AS x
      FROM s, range(200) t(k) WHERE n >= 2 AND h > 0)
SELECT g."column", point, x, sum(exp(-0.5 * ((x - value) / h) * ((x - value) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN l USING ("column") GROUP BY g."column", point, x, n, h"""

PAIR_DENSITY_SQL = LONG_VALUES_SQL + """,
s AS (SELECT "column", min(value) AS lo0, max(value) AS hi0 FROM l GROUP BY "column"),
e AS (SELECT "column", CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 20 AS w
      FROM s),
b AS (SELECT record_id, l."column", CAST(least(floor((value - lo) / w), 19) AS INTEGER) AS bin
      FROM l JOIN e USING ("column") WHERE l."column" IN ('dim_0', 'dim_1', 'dim_2', 'dim_3', 'dim_4', 'dim_5'))
SELECT a."column" AS column_a, b."column" AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*)::BIGINT AS rows
FROM b a JOIN b b ON a.record_id = b.record_id
WHERE CAST(substr(a."column", 5) AS INTEGER) < CAST(substr(b."column", 5) AS INTEGER)
GROUP BY ALL"""
