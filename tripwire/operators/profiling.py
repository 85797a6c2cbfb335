"""Profiles of a numeric table: the numbers behind histograms, box plots,
correlation heat maps, class balance and density plots.

Per-column statistics are one aggregation whose single row is read on the
driver and inlined as literals. Exact quartiles use the bucketed order
statistics of `tripwire.operators.ordering` over each column's distinct
values, so no column is ever sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.operators.ordering import values_at_positions


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """One row per non-null cell: the id columns, `column` and `value` (double)."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return (wide.unpivot(list(ids), list(cols), "column", "value")
            .where(F.col("value").isNotNull()))


def value_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    """Each column's minimum and maximum over its non-null values (None when
    it has none), from one aggregation."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo_{i}"], row[f"hi_{i}"]
        out[c] = None if lo is None else (lo, hi)
    return out


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """The binned range and bin width: a constant column spans lo ± 0.5."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, (hi - lo) / bins


def bin_of(col: str, lo: float, width: float, bins: int):
    """Bin number of a value: floor((x - lo) / width), the maximum in the last
    bin, null for null (`least` alone would skip the null)."""
    x = F.col(col).cast("double")
    return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int"))


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bins of every column over its own range: column, bin,
    lower, upper, rows. Empty bins are kept; a column without values has none."""
    ranges = {c: r for c, r in value_ranges(df, cols).items() if r is not None}
    if not ranges:
        return df.sparkSession.createDataFrame([], "column string, bin int, lower double, upper double, rows bigint")
    edges = {c: bin_edges(lo, hi, bins) for c, (lo, hi) in ranges.items()}
    binned = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), bin_of(c, lo, w, bins).alias("bin")) for c, (lo, w) in edges.items()
    ])).alias("b")).select("b.*").where(F.col("bin").isNotNull())
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = df.sparkSession.createDataFrame(
        [(c, b, lo + b * w, lo + (b + 1) * w) for c, (lo, w) in edges.items() for b in range(bins)],
        "column string, bin int, lower double, upper double")
    return (F.broadcast(grid).join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def value_counts(long: DataFrame) -> DataFrame:
    """(column, value, cnt): each distinct value of each column with its count."""
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(counted: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Interpolated quantiles per column from (column, value, cnt): the
    p-quantile lies at position (n - 1) p of the sorted values. Returns
    column, rows and one column `q<i>` per probability."""
    sizes = counted.groupBy("column").agg(F.sum("cnt").alias("n"))
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        targets.append(F.struct(F.lit(i).alias("i"), F.floor(pos).cast("long").alias("lo"),
                                F.ceil(pos).cast("long").alias("hi"), (pos - F.floor(pos)).alias("frac")))
    wanted = sizes.select("column", "n", F.explode(F.array(*targets)).alias("t")).select("column", "n", "t.*")
    positions = wanted.select("column", F.explode(F.array("lo", "hi")).alias("pos")).distinct()
    found = values_at_positions(counted, ["column"], "value", "cnt", positions)
    lo_v = found.select("column", F.col("pos").alias("lo"), F.col("value").alias("v_lo"))
    hi_v = found.select("column", F.col("pos").alias("hi"), F.col("value").alias("v_hi"))
    joined = wanted.join(lo_v, ["column", "lo"]).join(hi_v, ["column", "hi"])
    q = F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))
    pivoted = joined.groupBy("column", "n").pivot("i", list(range(len(probs)))).agg(F.first(q))
    return pivoted.select("column", F.col("n").alias("rows"),
                          *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])


def box_stats(df: DataFrame, cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, and whiskers at the furthest values within `whisker` IQR of
    the box: column, rows, q1, median, q3, lower_whisker, upper_whisker."""
    counted = value_counts(long_values(df, cols))
    quart = exact_quantiles(counted, [0.25, 0.5, 0.75]).select(
        "column", "rows", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - whisker * iqr).alias("lo_f"), (F.col("q3") + whisker * iqr).alias("hi_f"))
    whiskers = counted.join(F.broadcast(fences.select("column", "lo_f", "hi_f")), "column").groupBy("column").agg(
        F.min(F.when(F.col("value") >= F.col("lo_f"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_f"), F.col("value"))).alias("upper_whisker"))
    return quart.join(whiskers, "column").select(
        "column", "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def iqr_outliers(df: DataFrame, cols: Sequence[str], id_col: str = "record_id", whisker: float = 1.5) -> DataFrame:
    """Every (id, column, value) beyond its column's box-plot fences."""
    long = long_values(df, cols, [id_col])
    quart = exact_quantiles(value_counts(long), [0.25, 0.75])
    iqr = F.col("q1") - F.col("q0")
    fences = quart.select("column", (F.col("q0") - whisker * iqr).alias("lo_f"), (F.col("q1") + whisker * iqr).alias("hi_f"))
    out = long.join(F.broadcast(fences), "column").where((F.col("value") < F.col("lo_f")) | (F.col("value") > F.col("hi_f")))
    return out.select(id_col, "column", "value")


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles within rank error n / accuracy, in one pass: column, rows, q1, median, q3."""
    long = long_values(df, cols)
    agg = long.groupBy("column").agg(F.count(F.lit(1)).alias("rows"),
                                     F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select("column", "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def _co_moments(shift: list[float]):
    """Per-partition pairwise-complete sums for every column pair: rows where
    both are non-null, sums and squares of each column over those rows (after
    subtracting `shift`), cross products, and each column's min and max there."""
    import numpy as np
    import pandas as pd

    def run(batches):
        k = len(shift)
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64) - np.asarray(shift)
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            n += mf.T @ mf
            sx += x0.T @ mf
            sxx += (x0 * x0).T @ mf
            sxy += x0.T @ x0
            for b in range(k):
                rows = m[:, b]
                if rows.any():
                    lo[:, b] = np.minimum(lo[:, b], np.where(m[rows], x[rows], np.inf).min(axis=0))
                    hi[:, b] = np.maximum(hi[:, b], np.where(m[rows], x[rows], -np.inf).max(axis=0))
        yield pd.DataFrame({name: [arr.ravel().tolist()] for name, arr in
                            (("n", n), ("sx", sx), ("sxx", sxx), ("sxy", sxy), ("lo", lo), ("hi", hi))})
    return run


def _merge_arrays(ops: dict[str, str]):
    import numpy as np
    import pandas as pd

    def run(batches):
        acc = {}
        for pdf in batches:
            for name, op in ops.items():
                stacked = np.stack(pdf[name].to_numpy())
                value = stacked.sum(0) if op == "sum" else stacked.min(0) if op == "min" else stacked.max(0)
                if name not in acc:
                    acc[name] = value
                elif op == "sum":
                    acc[name] = acc[name] + value
                else:
                    acc[name] = np.minimum(acc[name], value) if op == "min" else np.maximum(acc[name], value)
        if acc:
            yield pd.DataFrame({name: [v.tolist()] for name, v in acc.items()})
    return run


def reduce_arrays(partials: DataFrame, ops: dict[str, str], fan_in: int = 64) -> dict[str, list[float]]:
    """Combine equally long array columns element by element ("sum", "min"
    or "max") over all rows. Rows are first merged on the executors in at
    most `fan_in` groups, so the driver receives `fan_in` rows however many
    partitions produced partial results."""
    schema = ", ".join(f"{name} array<double>" for name in ops)
    grouped = partials.repartition(fan_in).mapInPandas(_merge_arrays(ops), schema)
    rows = grouped.collect()
    import numpy as np
    out = {}
    for name, op in ops.items():
        stacked = np.stack([np.array(r[name]) for r in rows])
        out[name] = (stacked.sum(0) if op == "sum" else stacked.min(0) if op == "min" else stacked.max(0)).tolist()
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over rows where
    both are non-null; null for fewer than two rows or a column constant
    over them; the diagonal is 1 unless null.

    Each partition reduces its rows to a few k x k matrices of pairwise
    sums with NumPy; those are merged on the executors in a bounded number of
    groups, and the driver adds up the few that remain. Values are shifted by
    the column means first, which keeps the sums well conditioned.
    """
    import numpy as np

    from tripwire.session import ship_package

    ship_package(df.sparkSession)
    k = len(cols)
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = wide.agg(*[F.avg(c) for c in cols]).first()
    shift = [float(v) if v is not None else 0.0 for v in means]
    schema = ", ".join(f"{name} array<double>" for name in ("n", "sx", "sxx", "sxy", "lo", "hi"))
    partials = wide.mapInPandas(_co_moments(shift), schema)
    ops = {"n": "sum", "sx": "sum", "sxx": "sum", "sxy": "sum", "lo": "min", "hi": "max"}
    merged = reduce_arrays(partials, ops)
    n, sx, sxx, sxy, lo, hi = (np.array(merged[name]).reshape(k, k) for name in ("n", "sx", "sxx", "sxy", "lo", "hi"))
    rows = []
    for a in range(k):
        for b in range(k):
            value = None
            varying = lo[a, b] < hi[a, b] and lo[b, a] < hi[b, a]
            if n[a, b] >= 2 and varying:
                cov = sxy[a, b] - sx[a, b] * sx[b, a] / n[a, b]
                var_a = sxx[a, b] - sx[a, b] ** 2 / n[a, b]
                var_b = sxx[b, a] - sx[b, a] ** 2 / n[a, b]
                value = 1.0 if a == b else float(cov / np.sqrt(var_a * var_b))
            rows.append((cols[a], cols[b], value))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, correlation double")


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of each column on an even grid of `points`
    from min - cut h to max + cut h, with bandwidth h = s n^(-1/5)."""
    spark = df.sparkSession
    row = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
                 *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    grid, stats = [], []
    for i, c in enumerate(cols):
        n, s = row[f"n{i}"], row[f"s{i}"]
        if n is None or n < 2 or s is None or math.isnan(s):
            continue
        h = s * n ** (-1 / 5)
        if h <= 0:
            continue
        start, stop = row[f"lo{i}"] - cut * h, row[f"hi{i}"] + cut * h
        step = (stop - start) / (points - 1)
        xs = [start + k * step for k in range(points)]
        xs[-1] = stop
        grid += [(c, k, x) for k, x in enumerate(xs)]
        stats.append((c, float(n), h))
    if not stats:
        return spark.createDataFrame([], "column string, point int, x double, density double")
    grid_df = spark.createDataFrame(grid, "column string, point int, x double")
    stats_df = spark.createDataFrame(stats, "column string, n double, h double")
    counted = value_counts(long_values(df, [c for c, _, _ in stats]))
    z = (F.col("x") - F.col("value")) / F.col("h")
    contrib = F.col("cnt") * F.exp(-0.5 * z * z)
    summed = (counted.join(F.broadcast(stats_df), "column").join(F.broadcast(grid_df), "column")
              .groupBy("column", "point", "x", "n", "h").agg(F.sum(contrib).alias("k")))
    return summed.select("column", "point", "x",
                         (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Joint bin counts of each pair of columns (in the given order), with
    each column binned over its own full range; non-empty cells only."""
    ranges = value_ranges(df, cols)
    edges = {c: bin_edges(lo, hi, bins) for c, r in ranges.items() if r is not None for lo, hi in [r]}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:] if a in edges and b in edges]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, bin_a int, bin_b int, rows bigint")
    bin_cols = {c: bin_of(c, lo, w, bins) for c, (lo, w) in edges.items()}
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), bin_cols[a].alias("bin_a"),
                 bin_cols[b].alias("bin_b")) for a, b in pairs]))
    exploded = df.select(cells.alias("p")).select("p.*").where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return exploded.groupBy("column_a", "column_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("rows"))


def class_distribution(df: DataFrame, label: str = "class") -> DataFrame:
    """Rows per class value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
