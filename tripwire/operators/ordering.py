"""Order-dependent computations without a single-task global sort.

Running totals, "next row" values and exact order statistics need rows in
order. A window ordered over a whole key would put all of that key's rows in
one task. These helpers deal rows out by ranges of key and value instead, so
that a key with many rows spans several partitions, total each key's rows per
partition, carry the totals of earlier partitions over, and finish inside each
partition.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import run_dir

#: Rows that a range should hold; None leaves its size to Spark.
ROWS_PER_BUCKET: int | None = None

_PART = "_part"


def scan_in_order(df: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str] = (),
                  leads: Sequence[str] = (), descending: bool = False,
                  rows_per_bucket: int | None = None, maxes: Sequence[str] = ()) -> DataFrame:
    """Walk each key's rows in order of `value` and add, for every row,
    `before_<c>`: the total of column c over the rows that come earlier,
    `next_<c>`: column c of the following row (null for the last row), and
    `max_before_<c>`: the largest value of column c among the earlier rows
    (null for the first row).

    `value` should be distinct within a key (aggregate ties first) and must
    not be null or NaN. `rows_per_bucket`, about as many rows as a range should
    hold, is `ROWS_PER_BUCKET` unless given.
    """
    keys = list(keys)
    spark = df.sparkSession
    size = rows_per_bucket or ROWS_PER_BUCKET
    ranges = [max(1, math.ceil(df.count() / size))] if size else []
    # Written out, so that all later steps see the same ranges, also after an executor is lost.
    path = os.path.join(run_dir(spark, "ordered_scan"), "ranges")
    df.repartitionByRange(*ranges, *keys, value).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    staged = spark.read.parquet(path)
    first_of = F.max_by if descending else F.min_by
    totals = staged.groupBy(*keys, _PART).agg(
        *[F.sum(c).alias(f"_total_{c}") for c in sums],
        *[first_of(c, value).alias(f"_first_{c}") for c in leads],
        *[F.max(c).alias(f"_top_{c}") for c in maxes],
    )
    # One row per partition that a key spans.
    over_parts = Window.partitionBy(*keys).orderBy(F.col(_PART).desc() if descending else F.col(_PART).asc())
    earlier = over_parts.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys, _PART,
        *[F.coalesce(F.sum(f"_total_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sums],
        *[F.lead(f"_first_{c}").over(over_parts).alias(f"_following_{c}") for c in leads],
        *[F.max(f"_top_{c}").over(earlier).alias(f"_ceiling_{c}") for c in maxes],
    )
    joined = staged.join(carried, on=[*keys, _PART])
    row_order = F.col(value).desc() if descending else F.col(value).asc()
    within = Window.partitionBy(*keys, _PART).orderBy(row_order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        *[(F.coalesce(F.sum(c).over(before), F.lit(0)) + F.col(f"_offset_{c}")).alias(f"before_{c}") for c in sums],
        *[F.coalesce(F.lead(c).over(within), F.col(f"_following_{c}")).alias(f"next_{c}") for c in leads],
        *[F.greatest(F.max(c).over(before), F.col(f"_ceiling_{c}")).alias(f"max_before_{c}") for c in maxes],
    )


def values_at_positions(counted: DataFrame, keys: Sequence[str], value: str, count: str,
                        positions: DataFrame) -> DataFrame:
    """Exact order statistics from a table of distinct values with counts.

    `counted` holds (keys, value, count) with each value once per key;
    `positions` holds (keys, pos) with zero-based positions in each key's
    sorted multiset of values. Returns (keys, pos, value): the value found at
    each position.
    """
    keys = list(keys)
    scanned = scan_in_order(counted, keys, value, sums=[count])
    return scanned.join(positions, on=keys).where(
        (F.col("pos") >= F.col(f"before_{count}")) & (F.col("pos") < F.col(f"before_{count}") + F.col(count))
    ).select(*keys, "pos", value)
