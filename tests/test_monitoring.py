"""Monitoring jobs against DuckDB, plus made-up cases for latest scores, long
ordered scans and colliding file hashes, and laws of the device anomaly rate."""

import pytest


def test_running_max_across_buckets(spark):
    import random

    from tripwire.operators.ordering import scan_in_order
    rng = random.Random(7)
    # Made-up rows: two keys, one much larger, so the larger is cut into many buckets.
    rows = [(k, i, rng.randint(0, 1000)) for k, n in ((0, 900), (1, 40)) for i in rng.sample(range(5000), n)]
    df = spark.createDataFrame(rows, "k int, pos long, t long")
    got = {(r["k"], r["pos"]): r["max_before_t"]
           for r in scan_in_order(df, ["k"], "pos", maxes=["t"], rows_per_bucket=50).collect()}
    expected = {}
    for k in (0, 1):
        top = None
        for _, pos, t in sorted(r for r in rows if r[0] == k):
            expected[(k, pos)] = top
            top = t if top is None else max(top, t)
    assert got == expected


def test_distribution_gap_of_equal_and_separate_ranges(spark):
    from tripwire.plans.drift import distribution_gaps

    # Counts made up for the test: group 1 repeats the other side's values, group 2 lies above them, group 3 amid them.
    other = spark.createDataFrame([("x", 1.0, 2), ("x", 2.0, 2)], "feature string, value double, other_count long")
    own = spark.createDataFrame([(1, "x", 1.0, 1), (1, "x", 2.0, 1), (2, "x", 5.0, 3), (3, "x", 1.5, 1), (3, "y", 1.0, 1)],
                                "k int, feature string, value double, own_count long")
    found = {(r["k"], r["feature"]): r["distance"] for r in distribution_gaps(own, other, ["k"]).collect()}
    assert found == {(1, "x"): 0.0, (2, "x"): 1.0, (3, "x"): 0.5, (3, "y"): None}
