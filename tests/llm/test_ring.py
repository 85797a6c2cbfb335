from collections import Counter

from pyspark.sql import functions as F

from tripwire.llm.ring import allot, clockwise_shards, ring_shards


def placed(df, **options):
    return {r["id"]: (r["shard"], r["slot"]) for r in ring_shards(df, "id", **options).collect()}


def test_sizes_are_even_and_slots_have_no_gaps(spark):
    got = placed(spark.range(10_007), shards=16)
    assert len(got) == 10_007
    sizes = Counter(s for s, _ in got.values())
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(slot for s, slot in got.values() if s == shard) == list(range(size))


def test_growth_moves_few_rows(spark):
    before, after = (placed(spark.range(20_000), shards=n, slack=0.25) for n in (16, 17))
    moved = sum(before[k][0] != after[k][0] for k in before)
    assert moved < 0.25 * len(before)


def test_allot_matches_row_by_row_placing():
    orders = clockwise_shards(4, 8, 64)
    assert all(sorted(o) == [0, 1, 2, 3] for o in orders)
    counts = {s: (s * 7) % 5 + 20 * (s == 9) for s in range(64)}
    total = sum(counts.values())
    capacity = [total // 4 + (s < total % 4) for s in range(4)]
    room, expected, waiting = list(capacity), Counter(), [(s, i) for s in counts for i in range(counts[s])]
    for turn in range(4):
        refused = []
        for segment, i in waiting:
            shard = orders[segment][turn]
            if room[shard]:
                room[shard] -= 1
                expected[segment, shard] += 1
            else:
                refused.append((segment, i))
        waiting = refused
    got = Counter()
    for r in allot(counts, orders, capacity):
        got[r["segment"], r["shard"]] += r["last"] - r["first"] + 1
    assert not waiting and got == expected


def test_odd_rows(spark):
    rows = [(None, "x", 1)] * 5 + [(1, None, 2)] * 3 + [(2, "", None)]
    df = spark.createDataFrame(rows, "id long, shard string, segment int")
    got = ring_shards(df, "id", shards=4)
    assert got.columns == ["id", "segment", "shard", "slot"]
    back = got.collect()
    assert Counter((r["id"], r["segment"]) for r in back) == Counter((a, c) for a, _, c in rows)
    assert sorted(Counter(r["shard"] for r in back).values()) == [2, 2, 2, 3]
    assert ring_shards(df.where(F.lit(False)), "id").count() == 0
