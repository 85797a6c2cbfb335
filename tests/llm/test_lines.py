import re

from tripwire.llm.lines import BREAK, drop_repeated_lines


def plainly(docs, size=3):
    """The same removal, document by document in memory."""
    seen, out = set(), {}
    for key, text in sorted(docs.items()):
        lines = re.split(BREAK, text)
        trimmed = [x.strip() for x in lines]
        gone = set()
        for i in range(max(1, len(lines) - size + 1)):
            window = tuple(trimmed[i:i + size])
            if window in seen:
                gone.update(range(i, min(i + size, len(lines))))
            seen.add(window)
        out[key] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_matches_plain_removal(spark):
    docs = {
        1: "a\nb\nc\nd", 2: "x\na\nb\nc\ny", 3: "b\nc\nd\nnew", 4: "r\nr\nr\nr\nr", 5: "short\ntext", 6: "short\ntext",
        7: "a\nb\nother", 8: "p\n\n\nq\ns", 9: "head\np\nq\n\ns\ntail", 10: "one", 11: "one", 12: "a\nb\nc\nd",
        **{100 + i: "\n".join(f"l{(i * j) % 7}" for j in range(i)) for i in range(1, 30)}}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    got = drop_repeated_lines(df).collect()
    assert {r["doc_id"]: r["text"] for r in got} == plainly(docs)
    for r in got:
        assert r["removed_lines"] == len(re.split(BREAK, docs[r["doc_id"]])) - len(
            re.split(BREAK, r["text"]) if r["text"] else [])


def test_odd_rows(spark):
    rows = [(None, "a\nb\nc", 1), (None, "a\nb\nc", 1), (3, None, 2), (4, "", 3), (5, " \n ", 4), (6, "a\nb\nc", None),
            (7, "long\n" * 50_000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, line int")
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "line", "removed_lines"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(None, "a\nb\nc", 1, 0), (None, "a\nb\nc", 1, 0), (3, None, 2, 0), (4, "", 3, 0), (5, " \n ", 4, 0),
         (6, "", None, 3), (7, "long", 5, 49_999)], key=repr)
    assert drop_repeated_lines(df.where("false")).count() == 0


def test_long_blanks_do_not_stall(spark):
    import time

    rows = [(i, f"line one{' ' * 200_000}x\nline two \t\x0b\nline three") for i in range(2)]
    began = time.time()
    assert sorted(r["removed_lines"] for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()) == [0, 3]
    assert time.time() - began < 30
