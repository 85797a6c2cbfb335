"""Feed cleaning jobs against DuckDB, and the cleaner's rules on hand-made payloads."""

import pytest
from tripwire.operators import cleaning


def _payloads(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "offset long, value string")


def test_drop_rules(spark):
    # Payloads made up for the test: empty, comma-only, white-space and header-like texts.
    texts = [",,,", "", " ", " ,,", " \t ", ",,", "value", "value,,,", "Value", "values", " value", None]
    df = _payloads(spark, texts)
    kept = lambda out: sorted(r["offset"] for r in out.collect())
    assert kept(cleaning.drop_all_null(df)) == [2, 3, 4, 6, 7, 8, 9, 10]
    assert kept(cleaning.drop_blank(df)) == [0, 1, 3, 5, 6, 7, 8, 9, 10, 11]
    assert kept(cleaning.drop_headers(df)) == [0, 1, 2, 3, 4, 5, 8, 9, 10, 11]


def test_outcomes(spark):
    # Payloads made up for the test, some deliberately malformed, one per cleaning outcome.
    good = ",".join(["0.5"] * 21)
    texts = {
        "blank-empty": "", "blank-commas": ",,,", "blank-null": None, "blank-space": "  \t",
        "header": "value", "header-commas": "value" + "," * 21, "header-bom": "﻿value",
        "width-21": good, "width-23": good + ",1,1", "number-abc": good.replace("0.5", "abc", 1) + ",1",
        "number-nan": "NaN," + good + "", "number-minus": "−0.5," + ",".join(["0.5"] * 20) + ",1",
        "class-2": good + ",2", "class-missing": good + ",", "accepted": good + ",1",
        "accepted-quoted": '"' + good + ',0"', "accepted-spaces": " 0.5 ," + ",".join(["0.5"] * 20) + ",1.0",
        "accepted-exp": "2.40000E-01," + ",".join(["0.5"] * 20) + ",0",
        "accepted-null-cell": "," + ",".join(["0.5"] * 20) + ",1",
    }
    names = list(texts)
    df = _payloads(spark, [texts[n] for n in names])
    got = {r["offset"]: r["outcome"] for r in cleaning.classify_payloads(df).collect()}
    for i, name in enumerate(names):
        assert got[i] == name.split("-")[0], (name, got[i])
    accepted, rejected = cleaning.clean_payloads(df, ["offset"])
    acc = {r["offset"]: r for r in accepted.collect()}
    assert acc[names.index("accepted-exp")]["dim_0"] == 0.24
    assert acc[names.index("accepted-null-cell")]["dim_0"] is None
    assert acc[names.index("accepted-spaces")]["class"] == 1
    assert sorted(r["reason"] for r in rejected.collect()) == sorted(
        ["width", "width", "number", "number", "number", "class", "class"])


def test_csv_line_parsing(spark):
    # CSV lines made up for the test, including lines that break the quoting rules.
    lines = ["", ",", "a,,b", '"x,y",z', '"a""b",c', '""0.5,1""', '"open', "﻿value", 'a"b,c']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = [r["c"] for r in df.orderBy("i").select(cleaning.parse_csv_line("line").alias("c")).collect()]
    assert got == [[""], ["", ""], ["a", "", "b"], ["x,y", "z"], ['a"b', "c"], ['""0.5,1""'], ['"open'],
                   ["﻿value"], ['a"b,c']]


def test_a_filter_on_the_outcome_splits_payloads_once(spark):
    cases = cleaning.classified_cases(_payloads(spark, ["0.5,1"]), ["offset"]).where("outcome = 'accepted'")
    plan = cases._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
