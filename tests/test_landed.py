"""Landed-file jobs against DuckDB, plus strict mode and outputs."""

import os

import pytest
from tripwire.operators import cleaning
from tripwire.sources import outputs


def test_text_after_a_closing_quote_breaks_the_rules(spark):
    lines = ['"x,y"\r', '"x,y"', 'a,"b"\n', '"a ""b"""']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    cells = [r[0] for r in df.select(cleaning.parse_csv_line("line")).collect()]
    assert cells == [['"x,y"\r'], ["x,y"], ['a,"b"\n'], ['a "b"']]
