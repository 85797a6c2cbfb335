"""Cleaning comma-packed payloads into the typed case table.

Every rule is a column expression over the payload text (split, higher-order
array functions, regular expressions), so cleaning is one projection and
filter that runs the same way on a batch, a landed file or a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.text import BLANK_PATTERN, decode_utf8, is_decimal, trim_cell
from tripwire.schema import CASE_COLUMNS, FEATURES, FEED_TOPIC, LABEL

# Outcomes of cleaning one payload, in the order the rules are tested.
OUTCOMES = ("blank", "header", "width", "number", "class", "accepted")
# The header cell written above landed payloads.
HEADER_TOKEN = "value"
# Cells of a complete payload: 21 features and the class.
EXPECTED_CELLS = len(CASE_COLUMNS)

# A CSV cell enclosed in double quotes, with doubled quotes inside. The
# quantifiers are possessive so that long cells do not nest the matcher deeply.
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
# Any CSV cell after its separating comma: quoted, or plain text without
# quotes or commas.
_CELL_AFTER_COMMA = rf',({_QUOTED_CELL}|[^",]*+)'
# A quoted cell that spans from a separating comma to the next comma or the end.
_WHOLE_QUOTED_CELL = rf',{_QUOTED_CELL}(?=,|\z)'


def topic_records(feed: DataFrame, topic: str = FEED_TOPIC) -> DataFrame:
    """One row per record of `topic`: redelivered copies of a (partition,
    offset) are dropped. The topic filter reaches the Parquet scan."""
    return feed.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])


def decoded(feed: DataFrame, cols: Sequence[str] = ("value",)) -> DataFrame:
    """Binary key and value columns as UTF-8 text, invalid bytes as U+FFFD."""
    out = feed
    for c in cols:
        out = out.withColumn(c, decode_utf8(c))
    return out


def split_cells(text: Column | str) -> Column:
    """The text split at every comma, untrimmed; quotes are not special.
    An empty text gives one empty cell and a null text null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNotNull(), F.split(t, ",", -1))


def cell_count(text: Column | str) -> Column:
    """Number of comma-separated cells: the commas plus one (null for null)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNotNull(), (F.length(t) - F.length(F.regexp_replace(t, ",", "")) + 1).cast("int"))


def check_width(df: DataFrame, text: str = "value", expected: int = EXPECTED_CELLS,
                strict: bool = False) -> DataFrame:
    """Add n_cells and width_ok (n_cells equals `expected`; false for null).
    In strict mode, fail unless the widest payload has exactly `expected`
    cells; that check runs one aggregation."""
    out = df.withColumn("n_cells", cell_count(text)).withColumn(
        "width_ok", F.coalesce(F.col("n_cells") == expected, F.lit(False)))
    if strict:
        widest = out.agg(F.max("n_cells")).first()[0]
        if widest != expected:
            raise ValueError(f"widest payload has {widest} cells, expected {expected}")
    return out


def strip_enclosing_quotes(text: Column) -> Column:
    """Remove one pair of double quotes enclosing the whole text."""
    return F.regexp_replace(text, r'(?s)^"(.*)"$', "$1")


def payload_cells(text: Column | str, drop_bom: bool = True) -> Column:
    """Cells of a payload for cleaning: one leading byte-order mark and one
    pair of enclosing quotes removed, split at every comma, each cell trimmed
    of white space, empty cells null."""
    t = F.col(text) if isinstance(text, str) else text
    if drop_bom:
        t = F.regexp_replace(t, "^﻿", "")
    t = strip_enclosing_quotes(t)
    return F.when(t.isNotNull(), F.transform(F.split(t, ",", -1), lambda c: F.nullif(trim_cell(c), F.lit(""))))


def with_cells(df: DataFrame, name: str, text: str = "value", drop_bom: bool = True) -> DataFrame:
    """Every row with its payload's cells as `name`. They are made as a row of their
    own: a filter on what follows from them then stays behind them, where it would
    otherwise split and trim the payload again for each of its conditions."""
    return df.select("*", F.explode(F.array(payload_cells(text, drop_bom))).alias(name))


def outcome(cells: Column) -> Column:
    """The cleaning outcome of a payload's cells (see OUTCOMES)."""
    all_null = F.forall(cells, lambda c: c.isNull())
    header = (F.get(cells, 0) == HEADER_TOKEN) & (F.size(F.filter(cells, lambda c: c.isNotNull())) == 1)
    bad_number = F.exists(cells, lambda c: c.isNotNull() & ~is_decimal(c))
    last = F.get(cells, EXPECTED_CELLS - 1)
    good_class = is_decimal(last) & last.try_cast("double").isin(0.0, 1.0)
    return (F.when(cells.isNull() | all_null, F.lit("blank"))
            .when(header, F.lit("header"))
            .when(F.size(cells) != EXPECTED_CELLS, F.lit("width"))
            .when(bad_number, F.lit("number"))
            .when(~F.coalesce(good_class, F.lit(False)), F.lit("class"))
            .otherwise(F.lit("accepted")))


def typed_columns(cells: Column) -> list[Column]:
    """The 21 features as doubles and the class as int, by position."""
    feats = [F.get(cells, i).try_cast("double").alias(name) for i, name in enumerate(FEATURES)]
    return feats + [F.get(cells, len(FEATURES)).try_cast("double").try_cast("int").alias(LABEL)]


def classify_payloads(df: DataFrame, text: str = "value", drop_bom: bool = True) -> DataFrame:
    """Add `_cells` and `outcome` to every row."""
    return with_cells(df, "_cells", text, drop_bom).withColumn("outcome", outcome(F.col("_cells")))


def classified_cases(df: DataFrame, keys: Sequence[str], text: str = "value") -> DataFrame:
    """Every row with its keys, text, `outcome` and the typed case columns
    (meaningful for accepted rows), from one evaluation of the rules."""
    staged = classify_payloads(df, text)
    return staged.select(*keys, text, "outcome", *typed_columns(F.col("_cells")))


def split_outcomes(classified: DataFrame, keys: Sequence[str], text: str = "value") -> tuple[DataFrame, DataFrame]:
    """(accepted typed cases, rejects with their reason) of a classified frame."""
    accepted = classified.where(F.col("outcome") == "accepted").select(*keys, *CASE_COLUMNS)
    rejected = classified.where(F.col("outcome").isin("width", "number", "class")).select(
        *keys, text, F.col("outcome").alias("reason"))
    return accepted, rejected


def clean_payloads(df: DataFrame, keys: Sequence[str], text: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split payloads into accepted typed cases and quarantined rejects.

    Returns (accepted, rejected). accepted has the keys, the 21 features and
    class; rejected has the keys, the text and the reason (`width`, `number`
    or `class`). Blank and header payloads are in neither.
    """
    return split_outcomes(classified_cases(df, keys, text), keys, text)


def apply_case_schema(df: DataFrame, keys: Sequence[str], text: str = "value") -> DataFrame:
    """Name cells by position as the 22 case columns and type them; cells
    that are not decimal numbers become null, as does a class that is not a
    whole number. One pair of enclosing quotes is removed and cells are
    trimmed; cells after the 22nd are ignored. No row is dropped."""
    t = strip_enclosing_quotes(F.col(text))
    cells = F.when(t.isNotNull(), F.transform(F.split(t, ",", -1), lambda c: trim_cell(c)))
    feats = [F.when(is_decimal(F.get(cells, i)), F.get(cells, i).try_cast("double")).alias(name)
             for i, name in enumerate(FEATURES)]
    raw = F.get(cells, len(FEATURES))
    number = F.when(is_decimal(raw), raw.try_cast("double"))
    whole = F.when((number == F.floor(number)) & (F.abs(number) < 2 ** 31), number.cast("int"))
    return df.select(*keys, *feats, whole.alias(LABEL))


def drop_all_null(df: DataFrame, text: str = "value") -> DataFrame:
    """Drop rows whose cells are all empty (an empty cell is null), and null texts."""
    return df.where(F.col(text).isNotNull() & F.col(text).rlike("[^,]"))


def drop_blank(df: DataFrame, text: str = "value") -> DataFrame:
    """Drop rows whose every cell holds only spaces, tabs, CR or LF. Empty
    cells are null and not blank, so a mix of blank and empty cells stays."""
    cells = split_cells(text)
    blank = F.forall(cells, lambda c: c.rlike(BLANK_PATTERN))
    return df.where(~F.coalesce(blank, F.lit(False)))


def drop_headers(df: DataFrame, text: str = "value", token: str = HEADER_TOKEN) -> DataFrame:
    """Drop rows in which any untrimmed cell is exactly `token`."""
    cells = split_cells(text)
    header = F.exists(cells, lambda c: c == F.lit(token))
    return df.where(~F.coalesce(header, F.lit(False)))


def drop_record_at(df: DataFrame, group: Sequence[str], order: str, position: int = 1) -> DataFrame:
    """Drop the row at zero-based `position` of each group in `order`.

    Only rows whose order value is among the first `position + 1` of their
    group matter, so a partial top-n per task finds the row to drop; the
    drop is then an anti-join on the group and order keys.
    """
    w = Window.partitionBy(*group).orderBy(order)
    doomed = (df.select(*group, order).withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == position + 1).drop("_rn"))
    return df.join(doomed, on=[*group, order], how="left_anti")


def parse_csv_line(line: Column | str) -> Column:
    """CSV cells of one line: comma-separated, a cell in double quotes may hold
    commas and doubled quotes, enclosing quotes are removed, nothing is
    trimmed. A line breaking the quoting rules is one cell, the whole line."""
    t = F.col(line) if isinstance(line, str) else line
    framed = F.concat(F.lit(","), t)
    # The line follows the quoting rules exactly when no quote is left once
    # every well-formed quoted cell is taken out.
    valid = ~F.regexp_replace(framed, _WHOLE_QUOTED_CELL, ",").contains('"')
    raw = F.regexp_extract_all(framed, F.lit(_CELL_AFTER_COMMA), 1)
    unquoted = F.transform(raw, lambda c: F.when(
        c.startswith('"'), F.replace(F.regexp_replace(c, r'(?s)\A"(.*)"\z', "$1"), F.lit('""'), F.lit('"'))
    ).otherwise(c))
    return F.when(t.isNull(), F.lit(None)).when(valid, unquoted).otherwise(F.array(t))
