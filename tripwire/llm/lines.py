"""Removal of passages that repeat line by line.

Every run of three consecutive lines is a window. Windows are compared over
all documents; the first occurrence of a window stays, and the lines that any
later occurrence covers go. A line goes only if the same line stands earlier
in document order, so one copy of every line always remains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.scratch import written

WINDOW = 3

#: A line break before a line with text; blank lines thus belong to the line above them.
BREAK = r"\n(?=[^\S\n]*\S)"

#: Blanks at the end of a line. Only the first of a run can begin a match, so long runs take linear time.
BLANK_END = r"(?<!\s)\s++$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, computed once however often `body` uses it inside lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def line_windows(text: Column, size: int = WINDOW) -> Column:
    """The windows of `text` in order, as arrays of trimmed lines. A text of
    fewer lines is one window; a blank or null text has none."""
    lines = F.transform(F.split(text, BREAK), lambda line: F.trim(F.regexp_replace(line, BLANK_END, "")))
    return F.when(text.rlike(r"\S"), let(lines, lambda own: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(own) - size + 1, F.lit(1))), lambda i: F.slice(own, i, size))))


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """`df` with repeated lines cut from `text`, and the column
    `removed_lines` (int), which replaces one of that name.

    Documents are ordered by `key`, nulls first, then by a hash of their text.
    Rows equal in both count as one document and keep the same lines. A
    document that repeats others in full ends up with an empty text; null,
    empty and blank texts stay as they are. All other columns are kept."""
    columns = [c for c in df.columns if c != "removed_lines"]
    docs = df.select(F.struct(*columns).alias("doc")).select(
        "doc", F.struct(F.col("doc")[key].alias("key"), F.xxhash64(F.col("doc")[text]).alias("hash")).alias("id"))
    windows = docs.select("id", F.posexplode(line_windows(F.col("doc")[text], size)).alias("line", "window"))
    # Two hashes make 128 bits, so that different windows do not meet by chance even in very large corpora.
    windows = written(windows.select("id", "line", F.xxhash64("window").alias("a"),
                                     F.xxhash64(F.lit("second"), "window").alias("b")), "line-windows")
    place = F.struct("id", "line")
    repeated = written(windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                       .where("first < last").drop("last"), "repeated-windows")
    cut = (windows.join(repeated, ["a", "b"]).where(place > F.col("first"))
           .groupBy("id").agg(F.collect_set("line").alias("starts")))
    cut = cut.select(F.col("id").alias("cut_id"), F.array_distinct(F.flatten(
        F.transform("starts", lambda s: F.sequence(s, s + size - 1)))).alias("covered"))
    lines = F.split(F.col("doc")[text], BREAK)
    cut_text = let(lines, lambda own: let(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("covered")), lambda kept: F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(own, i)), "\n").alias("text"),
            (F.size(own) - F.size(kept)).alias("removed"))))
    joined = (docs.join(cut, F.col("id").eqNullSafe(F.col("cut_id")), "left")
              .select("doc", F.when(F.col("covered").isNotNull(), cut_text).alias("cut")))
    own_text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("doc")[text])
    return joined.select(*[(own_text if c == text else F.col("doc")[c]).alias(c) for c in columns],
                         F.coalesce("cut.removed", F.lit(0)).alias("removed_lines"))
