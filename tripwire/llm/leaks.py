"""Benchmark decontamination by question templates.

Numbers, names and units in benchmark items and documents are replaced by
placeholders of their type, so that a question asked again with other values
still has the same template. Windows of eight template words are joined on
their hash. Where windows meet, the values behind the placeholders must agree:
each value of the item stands for one value of the document throughout. Short
items, and those that are hardly more than values, are also matched as written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.lines import let
from tripwire.llm.scratch import written

WINDOW = 8
#: A document leaks an item if so many windows match in a row, or all of a shorter item's.
MATCHED = 3
#: Words in a window that must not be placeholders.
PLAIN = 4
#: Benchmarks of up to so many windows (about 60 bytes each) are sent to every task; larger ones are shuffled.
BROADCAST_WINDOWS = 500_000

#: Units that are typed as such after a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
         "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years cent cents dollar dollars euro euros percent degree degrees watt watts volt volts "
         "mph kmh").split()


def typed_text(text: Column) -> Column:
    """`text` with marks before the words that fill slots: # for numbers, @ for
    names (capitalised within a sentence) and ~ for units after a number."""
    text = F.regexp_replace(F.translate(text, "#@~", "   "), r"(?<=\p{N})[.,](?=\p{N})", "p")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\p{N}", r"#$0")
    text = F.regexp_replace(text, rf"(#[\p{{N}}p]+ )(?=(?:{'|'.join(UNITS)})\b)", r"$1~")
    return F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:] )\p{Lu}(?=\p{Ll})", r"@$0")


def words_of(text: Column) -> Column:
    """The words of a typed text, with their marks."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}#@~]+"), "")


def template_of(text: Column) -> Column:
    """A typed text in lower case, in which marks stand alone for the words they mark."""
    return F.lower(F.regexp_replace(text, r"([#@~])[\p{L}\p{N}]+", "$1"))


def written_words(text: Column) -> Column:
    """The words of a text as they are written, but for their case."""
    return words_of(F.lower(F.translate(text, "#@~", "   ")))


def window_hashes(words: Column, size: int) -> Column:
    """The hash of every window of `size` words. Fewer words have none."""
    return let(words, lambda own: F.when(F.size(own) >= size, F.transform(
        F.sequence(F.lit(1), F.size(own) - size + 1), lambda at: F.xxhash64(F.slice(own, at, size)))))


def item_windows(benchmark: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """What to look for in documents, and the items that it stands for.

    Items with the same template are one `family`. The first table holds the
    families' telling windows: `hash`, `size` in words, `family`, the window's
    place `at`, how many windows are `needed` to match, and whether there are
    slots (`slotted`). The second has each `item` with its `family` and
    `pattern`: for every place with a slot, the first place with the same value.

    The first word of an item may be a name or not, so items that differ only
    there are one family. A window that several families hold belongs to the
    first of them, so items with a common preamble do not multiply matches; a
    family that would be left without any keeps all of its own and needs them
    all. Items that their template may miss, because it is short or has no
    telling window, are also looked for as they are written (`literal`)."""
    items = benchmark.select(F.col(key).alias("item"), F.col(text).alias("text"), typed_text(F.col(text)).alias("typed"))
    items = items.select("item", written_words(F.col("text")).alias("written"), words_of(F.col("typed")).alias("values"),
                         words_of(template_of(F.col("typed"))).alias("words")).where(F.size("written") > 0)
    size, long = F.least(F.size("words"), F.lit(WINDOW)), F.size("words") > WINDOW
    pattern = F.transform("values", lambda v: F.when(v.rlike("^[#@~]"), F.array_position(F.col("values"), v)).otherwise(0))
    family = F.xxhash64(F.when(long, F.slice("words", 2, F.size("words"))).otherwise(F.col("words")), F.size("words"))
    items = written(items.select("item", "written", "words", size.alias("size"), pattern.alias("pattern"),
                                 family.alias("family")), "benchmark-items")
    windows = items.select("item", "family", "size", "words", F.exists("pattern", lambda p: p > 0).alias("slotted"),
                           F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("at"))
    own_words = F.slice("words", F.col("at") + 1, F.col("size"))
    plain = F.size(F.filter(own_words, lambda w: ~w.isin("#", "@", "~")))
    windows = (windows.where(plain >= F.least(F.lit(PLAIN), F.size("words")))
               .groupBy(F.xxhash64(own_words).alias("hash"), "size", "family")
               .agg(F.min("item").alias("first"), F.min("at").alias("at"), F.max("slotted").alias("slotted")))
    place = F.struct("first", "family")
    windows = windows.withColumn("own", place.eqNullSafe(F.min(place).over(Window.partitionBy("hash"))))
    windows = windows.withColumn("owning", F.max("own").over(Window.partitionBy("family"))).where(F.col("own") | ~F.col("owning"))
    places = F.count_distinct("at")
    needed = windows.groupBy("family").agg(
        F.when(F.max("owning"), F.least(places, F.lit(MATCHED))).otherwise(places).alias("needed"),
        F.count_distinct(F.when(F.col("at") > 0, F.col("at"))).alias("after_first"))
    columns = ["hash", "size", "family", "at", "needed", "slotted"]
    sure = needed.where("after_first >= needed").select("family")
    whole = items.join(sure, "family", "left_anti").select(
        "item", F.xxhash64("written").alias("hash"), F.size("written").alias("size"),
        F.xxhash64(F.lit("literal"), "written").alias("family"))
    literal = whole.select("hash", "size", "family", F.lit(0).alias("at"), F.lit(1).cast("long").alias("needed"),
                           F.lit(False).alias("slotted")).distinct()
    known = windows.join(needed, "family").select(*columns, F.lit(False).alias("literal")).unionByName(
        literal.withColumn("literal", F.lit(True)))
    forms = items.select("item", "family", "pattern").unionByName(
        whole.select("item", "family", F.array().cast(items.schema["pattern"].dataType).alias("pattern")))
    return known, forms


def _leaks(docs: DataFrame, benchmark: DataFrame, item_key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """`id`, `family`, `pattern` and `windows` for the documents `id`, `text` of
    `docs` that hold an item, and the items with their `family` and `pattern`."""
    known, forms = item_windows(benchmark, item_key, text)
    known, forms = written(known, "benchmark-windows"), written(forms, "benchmark-forms")
    # Most items are longer than a window, so there are few sizes besides it.
    sizes = sorted({(r["literal"], r["size"]) for r in known.select("literal", "size").distinct().collect()} | {(False, WINDOW)})
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)

    def hashes(words: Column, literal: bool) -> Column:
        return let(words, lambda own: F.array(*[
            F.struct(F.lit(literal).alias("literal"), F.lit(size).alias("size"), window_hashes(own, size).alias("hashes"))
            for kind, size in sizes if kind == literal]))

    lists = hashes(words_of(template_of(typed_text(F.col("text")))), False)
    if any(literal for literal, _ in sizes):
        lists = F.concat(lists, hashes(written_words(F.col("text")), True))
    windows = docs.select("id", F.inline(lists)).select("id", "literal", "size", F.posexplode("hashes").alias("pos", "hash"))
    # One copy of an item in a document keeps its distance from the item's own places.
    found = windows.join(known, ["hash", "literal", "size"]).select(
        "id", "family", (F.col("pos") - F.col("at")).alias("shift"), "at", "needed", "slotted")
    copies = written(found.groupBy("id", "family", "shift").agg(
        F.count("*").alias("windows"), F.first("needed").alias("needed"), F.max("slotted").alias("slotted"),
        F.collect_list("at").alias("places")).where("windows >= needed"), "benchmark-matches")
    # Written on its own, so that Spark knows how few texts must be read again for their values.
    filled = written(copies.where("slotted").groupBy(F.col("id").alias("own")).agg(
        F.collect_list(F.struct("family", "shift", "windows", "places")).alias("found")), "benchmark-slots")
    values = filled.join(docs, F.col("own").eqNullSafe(F.col("id")))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + WINDOW - 1))))
    given = F.transform(covered, lambda at: F.struct(at.alias("at"), F.get("values", F.col("shift") + at).alias("value")))
    values = (values.select("id", "found", words_of(typed_text(F.col("text"))).alias("values"))
              .select("id", "values", F.inline("found")).select("id", "family", "windows", given.alias("given")))
    # Each value of the item must stand for one value of the document.
    patterns = forms.select("family", "pattern").distinct()
    pairs = F.transform(F.filter("given", lambda g: F.get("pattern", g["at"]) > 0),
                        lambda g: F.struct(F.get("pattern", g["at"]).alias("asked"), g["value"].alias("given")))
    alike = let(pairs, lambda own: F.size(F.array_distinct(own)) == F.size(F.array_distinct(own["asked"])))
    columns = ["id", "family", "pattern", "windows"]
    return (values.join(patterns, "family").where(alike).select(*columns).unionByName(
        copies.where("not slotted").join(patterns, "family").select(*columns)), forms)


def _identified(df: DataFrame, key: str, text: str) -> Column:
    """Rows with the same key and text are one document."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash")).alias("id")


def find_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text") -> DataFrame:
    """The benchmark items that documents hold: `key`, `item_key` and `windows`,
    the number of template windows of the longest match.

    An item is found in whole or in part, also with other numbers, names or
    units. Items that differ only in those are all listed; a part that other
    items share counts for the first of them. Items of a few words are found in
    whole only.
    Repeated rows are listed once. Null and empty texts hold nothing and are
    held by nothing; an empty table on either side gives no rows."""
    docs = df.select(_identified(df, key, text), F.col(text).alias("text"))
    found, forms = _leaks(docs, benchmark, item_key, text)
    found = found.join(forms, ["family", "pattern"]).groupBy("id", "item").agg(F.max("windows").alias("windows"))
    return found.select(F.col("id.key").alias(key), F.col("item").alias(item_key), "windows")


def drop_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text") -> DataFrame:
    """`df` without the documents in which `find_leaks` finds an item. All columns are kept."""
    docs = df.select(F.struct(*df.columns).alias("doc"), _identified(df, key, text))
    leaks, _ = _leaks(docs.select("id", F.col("doc")[text].alias("text")), benchmark, item_key, text)
    leaks = leaks.select(F.col("id").alias("leak")).distinct()
    return docs.join(leaks, F.col("id").eqNullSafe(F.col("leak")), "left_anti").select("doc.*")
