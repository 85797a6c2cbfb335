"""The corpus pipeline: from documents to sequences for language-model training.

Texts in no known language are dropped, then passages that repeat line by line,
near duplicates and documents that hold benchmark items. What remains is packed
into token sequences. Every stage is written out before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import languages, leaks, lines, packing, simhash
from tripwire.llm.queries import END_ID, tokenizer_file
from tripwire.llm.scratch import written
from tripwire.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined, and name the
    language of those that have none. The model learns from documents with a language."""
    model = languages.learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    found = languages.identify_languages(docs, model).where(F.col("lang_pred") != languages.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier place holds, and drop documents of which nothing is left."""
    found = lines.drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also with other values."""
    return leaks.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 4096 with related neighbours."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
