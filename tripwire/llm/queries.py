"""Jobs over a folder of tables, one per operator of this package."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import (filter_audit, languages, leaks, licences, lines, packing, passages, ring, search, simhash,
                          token_files, toxicity)
from tripwire.llm import vector_codes as vectors
from tripwire.llm.scratch import written
from tripwire.session import run_dir
from tripwire.sources.tables import read_table

END_ID = 2


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of equal row counts on a hash ring.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (`rows`: counts differ by one at most), shard, slot (position in the
    shard) and grown_shard (null: defined only where the key alone decides)."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    docs = docs.withColumn("size", F.coalesce("size", F.lit(1).cast("long")))
    return ring.ring_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or spelled out in each document: doc_id, licence and
    the identifiers of the licence sentences found."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of three and more lines that an
    earlier place already holds: doc_id, text and removed_lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to Parquet files and read them back:
    doc_id, start (ids of all documents before it), n_tokens and ids_crc32
    (of the ids as little-endian unsigned 32-bit integers)."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), END_ID)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path).mapInArrow(
        checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens with related
    neighbours. Returns the pieces: doc_id, start, length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id
    and offset."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document (shingles of three words) and
    the smallest doc_id of its group, whose members are linked by fingerprints
    that differ in three bits at most."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred
    and score. The model learns from documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = languages.learn_languages(docs.where(~F.col("held_out")), tokenizer_file("piece_bpe_32k.model"))
    found = languages.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score and predicted.
    The classifier learns from labelled documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    labels = toxicity.choose_labelled(read_table(spark, data_dir, "labels").where(~held_out))
    # The chosen labels have a bound, so they are sent to the texts, which are not shuffled.
    model = toxicity.learn_toxicity(docs.join(F.broadcast(labels), "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, also with other values: doc_id,
    item_id and windows."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the whole text of every twentieth document
    best, itself included: query, rank, doc_id and score."""
    docs = read_table(spark, data_dir, "documents")
    return search.search(docs, docs.where("doc_id % 20 = 0"), k=10)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source's documents in every
    order: part (the source), filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost and shapley.

    A document fails A with under 50 words, B if fewer than 65% of its words
    are distinct, C if over 5% of its characters are capitals A-Z, D if it
    holds one of #$%&*| and E if a document with a smaller doc_id has its text."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), text.alias("text"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    docs = docs.select("doc_id", "source", "text", (100 * capitals > 5 * F.length("text")).alias("C"),
                       F.col("text").rlike("[#$%&*|]").alias("D"), lines.let(words, lambda own: F.struct(
                           (F.size(own) < 50).alias("A"),
                           (100 * F.size(F.array_distinct(own)) < 65 * F.size(own)).alias("B"))).alias("words"))
    docs = filter_audit.mark_copies(docs.select("*", "words.*").drop("words"), "E")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = filter_audit.audit_filters(docs.join(labels, "doc_id", "left"), {f: F.col(f) for f in "ABCDE"}, "source",
                                       {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return found.withColumn("filter_order", F.concat_ws("", "filter_order"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every usable embedding: vec_id, code (two
    hexadecimal digits per part), error (its squared distance from the vector
    that the code stands for, in units of 1/1024), label_error (error summed
    over vectors of equal label, nulls together) and codebooks_sha256."""
    coded, books = vectors.encode_vectors(read_table(spark, data_dir, "embeddings"), keep=("label",))
    coded = written(coded, "vector-codes")
    errors = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(errors, coded["label"].eqNullSafe(errors["label"])).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the bytes that lie in a string of 400 bytes which
    occurs again anywhere: doc_id, n_bytes, n_removed, n_spans (removed runs)
    and kept_sha256 (of the remaining bytes)."""
    cut = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
