"""Corpus-preparation queries over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bin_packing, bpe, exact_dedup, filter_audit, infilling, language, line_dedup, near_dedup, nearest, packing, passages, quality, sharding
)

SHARDS = 24
GOOD_SCORE = 0.3
PASSAGE_WORDS = 35


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, from the given folder or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in full windows of 1024 byte-level tokens: where each piece lies, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the word-level vocabulary, with digests of its ids and decoded text."""
    vocabulary = tokenizer("word_bpe_49k.json")
    encoded = bpe.encode(_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and slot of every document in 24 equal shards, and its place if a shard were added."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.number_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document; the newest (largest) id of a group stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"), keep="largest")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned on two of three folds."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(_fold(3) != 1))
    return language.detect(docs, model).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        F.col("languages")[0].alias("lang_pred"),
        F.col("shares")[0].alias("score"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned on the labels of four of five folds."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    scored = quality.with_score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of passages of 35 words or more that occur elsewhere: counts and a digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    repeats = passages.repeated_windows(docs, PASSAGE_WORDS)
    kept = passages.without_passages(docs, repeats, PASSAGE_WORDS, one_space=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one in the corpus."""
    docs = _table(spark, folder, "documents")
    return line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order of application, and what that costs in labelled documents."""
    failures = filter_audit.text_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.interactions(failures, "ABCDE", losses={"good_lost": "good", "toxic_lost": "toxic"})


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for infilling, with digests of the result and of the text restored from it."""
    cut = infilling.for_infilling(_table(spark, folder, "documents").select("doc_id", "text"))
    return infilling.restored(cut).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def best_fit_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole into the fewest windows of 1024 byte-level tokens: where each piece lies, with a checksum of its ids."""
    pieces = bin_packing.pack_whole(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
