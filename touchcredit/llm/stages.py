"""Pipeline stages: each takes documents and gives documents with the same columns, or at the end packed windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from . import line_dedup, near_dedup, packing, passages, quality
from .queries import GOOD_SCORE, tokenizer
from .rows import with_possible


def _with_text(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """The edited documents with the columns of `docs`, n_chars following the new text."""
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return edited.select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below GOOD_SCORE under a model of the folder's quality labels."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.with_score(docs, model, score_col="_score", at_least=GOOD_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that repeat an earlier line out of the texts; every document stays."""
    return _with_text(docs, line_dedup.without_lines(docs, line_dedup.repeated_lines(docs)))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree to 80 percent or more."""
    groups = near_dedup.near_duplicates(docs.select("doc_id", "text"))
    dropped = cut_lineage(groups.where("not kept").select("doc_id"))
    asked = with_possible(docs, "doc_id", dropped)
    cleared = asked.where("possible").join(dropped, "doc_id", "left_anti")
    return asked.where("not possible").unionByName(cleared).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 50 words or more that occur elsewhere out of the texts; every document stays."""
    return _with_text(docs, passages.without_passages(docs, passages.repeated_windows(docs)))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level token ids of all documents in full windows of 1024; one row per piece."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"))
