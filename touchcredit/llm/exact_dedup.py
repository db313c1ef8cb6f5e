"""Exact deduplication by sorting content.

Documents are range-partitioned by sampled splitters, sorted so that equal
texts stand side by side, and compared in full with their neighbours. The
splitters are the first characters of a text and its hash, so that their sample
stays small and texts with a common opening still spread.

A text with more copies than a task's fair share is dealt over several tasks,
each of which finds its own run; the few runs of such texts are then combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

OPENING_CHARS = 24
SHARES_PER_TASK = 4


def _frequent_texts(texts: DataFrame) -> DataFrame:
    """Hash of each text with more than its share of rows, and over how many tasks to deal it.

    At most SHARES_PER_TASK times the number of shuffle partitions can qualify.
    """
    shares = SHARES_PER_TASK * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = max(texts.count(), 1)
    copies = texts.groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") * shares > rows)
    return copies.select(
        F.col("_hash").alias("_frequent"), F.ceil(F.col("_copies") * shares / F.lit(rows)).alias("_parts")
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", normalise: Column | None = None, keep: str = "smallest"
) -> DataFrame:
    """One row per document with its group of equal texts.

    Columns: the id, keep_id (the group's smallest or largest id), group_size,
    kept, and text_sha256 of the normalised text. `normalise` is an expression
    over the documents' columns; without it texts are compared as they are. Null
    counts as empty. Of rows that repeat the kept id, one is kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    text = F.coalesce(normalise if normalise is not None else F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    spread = texts.join(F.broadcast(_frequent_texts(texts)), F.col("_hash") == F.col("_frequent"), "left").select(
        "_id",
        "_text",
        "_hash",
        F.substring("_text", 1, OPENING_CHARS).alias("_opening"),
        F.pmod(F.xxhash64("_id"), F.coalesce("_parts", F.lit(1))).alias("_part"),
        F.col("_parts").isNotNull().alias("_dealt"),
    )
    equal = Window.partitionBy("_opening", "_hash", "_part", "_text")
    first = equal.orderBy(F.col("_id").asc() if keep == "smallest" else F.col("_id").desc())
    runs = cut_lineage(
        spread.repartitionByRange("_opening", "_hash", "_part").select(
            "_id",
            "_dealt",
            F.sha2("_text", 256).alias("text_sha256"),
            pick("_id").over(equal).alias("_keep"),
            F.count(F.lit(1)).over(equal).alias("_size"),
            (F.row_number().over(first) == 1).alias("_first"),
        )
    )
    combined = (
        runs.where("_dealt")
        .groupBy(F.col("text_sha256").alias("_sha"))
        .agg(pick("_keep").alias("_all_keep"), F.count(F.lit(1)).alias("_all_size"))
    )
    keep_id = F.coalesce("_all_keep", "_keep")
    return runs.join(F.broadcast(combined), F.col("_dealt") & (F.col("text_sha256") == F.col("_sha")), "left").select(
        F.col("_id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("_all_size", "_size").alias("group_size"),
        (F.col("_first") & F.col("_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
