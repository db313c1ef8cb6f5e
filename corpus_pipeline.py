"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns the next stage's documents;
the last returns packed token windows. `folder` holds documents.parquet and
labels.parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchcredit.llm import stages
from touchcredit.sources.store import checkpoint_dir

STAGES = [
    ("quality classifier", stages.keep_good_documents),
    ("line dedup", stages.drop_repeated_lines),
    ("near-duplicate removal", stages.keep_one_near_duplicate),
    ("substring dedup", stages.drop_repeated_passages),
    ("packing", stages.pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents.

    Each stage's documents are written as Parquet below the session's checkpoint
    folder and read again; they are removed once the stage after them is written.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root, stored = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}", None
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        if k == len(STAGES) - 1:
            return result
        path = f"{root}/stage-{k}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        if stored is not None:
            made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored)
            made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
        stored = path
    return docs
