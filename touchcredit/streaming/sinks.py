"""Exactly-once micro-batch sinks for Structured Streaming ``foreachBatch``.

Every micro-batch writes into its own folder ``batch_id=<n>``, replacing
whatever an earlier attempt of the same batch left there. Spark re-runs a
batch with the same id after a failure, so a batch is stored exactly once
however often it is attempted, and a restart from the checkpoint neither
loses nor repeats rows.

``RestatedTable`` keeps results that late rows can change (sessions, hourly
counts, per-touch credits). A batch restates whole keys: it records the keys
it recomputed and their complete new rows. Readers take, for every key, the
rows of the latest batch that restated it, so a key restated with no rows
disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Enough to keep most slices apart, so that a slice shared among tasks takes no others with it into
# more files, and few enough for Spark to write each partition straight to disk. Adaptive execution
# merges and splits them by size.
SLICE_PARTITIONS = 200


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class BatchTable:
    """Append-only table of micro-batch outputs, one folder per batch id.

    With ``sliced_by``, an expression, each batch is also split into folders by
    its value. Readers who ask for some slices open only those folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, sliced_by: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sliced_by = sliced_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows, folder = df.select(*self.schema.fieldNames()), _join(self.path, f"batch_id={batch_id}")
        if self.sliced_by is None:
            rows.write.mode("overwrite").parquet(folder)
        else:
            sliced = rows.withColumn("slice", F.expr(self.sliced_by).cast("string"))
            # The writer sorts what a task holds by slice, so large slices are shared among tasks.
            sliced.hint("rebalance", SLICE_PARTITIONS, "slice").write.mode("overwrite").partitionBy("slice").parquet(folder)

    def keep(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return its stored rows, for results that use them more than once."""
        self.write(df, batch_id)
        return self.spark.read.schema(self.schema).parquet(_join(self.path, f"batch_id={batch_id}"))

    def slices_of(self, df: DataFrame) -> list[str | None]:
        """The slices that the rows of a batch fall into."""
        return [row[0] for row in df.select(F.expr(self.sliced_by).cast("string")).distinct().collect()]

    def read(self, slices: list[str | None] | None = None) -> DataFrame:
        schema = _with_batch(self.schema)
        if self.sliced_by is not None:
            schema = schema.add("slice", T.StringType())
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        if slices is None:
            return rows
        known = [s for s in slices if s is not None]
        return rows.where(F.col("slice").isin(known) | (F.col("slice").isNull() if None in slices else F.lit(False)))


class RestatedTable:
    """A table whose keys are restated in full by later micro-batches."""

    def __init__(self, spark: SparkSession, path: str, key_schema: T.StructType, row_schema: T.StructType):
        self.keys = BatchTable(spark, _join(path, "keys"), key_schema)
        self.rows = BatchTable(spark, _join(path, "rows"), row_schema)
        self.key_cols = key_schema.fieldNames()

    def restate(self, keys: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Record ``keys`` as recomputed in ``batch_id`` with ``rows`` as their full content."""
        self.rows.write(rows, batch_id)
        self.keys.write(keys.dropDuplicates(self.key_cols), batch_id)

    def read(self) -> DataFrame:
        """Current rows: for each key, those of the latest batch that restated it."""
        latest = self.keys.read().groupBy(*self.key_cols).agg(F.max("batch_id").alias("batch_id"))
        rows = self.rows.read()
        on = [rows[c].eqNullSafe(latest[c]) for c in self.key_cols] + [rows["batch_id"] == latest["batch_id"]]
        return rows.join(latest, on, "left_semi").drop("batch_id")
