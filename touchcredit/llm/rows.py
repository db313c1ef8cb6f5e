"""Carry a table's other columns through an operator, and its rows past joins they do not need."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import checkpoint_dir

FILTER_SLOTS = 1 << 16
SHARES_PER_TASK = 4
BATCH_BYTES = 1 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it again.

    Unlike a checkpoint, what reads it later opens only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def set_apart(df: DataFrame, **used: str) -> DataFrame:
    """Give the used columns their short names and put all others into the struct `rest`."""
    others = [_named(name) for name in df.columns if name not in used.values()]
    return df.select(*(_named(name).alias(short) for short, name in used.items()), F.struct(F.lit(0).alias("_"), *others).alias("rest"))


def put_back(result: DataFrame, df: DataFrame, added: dict[str, str], **used: str) -> DataFrame:
    """Restore the columns of `df` in order, then the result's `added` columns under their new names.

    An added column takes the place of an older one of the same name.
    """
    short = {name: key for key, name in used.items()}
    old = [name for name in df.columns if name not in added.values()]
    columns = [(_named(short[name]) if name in short else F.col("rest")[name]).alias(name) for name in old]
    return result.select(*columns, *(_named(key).alias(name) for key, name in added.items()))


def column_types(df: DataFrame) -> str:
    """The schema of `df` as a string for functions that return Arrow batches."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """`df.mapInArrow` in batches of about BATCH_BYTES, unless the session has a limit of its own.

    Each running task holds several copies of a batch outside the heap, and at
    Spark's default a batch of whole texts has tens of megabytes. Spark reads the
    limit when a query starts, so it stays set for the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, BATCH_BYTES)
    return df.mapInArrow(run, schema)


def with_possible(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Mark in the column `possible` the rows whose key may be among those of `wanted`.

    No wanted key is missed, so rows without the mark can skip a join with
    `wanted`, and their texts a shuffle. The filter is a table of FILTER_SLOTS
    bit sets whatever the number of keys; more keys than it has room for only
    let more rows through. `wanted` is read more than once.
    """
    bits = F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 58) as int))")
    hashed = wanted.select(F.xxhash64(key).alias("hash"))
    held = hashed.groupBy(F.pmod("hash", F.lit(FILTER_SLOTS)).alias("_slot")).agg(F.bit_or(bits).alias("_bits"))
    code = F.xxhash64(key)
    marked = df.join(F.broadcast(held), F.pmod(code, F.lit(FILTER_SLOTS)) == F.col("_slot"), "left")
    place = F.shiftrightunsigned(code, 58).cast("int")
    return marked.withColumn("possible", F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))).drop("_slot", "_bits")


def busy_keys(counts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Keys that hold more than a task's fair share of rows, and over how many parts to deal each.

    `counts` has one row per key and its number of rows. At most SHARES_PER_TASK
    times the number of shuffle partitions can qualify.
    """
    shares = SHARES_PER_TASK * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum(count)).first()[0] or 1
    busy = counts.where(F.col(count) * shares > total)
    return busy.select(*keys, F.ceil(F.col(count) * shares / F.lit(total)).alias("_parts"))


def join_dealt(rows: DataFrame, table: DataFrame, keys: list[str], busy: DataFrame, spread_by: list[str]) -> DataFrame:
    """Join rows to a table with one row per key; the rows of busy keys go to several tasks.

    Spark splits a skewed join only where both sides come straight from a shuffle,
    which an aggregated table does not.
    """
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(F.broadcast(busy), keys, "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts)).drop("_parts")
    copies = table.join(F.broadcast(busy), keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.join(copies.drop("_parts"), [*keys, "_part"]).drop("_part")
