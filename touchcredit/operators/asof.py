"""What was valid at a moment: as-of joins that split busy keys.

`timelines` turns versions that may overlap into one line per key that says which
version counts from which moment on. `as_of` looks moments up in such lines. Both
work on (key, minute) or on single versions, so a login that a third of all events
share, or a customer with a third of all leads, is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import time_bucket
from .sequencing import number_in_order

END_OF_TIME = "timestamp_ntz'9999-12-31 00:00:00'"


def _cover(first: Column, end: Column) -> Column:
    """Blocks of 2^level neighbouring places, aligned to their size, that together cover first..end-1."""

    def of_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("long")
        low, high = F.ceil(first / size), F.floor(end / size)
        block = lambda n: F.struct(level.alias("level"), n.alias("block"))
        return F.when(low < high, F.array_compact(F.array(F.when(low % 2 == 1, block(low)), F.when(high % 2 == 1, block(high - 1)))))

    return F.flatten(F.array_compact(F.transform(F.sequence(F.lit(0), F.floor(F.log2(end)).cast("int")), of_level)))


def timelines(versions: DataFrame, key: Sequence[str], value: str, start: str = "start", end: str = "end") -> DataFrame:
    """Per key, which of the versions valid at the same time counts from each moment `at` on.

    A version is valid from `start` until just before `end`, or without end if that is
    NULL. The largest `value`, which must be sortable, counts; it is NULL from a moment
    at which no version is valid. Versions without a key, a start or any duration are
    left out.

    The moments of a key are numbered. A version stands for few blocks of numbers,
    whose sizes double, and a moment asks the blocks that it lies in. So the work on a
    key grows little faster than its versions, and nobody has to sort them in one task.
    """
    key = list(key)
    present = [F.col(k).isNotNull() for k in key]
    held = versions.select(*key, F.col(value).alias("value"), F.col(start).alias("start"), F.coalesce(F.col(end), F.expr(END_OF_TIME)).alias("end"))
    for condition in [*present, F.col("start") < F.col("end")]:
        held = held.where(condition)
    moments = held.select(*key, F.explode(F.array("start", "end")).alias("at")).distinct()
    numbered = number_in_order(moments, key, "at", ["at"], "number", "moments").withColumn("number", F.col("number") - 1)
    begins = numbered.select(*key, F.col("at").alias("start"), F.col("number").alias("first"))
    ends = numbered.select(*key, F.col("at").alias("end"), F.col("number").alias("last"))
    placed = held.join(begins, [*key, "start"]).join(ends, [*key, "end"])
    blocks = placed.select(*key, "value", F.inline(_cover(F.col("first"), F.col("last"))))
    best = blocks.groupBy(*key, "level", "block").agg(F.max("value").alias("value"))
    levels = F.sequence(F.lit(0), F.floor(F.log2("moments")).cast("int"))
    asked = numbered.select(*key, "at", "number", F.explode(levels).alias("level")).withColumn(
        "block", F.floor(F.col("number") / F.pow(F.lit(2), F.col("level"))).cast("long")
    )
    return asked.join(best, [*key, "level", "block"], "left").groupBy(*key, "at").agg(F.max("value").alias(value))


def key_minutes(rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """The minutes in which each key occurs, for `as_of`."""
    return rows.select(F.col(key).alias("__key"), time_bucket(time_col).alias("__minute")).dropna().distinct()


def as_of(rows: DataFrame, lines: DataFrame, key: str, time_col: str, value: str, output: str, minutes: DataFrame | None = None) -> DataFrame:
    """Add as `output` what `lines` (key, at, value) says about each row's key at its time.

    That is the value at the latest moment `at` up to and including the row's time; NULL
    if there is none, or if the row has no key or time. Every row stays once. `minutes`
    may give `key_minutes` of the rows where it can be had more cheaply than from them.
    """
    told = lines.select(F.col(key).alias("__key"), F.col("at").alias("__at"), F.struct(F.col(value).alias("v")).alias("__told"))
    told = told.withColumn("__minute", time_bucket("__at"))
    last = told.groupBy("__key", "__minute").agg(F.max_by("__told", "__at").alias("__last"))
    minutes = key_minutes(rows, key, time_col) if minutes is None else minutes
    earlier = Window.partitionBy("__key").orderBy("__minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.join(last, ["__key", "__minute"], "full").select(
        F.col("__key").alias("__k"), F.col("__minute").alias("__m"), F.last("__last", ignorenulls=True).over(earlier).alias("__carried")
    )
    asked = rows.select("*", F.col(key).alias("__key"), F.col(time_col).alias("__at"), time_bucket(time_col).alias("__minute"), F.lit(True).alias("__asks"))
    both = asked.unionByName(told.withColumn("__asks", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("__key", "__minute").orderBy("__at", "__asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("__found", F.last("__told", ignorenulls=True).over(so_far)).where("__asks")
    joined = found.join(carried, (F.col("__key") == F.col("__k")) & (F.col("__minute") == F.col("__m")), "left")
    return joined.select(*rows.columns, F.coalesce("__found", "__carried")["v"].alias(output))
