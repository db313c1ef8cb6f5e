"""Order rows within a key without sending a whole key to one task.

A plain ``row_number() OVER (PARTITION BY key ORDER BY ...)`` processes each
key in a single task. When one key holds a large share of the data (a shared
QA login matched to every one of its events, a monitoring robot's browser)
that task holds the whole share. Adaptive execution can split a skewed join,
but never one window partition.

The operators here split every key into fixed-width time buckets first. Rows
of a (key, bucket) are ordered by a window; a small table of per-bucket
counts, one row per (key, bucket), supplies each bucket's offset and the
key's total. Positions come out exactly as the single-window version gives
them, since buckets follow the time order, while the largest unit of work is
one key's rows within one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import DEFAULT_BUCKET_MINUTES, asc_nulls_last, time_bucket

# Bucket given to rows whose time is NULL: after every real bucket.
NULL_TIME_BUCKET = 2**62


def bucket_of(time_col: str, minutes: int = DEFAULT_BUCKET_MINUTES) -> Column:
    """The time bucket a row is numbered in."""
    return F.coalesce(time_bucket(time_col, minutes), F.lit(NULL_TIME_BUCKET).cast("long"))


def number_in_order(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    order_cols: Sequence[str],
    position_col: str = "touchpoint_position",
    count_col: str = "total_touchpoints",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add 1-based ``position_col`` and per-key ``count_col`` (both bigint).

    ``order_cols`` must start with ``time_col`` and sort ascending with NULLs
    last; rows equal in all of them may take either position. ``counts`` may
    give the rows of each key and bucket (the key, ``__bucket`` and
    ``__bucket_rows``) where they can be had more cheaply than from ``df``.
    """
    key = list(key)
    b = "__bucket"
    # Rows are spread by (key, bucket): a busy key lands in many tasks.
    spread = df.withColumn(b, bucket_of(time_col, bucket_minutes)).repartition(*[F.col(k) for k in key], F.col(b))
    if counts is None:
        counts = df.groupBy(*key, bucket_of(time_col, bucket_minutes).alias(b)).agg(F.count(F.lit(1)).alias("__bucket_rows"))
    per_key = Window.partitionBy(*key)
    counts = counts.select(
        *key,
        b,
        F.coalesce(
            F.sum("__bucket_rows").over(per_key.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
        F.sum("__bucket_rows").over(per_key).alias(count_col),
    )
    w = Window.partitionBy(*key, b).orderBy(*asc_nulls_last(order_cols))
    return (
        spread.join(counts, [*key, b], "inner")
        .withColumn(position_col, (F.col("__offset") + F.row_number().over(w)).cast("long"))
        .withColumn(count_col, F.col(count_col).cast("long"))
        .drop(b, "__offset")
    )


def ordered_string_agg(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    time_col: str,
    order_cols: Sequence[str],
    out_col: str,
    sep: str = " > ",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    extra_aggs: Sequence[tuple[str, Column, str]] = (),
) -> DataFrame:
    """One row per key: non-NULL ``value_col`` joined by ``sep`` in row order.

    NULL when the key has no non-NULL value. Pieces are joined per
    (key, time bucket) first and the pieces then per key, so no single
    aggregation buffer sorts a whole busy key.

    ``extra_aggs`` lists ``(name, partial aggregate, merge function)`` with
    merge one of ``max``, ``min`` or ``sum``; they are computed in the same
    two passes, so the input is read once for the path and the facts.
    """
    key = list(key)
    b = "__bucket"
    ordering = ", ".join(f"`{c}` ASC NULLS LAST" for c in order_cols)
    piece = F.expr(f"listagg(`{value_col}`, '{sep}') WITHIN GROUP (ORDER BY {ordering})")
    pieces = (
        df.withColumn(b, bucket_of(time_col, bucket_minutes))
        .groupBy(*key, b)
        .agg(piece.alias("__piece"), *[agg.alias(name) for name, agg, _ in extra_aggs])
    )
    merges = {"max": F.max, "min": F.min, "sum": F.sum}
    parts = F.sort_array(F.collect_list(F.when(F.col("__piece").isNotNull(), F.struct(F.col(b), F.col("__piece")))))
    joined = F.array_join(F.transform(parts, lambda s: s["__piece"]), sep)
    return pieces.groupBy(*key).agg(
        F.when(F.size(parts) > 0, joined).alias(out_col),
        *[merges[m](F.col(name)).alias(name) for name, _, m in extra_aggs],
    )
