"""Join on any of several key equalities, without a nested-loop join.

A join condition ``a1 = b1 OR a2 = b2 OR a3 = b3`` has no equi-join key, so
Spark can only plan it as a (broadcast) nested loop: every left row meets
every right row. Instead each side becomes one row per key it has, marked with
the kind of key, and the sides meet once on (kind, key). A pair that agrees in
several keys is kept only at the first of them (``NOT coalesce(e_i, false)``; a
bare ``NOT e_i`` would drop pairs whose earlier key is NULL). So the result is
the OR-join as a bag, with no row id and no de-duplication, each side is read
once, and the label names the first key that matched.

The join is an ordinary hash or sort-merge join: Catalyst pushes filters and
prunes columns into it, and adaptive execution splits a hot key (one login
shared by many events) over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _per_key(df: DataFrame, keys: Sequence[str], kind: str, key: str, spread_keyless: bool = False) -> DataFrame:
    """One row per key that a row has; rows without any appear once under a key of no kind, or not at all."""
    # A null key is filtered out afterwards: dropping it from the array first would need a
    # lambda function, which Spark does not compile.
    found = [F.struct(F.lit(j).alias(kind), F.col(k).alias(key)) for j, k in enumerate(keys)]
    if spread_keyless:
        # Their keys only spread them over the tasks: NULLs would all meet in one.
        spread = F.when(_key_count(keys) == 0, F.xxhash64(*df.columns).cast("string"))
        found.append(F.struct(F.lit(-1).alias(kind), spread.alias(key)))
    return df.select("*", F.inline(F.array(*found))).where(F.col(key).isNotNull())


def _key_count(keys: Sequence[str]) -> Column:
    return sum((F.col(k).isNotNull().cast("int") for k in keys), F.lit(0))


def _without_partner(left: DataFrame, right: DataFrame, key_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left rows none of whose keys occurs in the right table, which is read once."""
    kinds = F.bit_or(F.expr("shiftleft(1, __kind)")).alias("__kinds")
    known = _per_key(right.select(*(rk for _, rk in key_pairs)), [rk for _, rk in key_pairs], "__kind", "__key")
    known = known.groupBy("__key").agg(kinds).withColumn("__s", F.lit(0).cast("long"))
    # A missing key matches nothing, so such rows are spread by their other keys
    # instead of meeting in the one partition where NULLs hash to.
    rest = left.withColumn("__spread", F.xxhash64(*(lk for lk, _ in key_pairs)))
    for j, (lk, _) in enumerate(key_pairs):
        spread = F.when(F.col(lk).isNull(), F.col("__spread")).otherwise(F.lit(0).cast("long"))
        # Written with the left key, so that the table of known keys stays the same for every kind and is made once.
        wanted = F.when(F.col(lk).isNull(), 0).otherwise(1 << j)
        same = (F.col(lk) == F.col("__key")) & (spread == F.col("__s")) & (F.col("__kinds").bitwiseAND(wanted) != 0)
        rest = rest.join(known, same, "left_anti")
    return rest.drop("__spread")


def join_any_key(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    labels: Sequence[str],
    how: str = "inner",
    label_col: str = "match_quality",
    unmatched_label: str | None = None,
    busy_side: str = "left",
) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows where any ``left[a] == right[b]`` holds.

    ``key_pairs`` lists ``(left column, right column)`` in priority order, all of
    type string, and ``labels`` names each. Column names of the two sides must not
    overlap. With ``how="left"`` every left row without a partner is kept once with
    NULL right columns and ``unmatched_label``. ``busy_side`` says which side, left or
    right, may repeat a key very often; it only decides how rows without a partner
    are found, because Spark splits a hot key of an outer join on the kept side only.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if busy_side not in ("left", "right"):
        raise ValueError("busy_side must be 'left' or 'right'")
    if len(key_pairs) != len(labels):
        raise ValueError("one label per key pair")
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"overlapping column names: {sorted(clash)}")

    left_keys, right_keys = ([pair[side] for pair in key_pairs] for side in (0, 1))
    outer = how == "left" and busy_side == "left"
    a = _per_key(left, left_keys, "__kind", "__key", spread_keyless=outer)
    name = F.element_at(F.array(*map(F.lit, labels)), F.col("__other_kind") + 1)
    b = _per_key(right, right_keys, "__other_kind", "__other_key").withColumn("__label", name)
    meets = (F.col("__kind") == F.col("__other_kind")) & (F.col("__key") == F.col("__other_key"))
    for j, (lk, rk) in enumerate(key_pairs[:-1]):
        meets = meets & ((F.col("__kind") <= j) | ~F.coalesce(F.col(lk) == F.col(rk), F.lit(False)))
    columns = [F.col(c) for c in left.columns + right.columns]
    joined = a.join(b, meets, "left" if outer else "inner")
    if outer:
        # Of a row with several keys, one without a partner does not say that the others have none.
        joined = joined.where(F.col("__label").isNotNull() | (_key_count(left_keys) < 2))
    matched = joined.select(*columns, F.coalesce("__label", F.lit(unmatched_label)).alias(label_col))
    if how == "inner":
        return matched
    alone = _without_partner(left.where(_key_count(left_keys) > 1) if outer else left, right, key_pairs)
    padded = alone.select(
        *[F.col(c) for c in left.columns],
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns],
        F.lit(unmatched_label).alias(label_col),
    )
    return matched.unionByName(padded)
