"""Small DataFrame combinators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of ``totals``, a global aggregate (exactly one row), to every row of ``df``.

    A one-row table has a proven size, so it is broadcast; ``df`` is neither
    shuffled nor gathered.
    """
    one = totals.withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one), "__one").drop("__one")
