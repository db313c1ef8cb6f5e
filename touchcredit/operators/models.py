"""The five attribution models as column expressions over numbered touchpoints.

Every model is a function of the sale's revenue ``R``, the touch position
``i`` and the journey length ``n``, so all five are computed in one
projection over one numbering, and compared in one aggregation.
The operation order below is part of the definition: it decides which way a
half-cent falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import round2, round4

MODELS = ["first_touch", "last_touch", "linear", "position_based", "time_decay"]

# Position-based shares: ends and middle (middle given as its own literal,
# since 1 - 0.4 - 0.4 is not the double 0.2).
POSITION_END_SHARE = 0.4
POSITION_MIDDLE_SHARE = 0.2
POSITION_PAIR_SHARE = 0.5


def _c(name: str) -> Column:
    return F.col(name)


def first_touch(R: str = "revenue", i: str = "touchpoint_position") -> Column:
    return F.when(_c(i) == 1, _c(R)).otherwise(F.lit(0.0))


def last_touch(R: str = "revenue", i: str = "touchpoint_position", n: str = "total_touchpoints") -> Column:
    return F.when(_c(i) == _c(n), _c(R)).otherwise(F.lit(0.0))


def linear(R: str = "revenue", n: str = "total_touchpoints") -> Column:
    """``R / n`` rounded to cents per touch."""
    return round2(_c(R) / _c(n))


def position_based(R: str = "revenue", i: str = "touchpoint_position", n: str = "total_touchpoints") -> Column:
    """40 % to each end, 20 % shared over the middle; one touch gets all, two get half."""
    r, pos, cnt = _c(R), _c(i), _c(n)
    return (
        F.when(cnt == 1, r)
        .when(cnt == 2, r * F.lit(POSITION_PAIR_SHARE))
        .when((pos == 1) | (pos == cnt), r * F.lit(POSITION_END_SHARE))
        .otherwise((r * F.lit(POSITION_MIDDLE_SHARE)) / F.when(cnt > 2, cnt - 2))
    )


def decay_weight_raw(i: str = "touchpoint_position", n: str = "total_touchpoints") -> Column:
    """Weight by position: ``i / (1 + 2 + ... + n)``; later touches weigh more."""
    return _c(i).cast("double") / ((_c(n) * (_c(n) + 1)) / 2).cast("double")


def time_decay(R: str = "revenue", i: str = "touchpoint_position", n: str = "total_touchpoints") -> Column:
    """``R`` times the unrounded position weight, rounded to cents."""
    return round2(_c(R) * decay_weight_raw(i, n))


def with_all_credits(touchpoints: DataFrame) -> DataFrame:
    """Add ``first_touch_revenue`` ... ``time_decay_revenue`` and ``decay_weight``."""
    return touchpoints.select(
        "*",
        first_touch().alias("first_touch_revenue"),
        last_touch().alias("last_touch_revenue"),
        linear().alias("linear_revenue"),
        position_based().alias("position_based_revenue"),
        round4(decay_weight_raw()).alias("decay_weight"),
        time_decay().alias("time_decay_revenue"),
    )


CREDIT_COLUMNS = {
    "first_touch": "first_touch_revenue",
    "last_touch": "last_touch_revenue",
    "linear": "linear_revenue",
    "position_based": "position_based_revenue",
    "time_decay": "time_decay_revenue",
}
