"""Money arithmetic that gives the same cents on every engine and every run.

Two rules keep results reproducible:

* Rounding is ``round(x * 10^p) / 10^p`` with halves away from zero. Scaling
  first means a value such as 0.145 (stored as 0.14499999...) rounds the way
  its binary value says, not the way its decimal text suggests.
* Sums of doubles are exact: each double is converted to a whole number of
  2^-62 units and summed as a decimal, so the result does not depend on how
  rows were split over tasks or in which order partial sums arrive. A
  double-precision sum can flip a cent, or a comparison between two channel
  totals, when the partitioning changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact sums work in whole units of 2^-62. Any double of magnitude between
# 2^-10 and 2^43 is an exact whole number of such units (smaller values lose
# less than 2^-62 each), so the sum of the inputs' true binary values is
# exact, whatever the partitioning or the order of partial sums.
UNIT_BITS = 62
_HIGH_BITS = 20
_UNITS = "decimal(38,0)"
_UNIT_DENOMINATOR = 2**UNIT_BITS
def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale)


def round2(c: Column | str) -> Column:
    """Round to cents: ``round(100 x) / 100``, halves away from zero."""
    return round_half_away(c, 2)


def round4(c: Column | str) -> Column:
    """Round to four places, as used for displayed weights and rates."""
    return round_half_away(c, 4)


def exact_units(c: Column | str) -> Column:
    """``x * 2^62`` as an exact decimal(38,0), from the double's binary value.

    The double is split into a high part on a 2^-20 grid and the exact
    remainder below it; both scale to whole numbers without rounding.
    """
    x = _col(c).cast("double")
    high = F.floor(x * F.lit(float(2**_HIGH_BITS)))
    low = (x - high / F.lit(float(2**_HIGH_BITS))) * F.lit(float(2**UNIT_BITS))
    return (
        high.cast("long").cast(_UNITS) * F.lit(2 ** (UNIT_BITS - _HIGH_BITS)).cast(_UNITS)
        + low.cast("long").cast(_UNITS)
    ).cast(_UNITS)


def sum_units(c: Column | str) -> Column:
    """Exact sum of doubles, in units of 2^-62 (NULL if all inputs are NULL)."""
    return F.sum(exact_units(c)).cast(_UNITS)


def units_to_double(u: Column) -> Column:
    return (u.cast("double") / F.lit(float(_UNIT_DENOMINATOR))).cast("double")


def units_round(u: Column, places: int = 2) -> Column:
    """Round an exact unit count the way ``round(10^p x) / 10^p`` rounds a double.

    The exact sum is first converted to its nearest double (correctly
    rounded), then rounded with the same rule as every per-row amount, so a
    total equals what the rounding rule gives for that sum.
    """
    return round_half_away(units_to_double(u), places)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of doubles, returned as the nearest double."""
    return units_to_double(sum_units(c))


def cents_sum(c: Column | str) -> Column:
    """Exact sum of values that are whole cents by construction, as a double.

    Long arithmetic on the cent count: cheaper than unit sums and equally
    exact for already rounded credits.
    """
    return (F.sum(F.round(_col(c) * F.lit(100.0)).cast("long")) / F.lit(100.0)).cast("double")


def money_total(c: Column | str) -> Column:
    """Exact sum of doubles rounded to cents, halves away from zero."""
    return units_round(sum_units(c), 2)


def money_text(c: Column | str) -> Column:
    """Format an amount as ``$1,234.56`` (rounded to cents first).

    ``format_number`` prints the shortest decimal of the double with half-even
    rounding, so the value is rounded to cents beforehand; negative amounts
    read ``-$12.00``.
    """
    v = round2(c)
    body = F.format_number(F.abs(v), 2)
    return F.when(v.isNull(), F.lit(None)).when(
        v < 0, F.concat(F.lit("-$"), body)
    ).otherwise(F.concat(F.lit("$"), body))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    d = _col(den)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        _col(num).cast("double") / d.cast("double")
    )
