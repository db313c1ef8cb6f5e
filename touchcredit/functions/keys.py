"""Column expressions for identities, channels and total orderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute-long time buckets split one busy identity's events over many tasks:
# a key holding a third of 100 TB of events over three months still puts
# only a few hundred megabytes into any one (key, minute) partition.
DEFAULT_BUCKET_MINUTES = 1


def user_key(login: str = "user_id_ui", browser: str = "user_pseudo_id") -> Column:
    """The stitched user: the login id unless NULL or empty, else the browser id."""
    return F.coalesce(F.nullif(F.col(login), F.lit("")), F.col(browser).cast("string"))


def trimmed(c: str) -> Column:
    """A text without the white space around it, tabs and line breaks included (``trim`` takes spaces only)."""
    return F.btrim(F.col(c), F.lit(" \t\n\x0b\f\r"))


def null_safe_text(c: str, null_text: str = "(null)") -> Column:
    return F.coalesce(F.col(c), F.lit(null_text))


def channel_state(source: str = "source", medium: str = "medium") -> Column:
    """``source / medium`` with a NULL part written ``(null)``."""
    return F.concat(null_safe_text(source), F.lit(" / "), null_safe_text(medium))


def journey_step(source: str = "source", medium: str = "medium", name: str = "event_name") -> Column:
    """``source / medium / event_name``; NULL when any part is NULL."""
    return F.concat(F.col(source), F.lit(" / "), F.col(medium), F.lit(" / "), F.col(name))


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def order_key(cols: Sequence[str]) -> Column:
    """A struct that sorts like ``cols`` ascending with NULLs last.

    Struct comparison puts NULL fields first, so each column is preceded by its
    NULL flag (false sorts before true). Use with ``min_by`` / ``max_by`` to
    pick the first or last row of a group without a window.
    """
    fields: list[Column] = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def time_bucket(ts: str, minutes: int = DEFAULT_BUCKET_MINUTES) -> Column:
    """Fixed-width bucket number of a wall-clock timestamp; NULL stays NULL.

    Built from the calendar day, hour and minute, so it needs no time zone
    and never runs backwards: a later timestamp never gets a smaller bucket.
    """
    t = F.col(ts)
    minute_no = (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(1440)
        + F.hour(t).cast("long") * F.lit(60)
        + F.minute(t).cast("long")
    )
    return F.floor(minute_no / F.lit(minutes)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)
