"""Conversions, the stitched event table and conversion-to-event matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import user_key
from ..sources.schemas import WEB_EVENT_COLUMNS
from .matching import join_any_key

# Labels of the link types, in the priority used when stitching events.
STITCH_KEYS = [
    ("user_id_ui", "backend_user_id"),
    ("order_id_after_generated", "order_id"),
    ("quote_number_after_generated", "quote_id"),
]
STITCH_LABELS = ["user_id_match", "order_id_match", "quote_id_match"]
STITCH_UNMATCHED = "no_backend_match"

# Labels of the link types, in the priority used when matching conversions.
CONVERSION_KEYS = [
    ("order_id", "order_id_after_generated"),
    ("quote_id", "quote_number_after_generated"),
    ("backend_user_id", "user_id_ui"),
]
CONVERSION_LABELS = ["order_id_match", "quote_id_match", "user_id_match"]
CONVERSION_UNMATCHED = "no_match"

STITCHED_COLUMNS = [
    "stitched_user_key",
    "event_timestamp",
    "source",
    "medium",
    "event_name",
    "gclid",
    "fbclid",
    "quote_id",
    "order_id",
    "backend_status",
    "revenue",
    "match_quality",
]

CONVERSION_COLUMNS = [
    "conversion_key",
    "backend_user_id",
    "lead_id",
    "quote_id",
    "order_id",
    "status",
    "revenue",
    "sale_at",
]


def is_conversion() -> F.Column:
    """A won CRM row with positive revenue and an order id ('Won' does not count)."""
    return (F.col("status") == "won") & (F.col("revenue") > 0) & F.col("order_id").isNotNull()


def won_conversions(outcomes: DataFrame) -> DataFrame:
    """Every conversion row, repeats included, keyed by its order id."""
    return outcomes.where(is_conversion()).select(
        F.col("order_id").alias("conversion_key"), *[c for c in CONVERSION_COLUMNS if c != "conversion_key"]
    )


def stitched_pairs(events: DataFrame, outcomes: DataFrame, keep_event_columns: list[str] | None = None) -> DataFrame:
    """Each event paired with every outcome sharing its login, order or quote id.

    Unmatched events are kept once with NULL outcome columns. The result keeps
    the requested event columns, the outcome's ``backend_status`` and
    ``revenue``, ``stitched_user_key`` and ``match_quality``.
    """
    ev_cols = keep_event_columns or WEB_EVENT_COLUMNS
    needed = list(dict.fromkeys(ev_cols + ["user_id_ui", "user_pseudo_id", "order_id_after_generated", "quote_number_after_generated"]))
    ev = events.select(*needed)
    oc = outcomes.select(
        "backend_user_id",
        "order_id",
        "quote_id",
        F.col("status").alias("backend_status"),
        "revenue",
    )
    joined = join_any_key(ev, oc, STITCH_KEYS, STITCH_LABELS, how="left", unmatched_label=STITCH_UNMATCHED)
    return joined.withColumn("stitched_user_key", user_key())


def stitch_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The stitched table: every event, linked to every outcome it shares a key with."""
    pairs = stitched_pairs(
        events,
        outcomes,
        ["event_timestamp", "source", "medium", "event_name", "gclid", "fbclid"],
    )
    return pairs.select(
        "stitched_user_key",
        "event_timestamp",
        "source",
        "medium",
        "event_name",
        "gclid",
        "fbclid",
        F.col("quote_number_after_generated").alias("quote_id"),
        F.col("order_id_after_generated").alias("order_id"),
        "backend_status",
        "revenue",
        "match_quality",
    )


def conversion_matches(events: DataFrame, outcomes: DataFrame, how: str = "left") -> DataFrame:
    """Conversions with every event sharing their order, quote or login id.

    With ``how="left"`` a conversion without any event keeps one row with NULL
    event columns and ``match_quality = 'no_match'``. All event columns are
    carried so that ties in time can be broken by them.
    """
    conv = won_conversions(outcomes)
    return join_any_key(
        conv,
        events.select(*WEB_EVENT_COLUMNS),
        CONVERSION_KEYS,
        CONVERSION_LABELS,
        how=how,
        unmatched_label=CONVERSION_UNMATCHED,
        busy_side="right",
    )
