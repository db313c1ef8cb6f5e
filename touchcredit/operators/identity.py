"""Transitive identity resolution: connected components over typed ids.

Browsers, logins, CRM users, quotes and orders that appear on the same web
row or CRM row are connected; a component is one resolved person (or one
shared device or account that joins many people).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def _node(prefix: str, col: str, blank_is_null: bool = False) -> F.Column:
    c = F.col(col)
    if blank_is_null:
        c = F.nullif(c, F.lit(""))
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), c))


def web_row_nodes() -> tuple[F.Column, list[F.Column]]:
    """Anchor node and other nodes of a web event row."""
    return _node("browser:", "user_pseudo_id"), [
        _node("login:", "user_id_ui", blank_is_null=True),
        _node("quote:", "quote_number_after_generated"),
        _node("order:", "order_id_after_generated"),
    ]


def crm_row_nodes() -> tuple[F.Column, list[F.Column]]:
    """Anchor node and other nodes of a CRM outcome row."""
    return _node("login:", "backend_user_id"), [_node("quote:", "quote_id"), _node("order:", "order_id")]


def _row_edges(df: DataFrame, nodes: list[F.Column]) -> DataFrame:
    """Each row's first id linked with all its ids, itself included, so that a lone id appears too."""
    rows = df.select(F.array_compact(F.array(*nodes)).alias("ids")).where(F.size("ids") > 0)
    return rows.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))


def identity_edges(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Links between all ids that share a web event or a CRM row."""
    anchor, others = web_row_nodes()
    user, sales = crm_row_nodes()
    return _row_edges(events, [anchor, *others]).unionByName(_row_edges(outcomes, [user, *sales])).distinct()


def identity_components(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per node: its component (smallest member id) and the component's size."""
    labels = connected_components(identity_edges(events, outcomes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("node_id"), F.col("label").alias("component_id"), "component_size"
    )


def component_outliers(components: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest components with their count of each kind of id.

    One shared device or test login can join thousands of people into one
    component; listing the largest ones shows where transitive matching
    would spread credit too widely.
    """
    kind = F.substring_index(F.col("node_id"), ":", 1)
    per = components.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(kind == "browser").alias("browsers"),
        F.count_if(kind == "login").alias("logins"),
        F.count_if(kind == "quote").alias("quotes"),
        F.count_if(kind == "order").alias("orders"),
    )
    return per.orderBy(F.col("nodes").desc(), F.col("component_id").asc()).limit(n)


def component_of(df: DataFrame, components: DataFrame, anchor: F.Column) -> DataFrame:
    """Attach ``component_id`` to each row through its anchor node."""
    comp = components.select(F.col("node_id").alias("__node"), "component_id")
    return df.withColumn("__node", anchor).join(comp, "__node").drop("__node")


__all__ = [
    "component_of",
    "component_outliers",
    "crm_row_nodes",
    "identity_components",
    "identity_edges",
    "web_row_nodes",
]
