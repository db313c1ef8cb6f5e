"""Connected components of a graph given as a table of edges.

Every node points to the smallest among itself and its neighbours, and follows
the pointers to their end. Nodes with the same end become one, and only edges
between different ends are left for the next round, which has at most half the
nodes. Each round's tables are checkpointed, so a lost executor replays one
round and not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage


def _ends(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the links: label is where its pointers end."""
    both = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("near")), F.struct(F.col("dst").alias("node"), F.col("src").alias("near")))
    pointers = links.select(F.inline(both)).groupBy("node").agg(F.min("near").alias("near"))
    labels = cut_lineage(pointers.select("node", F.least("node", "near").alias("label")))
    while True:
        further = labels.where("node != label").select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(
            labels.select("node", "label")
            .join(further, "label", "left")
            .select("node", F.coalesce("next", "label").alias("label"), F.col("next").isNotNull().alias("moved"))
        )
        if labels.where("moved").isEmpty():
            return labels.select("node", "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the edges ``(src, dst)``: label is the component's smallest node.

    Edges count in both directions and may repeat; an edge from a node to itself
    makes the node appear.
    """
    links = cut_lineage(edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    rounds = []
    while not rounds or not links.isEmpty():
        labels = _ends(links)
        rounds.append(labels)
        high = labels.select(F.col("node").alias("dst"), F.col("label").alias("high"))
        low = labels.select(F.col("node").alias("src"), F.col("label").alias("low"))
        open_links = links.where("src != dst").join(high, "dst").where("src != high").join(low, "src").where("low != high")
        links = cut_lineage(open_links.select(F.least("low", "high").alias("src"), F.greatest("low", "high").alias("dst")).distinct())
    found = rounds.pop()
    while rounds:
        last = found.select(F.col("node").alias("label"), F.col("label").alias("last"))
        found = cut_lineage(rounds.pop().join(last, "label", "left").select("node", F.coalesce("last", "label").alias("label")))
    return found
