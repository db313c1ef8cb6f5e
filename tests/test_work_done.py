"""How much the larger queries read, link and store, which results alone do not show."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from touchcredit.operators import components
from touchcredit.plans import insights as I


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_channel_reads_no_column_after_the_channel(spark):
    found = plan(I.funnel_by_first_channel(spark, data_dir("sf0.001")))
    assert "event_name" in found and "full_page_url" not in found


@pytest.fixture()
def stored_rows(monkeypatch):
    """Row counts of the tables that a component search stores."""
    counts, store = [], components.cut_lineage

    def counting(df):
        kept = store(df)
        counts.append(kept.count())
        return kept

    monkeypatch.setattr(components, "cut_lineage", counting)
    return counts


def test_settled_components_are_left_out_of_later_rounds(spark, stored_rows):
    pairs = spark.range(500).select((F.col("id") + 1000).alias("src"), (F.col("id") + 2000).alias("dst"))
    place = F.pmod(F.col("id") * 37, F.lit(101))
    chain = spark.range(100).select(place.alias("src"), F.pmod((F.col("id") + 1) * 37, F.lit(101)).alias("dst"))
    labels = {r.node: r.label for r in components.connected_components(pairs.union(chain)).collect()}
    assert labels == {k: 0 for k in range(101)} | {k + s: k + 1000 for k in range(500) for s in (1000, 2000)}
    assert sum(n > 1000 for n in stored_rows) <= 5
