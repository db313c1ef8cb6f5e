import hashlib
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import exact_dedup, queries, sharding

from .helpers import by_id, corpus

TEXTS = ["same"] * 40 + [None, "", "Same", " same", "x" * 200_000, "x" * 200_000 + "y", "x" * 200_000, "é", "é"]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_a_plain_grouping(spark, keep):
    rows = by_id(exact_dedup.duplicate_groups(corpus(spark, TEXTS), keep=keep))
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        group = [n for n, other in enumerate(TEXTS) if (other or "") == (text or "")]
        stays = min(group) if keep == "smallest" else max(group)
        row = rows[k]
        assert (row.keep_id, row.group_size, row.kept) == (stays, len(group), k == stays)
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_normalised_texts_and_repeated_ids(spark):
    docs = corpus(spark, ["A b", "a  b", "c"]).union(corpus(spark, ["A b"]))
    normal = F.regexp_replace(F.lower("text"), " +", " ")
    rows = exact_dedup.duplicate_groups(docs, normalise=normal).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (0, 0, 3, False), (0, 0, 3, True), (1, 0, 3, False), (2, 2, 1, True)
    ]


def test_empty_table(spark):
    assert exact_dedup.duplicate_groups(corpus(spark, [])).count() == 0
    assert sharding.number_slots(corpus(spark, []).withColumn("shard", F.lit(0)), "shard", "doc_id").count() == 0


def test_exact_copies_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = sorted(con.execute(queries.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, queries.exact_copies(spark, folder).collect())) == want


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(4000).select("id", *(sharding.rendezvous_shard(F.col("id"), [1.0] * n).alias(f"s{n}") for n in (7, 8)))
    rows = keys.collect()
    assert all(r.s8 in (r.s7, 7) for r in rows)
    assert 380 < sum(r.s8 == 7 for r in rows) < 620


def test_shares_follow_weights(spark):
    placed = spark.range(8000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("shard"))
    assert 0.72 < placed.where("shard = 1").count() / 8000 < 0.78
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [1.0, 0.0])


def test_slots_are_gapless(spark):
    docs = corpus(spark, [None] * 300).withColumn("shard", F.expr("if(doc_id < 200, 0, doc_id % 3)"))
    docs = docs.union(docs.where("doc_id < 5"))
    rows = sharding.number_slots(docs, "shard", "doc_id", slot="rest", buckets=16).collect()
    for shard in range(3):
        slots = sorted(r.rest for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 305
