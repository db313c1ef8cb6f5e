import pyarrow as pa
from pyspark.sql import functions as F

from touchcredit.llm import rows


def test_busy_keys_are_dealt_over_tasks(spark):
    data = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"))
    counts = data.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    busy = rows.busy_keys(counts, ["key"], "n")
    assert [r.key for r in busy.collect()] == [-1]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = rows.join_dealt(data, counts, ["key"], busy, ["id"]).withColumn("task", F.spark_partition_id())
        shares = joined.where("key = -1").groupBy("task").count().collect()
        assert joined.count() == 20_000
        assert len(shares) > 3 and max(r["count"] for r in shares) < 4000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_rows(spark):
    empty = spark.createDataFrame([], "key long, n long")
    busy = rows.busy_keys(empty, ["key"], "n")
    assert rows.join_dealt(empty.select("key"), empty, ["key"], busy, ["key"]).count() == 0


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    own = spark.conf.get(rows.BATCH_LIMIT, None)
    try:
        spark.conf.unset(rows.BATCH_LIMIT)
        found = [r.size for r in rows.map_batches(texts, sizes, "size long").collect()]
        assert sum(found) >= 3000 * 10_000 and max(found) < 1.1 * rows.BATCH_BYTES
        spark.conf.set(rows.BATCH_LIMIT, "256k")
        assert max(r.size for r in rows.map_batches(texts, sizes, "size long").collect()) < 1.1 * (1 << 18)
    finally:
        spark.conf.unset(rows.BATCH_LIMIT)
        if own is not None:
            spark.conf.set(rows.BATCH_LIMIT, own)
