"""Approximate nearest neighbours by cross-polytope hashing.

A fast Hadamard pseudo-rotation turns a unit vector at random; its hash is the
signed axis it then lies nearest to. Each table has a rotation of its own. A
query looks into several buckets per table, those of the axes it lies nearest
to, and every candidate found there is ranked by its exact cosine. A query whose
buckets hold too few vectors for a full result is compared with all of them.

Of equal vectors only as many as a result can hold are indexed, those of the
smallest ids, and equal queries are searched once. Buckets above a task's size
are cut into blocks, so no task holds more than one block of rows and one of
queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

TABLES = 8
PROBES = 14
BLOCK_ROWS = 1 << 16
SEED = 7


@cache
def _signs(table: int, size: int) -> np.ndarray:
    return np.random.default_rng([SEED, table, size]).choice([-1.0, 1.0], (3, size))


def pseudo_rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, in a power of two of dimensions."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for signs in _signs(table, size):
        turned *= signs
        half = 1
        while half < size:
            pairs = turned.reshape(len(vectors), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """Per vector the `count` signed axes nearest to it: 2a for axis a, 2a + 1 for its opposite."""
    turned = pseudo_rotate(vectors, table)
    axes = np.stack([turned, -turned], axis=2).reshape(len(vectors), -1)
    return np.argsort(-axes, axis=1, kind="stable")[:, :count]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def _bucketed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row per vector, table and bucket looked into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("vector").value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                for start in range(0, part.num_rows, 2048):
                    piece = part.slice(start, 2048)
                    vectors = _matrix(piece.column("vector"))
                    for table in range(tables):
                        axes = nearest_axes(vectors, table, probes)
                        keys = (int(length) * tables + table) * (1 << 20) + axes
                        chosen = piece.take(pa.array(np.repeat(np.arange(len(axes)), axes.shape[1])))
                        yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(keys.ravel())], ["id", "vector", "bucket"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{kinds}, bucket long")


def _in_blocks(rows: DataFrame, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
    """Deal a bucket's rows over its `own` blocks, each repeated for every block of the other side."""
    mine = F.pmod(F.xxhash64("id"), own).cast("int").alias(names[0])
    theirs = F.explode(F.sequence(F.lit(0), other.cast("int") - 1)).alias(names[1])
    return rows.select("bucket", "id", "vector", mine, theirs)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 5,
    tables: int = TABLES,
    probes: int = PROBES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The nearest other vectors of every row that `is_query` selects, by cosine.

    Columns: query_id, rank from 1, the neighbour's id, and score. Ties go to the
    smaller id. Vectors that are null, zero, or hold a null or non-finite number
    take no part; vectors are only compared with others of their length. A query
    gets fewer neighbours than asked for only if no more exist.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where(
        finite & F.exists(value, lambda x: x != 0)
    )
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = valid.select("id", "vector", copy.alias("copy")).where(F.col("copy") <= neighbours + 1).drop("copy")
    asked = valid.where("asks").select("id", "vector")
    searched = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")

    def rank(rows: pa.Table, questions: pa.Table) -> pa.Table:
        if not rows.num_rows or not questions.num_rows:
            return pa.table({"query": questions.column("id")[:0], "id": rows.column("id")[:0], "score": pa.array([], pa.float64())})
        here, asked = _matrix(rows.column("vector")), _matrix(questions.column("vector"))
        lengths = np.sqrt(np.square(here).sum(axis=1))
        units = here / lengths[:, None]
        found = []
        for k, query in enumerate(asked):
            rough = units @ query
            least = np.partition(rough, -neighbours - 1)[-neighbours - 1] if len(rough) > neighbours + 1 else -np.inf
            near = np.flatnonzero(rough >= least - 1e-9 * np.abs(query).max())
            score = (here[near] * query).sum(axis=1) / (lengths[near] * np.sqrt(np.square(query).sum()))
            found.append((np.full(len(near), k), near, score))
        query, near, score = map(np.concatenate, zip(*found))
        return pa.table({"query": questions.column("id").take(pa.array(query)), "id": rows.column("id").take(pa.array(near)), "score": score})

    kind = valid.schema["id"].dataType.simpleString()
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    keys = ["bucket", "row_block", "query_block"]

    def search(rows: DataFrame, questions: DataFrame) -> DataFrame:
        """The best rows that share a bucket with each question, itself among them."""
        blocks = lambda side, name: side.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
        # A row per bucket; sent to all tasks, so that a bucket of many rows need not meet in one.
        sizes = F.broadcast(blocks(rows, "row_blocks").join(blocks(questions, "query_blocks"), "bucket"))
        left = _in_blocks(rows.join(sizes, "bucket"), F.col("row_blocks"), F.col("query_blocks"), ("row_block", "query_block"))
        right = _in_blocks(questions.join(sizes, "bucket"), F.col("query_blocks"), F.col("row_blocks"), ("query_block", "row_block"))
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(rank, f"query {kind}, id {kind}, score double")
        return found.dropDuplicates(["query", "id"]).withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1)

    top = cut_lineage(search(_bucketed(indexed, tables, 1), _bucketed(searched, tables, probes)))
    # Every question finds itself or its copies, so none is missing here.
    short = top.groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= neighbours)
    if not short.isEmpty():
        # The aliases tell the two sides' columns apart.
        in_one = lambda side: side.select(F.col("id").alias("id"), F.col("vector").alias("vector"), F.size("vector").cast("long").alias("bucket"))
        again = searched.join(short, F.col("id") == F.col("query"), "left_semi")
        top = top.join(short, "query", "left_anti").unionByName(search(in_one(indexed), in_one(again)))
    same = asked.join(searched.select(F.col("id").alias("query"), "vector"), "vector").select(F.col("id").alias("query_id"), "query")
    final = Window.partitionBy("query_id").orderBy("place")
    return (
        same.join(top, "query")
        .where("id != query_id")
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
