"""Pack whole documents into as few training windows as possible, by minimum bin slack.

Every window starts with the longest piece that is left. Which lengths fill the
rest of it best is a subset-sum problem: a bit set holds all sums that the
available lengths can reach, longest first, and its highest bit is the fullest
combination. That combination is taken out and the next window begins.

Only lengths matter for this, so the plan is made from a histogram with one entry
per length, whatever the size of the corpus, and a combination is repeated for as
long as its lengths last. Spark then numbers the pieces of each length and looks
up the places that the plan holds for them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .packing import WINDOW, ByteEncoder
from .rows import stored
from .text import blocks

SHARES_PER_TASK = 4
#: Perfect fits use up the short pieces early; a little slack keeps some for the last windows.
ALLOWED_SLACK = (1, 2, 4, 8, 16, 32, 64, 0)


def fullest(counts: Mapping[int, int], room: int, slack: int = 0) -> dict[int, int]:
    """How often to take which length so that their sum comes closest to `room` from below.

    Lengths are tried from the longest down, until a sum leaves `slack` or less.
    That saves short pieces for later gaps.
    """
    full, reach, layers = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        if reach >> max(room - slack, 0):
            break
        layers.append((length, reach))
        shifted = reach
        for _ in range(min(counts[length], room // length)):
            shifted = shifted << length & full
            if not shifted:
                break
            reach |= shifted
    taken, total = {}, reach.bit_length() - 1
    for length, before in reversed(layers):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def fill_windows(counts: Mapping[int, int], window: int, slack: int = 0) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths that use up all pieces, each with the number of windows it is repeated in."""
    left = {length: n for length, n in counts.items() if n}
    combinations = []
    while left:
        longest = max(left)
        others = {length: n - (length == longest) for length, n in left.items()}
        taken = fullest(others, window - longest, slack)
        taken[longest] = taken.get(longest, 0) + 1
        times = min(left[length] // n for length, n in taken.items())
        combinations.append((taken, times))
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return combinations


def plan(counts: Mapping[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """The best of several fillings that allow each window more or less slack."""
    least = -(-sum(length * n for length, n in counts.items()) // window)
    best: list[tuple[dict[int, int], int]] = []
    fewest = None
    for slack in ALLOWED_SLACK:
        combinations = fill_windows(counts, window, slack)
        windows = sum(times for _, times in combinations)
        if fewest is None or windows < fewest:
            best, fewest = combinations, windows
        if fewest == least:
            break
    return best


def _places(combinations: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go by their number within their length: rows (length, first, last, per window, sequence, offset)."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for taken, times in combinations:
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            first = used.get(length, 0)
            used[length] = first + n * times
            rows.append((length, first, used[length] - 1, n, sequence, offset))
            offset += n * length
        sequence += times
    return rows


def _pieces(docs: DataFrame, tokenizer_json: str, window: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token ids of every document, cut from the end into whole windows; `own` numbers the pieces that fill one."""
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_json)
        own = -1 - (TaskContext.get().partitionId() << 40)
        for batch in blocks(batches, "text"):
            coded = [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            rows = []
            for doc, ids in enumerate(coded):
                size = len(ids) // 4
                cuts = [0, *range(size % window or window, size + 1, window)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    full = stop - start == window
                    rows.append((doc, piece, start, stop - start, ids[4 * start : 4 * stop], own if full else None))
                    own -= full
            doc, piece, start, length, ids, numbers = zip(*rows)
            columns = [batch.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), *map(pa.array, (start, length))]
            columns += [pa.array(ids, pa.binary()), pa.array(numbers, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids", "own"])

    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary, own long")


def pack_whole(
    docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents with only those longer than a window cut; one row per piece.

    Columns: the id, piece (from 0), start (the document's tokens before the piece),
    length, ids (little-endian 32-bit integers), sequence_id, and offset in the
    sequence. Of a cut document the first piece may be shorter than a window. Null
    and empty texts consist of `end_id` alone. Pieces that fill a window by
    themselves have negative sequence numbers. Rows that repeat an id are packed
    like any others.
    """
    pieces = stored(_pieces(docs, tokenizer_json, window, end_id, id_col, text_col))
    spark = docs.sparkSession
    short = pieces.where("own is null")
    counts = {r["length"]: r["n"] for r in short.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = SHARES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = sum(counts.values())
    dealt = spark.createDataFrame([(length, 1 + n * shares // total) for length, n in counts.items()], "length long, parts long")
    places = spark.createDataFrame(_places(plan(counts, window)), "size long, first long, last long, per long, sequence long, place long")

    # A common length is numbered in several parts; there are `shares` more of them than lengths at most.
    spread = short.join(F.broadcast(dealt), "length").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    sizes = spread.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    order = Window.partitionBy("length", "part").orderBy("id", F.crc32("ids"))
    numbered = spread.withColumn("number", F.row_number().over(order) - 1).join(F.broadcast(shifts), ["length", "part"])
    number = F.col("shift") + F.col("number")
    here = (F.col("length") == F.col("size")) & number.between(F.col("first"), F.col("last"))
    nth = number - F.col("first")
    packed = numbered.join(F.broadcast(places), here).select(
        "id", "piece", "start", "length", "ids",
        (F.col("sequence") + F.floor(nth / F.col("per"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("per") * F.col("length")).alias("offset"),
    )
    alone = pieces.where("own is not null").select("id", "piece", "start", "length", "ids", F.col("own").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone).withColumnRenamed("id", id_col)
