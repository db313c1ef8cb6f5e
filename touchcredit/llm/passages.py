"""Passages that occur more than once in a corpus, found by counting windows of words.

Equal windows have equal fingerprints, so a repeat is a fingerprint that is
counted twice. Most windows are ruled out before that: of every window one short
run of words is chosen as its label, by content alone, so that equal windows
choose alike. Only windows whose label occurs at two places can be repeats. The
ones whose first fingerprint repeats get a second one, and both must agree: 96
bits, so that a false pair is unlikely even among 10^14 windows.

This is no suffix tree, which would have to send the words after every position
of the corpus; a window is sent as one number. Windows are counted with partial
sums, and those of a passage that stands almost everywhere are dealt over several
tasks. What passes from one count to the next is a bit filter of fixed size: a
large corpus fills it and lets more windows through, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .rows import busy_keys, column_types, join_dealt, map_batches, put_back, set_apart, stored, with_possible
from .text import Words, blocks, mix, sequence_codes, words

WINDOW = 50
LABEL_WORDS = 8
FILTER_LONGS = 1 << 20
SECOND_SEED = np.uint64(0x632BE59BD9B4E019)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach, least = 1, values
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - reach : width - reach + n])


def _windows(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, and position and code of the label, of each window that lies in one document."""
    n = len(found.codes) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    short = min(LABEL_WORDS, window)
    labels = sequence_codes(found.codes, short)
    bits = np.uint64(len(labels).bit_length())
    placed = ((labels >> bits) << bits) | np.arange(len(labels), dtype=np.uint64)
    chosen = (_sliding_minimum(placed, window - short + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    doc = np.repeat(np.arange(len(found.first) - 1), found.counts())
    starts = np.flatnonzero(doc[:n] == doc[window - 1 :])
    return starts, chosen[starts], labels[chosen[starts]].view(np.int64)


def _repeated(codes: DataFrame) -> np.ndarray:
    """Bit filter of the values of `code` that occur twice or more."""
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(code, 58) as int))")
    rows = (
        counts.where("n > 1")
        .groupBy(F.pmod("code", F.lit(FILTER_LONGS)).alias("at"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )
    held = np.zeros(FILTER_LONGS, np.uint64)
    held[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return held


def _among(codes: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which codes a bit filter may hold."""
    bits = held[codes % FILTER_LONGS] >> (codes.view(np.uint64) >> np.uint64(58))
    return (bits & np.uint64(1)).astype(bool)


def repeated_windows(
    docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", code_bits: int = 64
) -> DataFrame:
    """Per document with any, the word positions at which a repeated window starts: the id and `starts`.

    A window is `window` consecutive words of one document; it is repeated if the
    same words in the same order also start anywhere else, in any document. Null
    texts and those with fewer words have no windows. Ids must be unique: rows that
    repeat one would mix their positions. `code_bits` cuts the first fingerprint,
    which costs time but changes no result.
    """
    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    cut = np.uint64(64 - code_bits)

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            _, places, codes = _windows(words(batch.column("text")), window)
            new = np.ones(len(places), bool)
            new[1:] = places[1:] != places[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(codes[new])], ["code"])

    shared = _repeated(map_batches(texts.select("text"), labels, "code long"))

    def coded(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Windows whose label is shared: where they start, and their first fingerprint."""
        found = words(texts)
        starts, _, codes = _windows(found, window)
        starts = starts[_among(codes, shared)]
        return found, starts, (sequence_codes(found.codes, window)[starts] << cut).view(np.int64)

    def first_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(coded(batch.column("text"))[2])], ["code"])

    counted = _repeated(map_batches(texts.select("text"), first_codes, "code long"))

    def both_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found, starts, codes = coded(batch.column("text"))
            kept = _among(codes, counted)
            starts, codes = starts[kept], codes[kept]
            second = (sequence_codes(mix(found.codes ^ SECOND_SEED), window)[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            doc = np.searchsorted(found.first, starts, side="right") - 1
            ids = batch.column("id").take(pa.array(doc))
            columns = [ids, pa.array((starts - found.first[doc]).astype(np.int32)), pa.array(codes), pa.array(second)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "code", "second"])

    kind, keys = texts.schema["id"].dataType.simpleString(), ["code", "second"]
    # Windows are many and quickly made, so they are made again for the join rather than stored.
    windows = map_batches(texts, both_codes, f"id {kind}, start int, code long, second int")
    counts = stored(windows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    found = join_dealt(windows, counts.select(*keys), keys, busy_keys(counts, keys, "n"), ["id", "start"])
    return cut_lineage(found.groupBy(F.col("id").alias(id_col)).agg(F.collect_list("start").alias("starts")))


def without_passages(
    docs: DataFrame, repeats: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", one_space: bool = False
) -> DataFrame:
    """Take every word that a repeated window covers out of its text; adds n_words and n_removed.

    The rest of a text keeps its white space, or with `one_space` is its words
    parted by single spaces. Null texts stay null, or with `one_space` are empty.
    """
    found = repeats.select(F.col(id_col).alias("id"), "starts")
    rows = set_apart(docs, id=id_col, text=text_col)
    asked = with_possible(rows, "id", found)
    whole = asked.where("not possible").withColumn("starts", F.lit(None).cast("array<int>"))
    marked = whole.unionByName(asked.where("possible").join(found, "id", "left")).select("id", "text", "rest", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts, starts = batch.column("text"), batch.column("starts")
            found = words(texts)
            begun = np.asarray(starts.flatten(), np.int64)
            begun = begun + np.repeat(found.first[:-1], np.asarray(starts.value_lengths().fill_null(0), np.int64))
            change = np.zeros(len(found.codes) + 1, np.int64)
            np.add.at(change, begun, 1)
            np.add.at(change, begun + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.concatenate([[0], np.cumsum(gone)])[found.first]
            kept = _kept_text(texts, found, gone, one_space)
            columns = [batch.column("id"), kept, batch.column("rest"), pa.array(found.counts()), pa.array(np.diff(removed))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "rest", "n_words", "n_removed"])

    cut = map_batches(marked, run, f"{column_types(rows)}, n_words long, n_removed long")
    return put_back(cut, docs, {"n_words": "n_words", "n_removed": "n_removed"}, id=id_col, text=text_col)


def _kept_text(texts: pa.Array, found: Words, gone: np.ndarray, one_space: bool) -> pa.Array:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    data, change = found.data, np.zeros(len(found.data) + 1, np.int64)
    if one_space:
        stay = np.flatnonzero(~gone)
        np.add.at(change, found.starts[stay], 1)
        np.add.at(change, found.ends[stay], -1)
        mask = np.cumsum(change[:-1]) > 0
        doc = np.searchsorted(found.first, stay, side="right") - 1
        later = np.zeros(len(stay), bool)
        later[1:] = doc[1:] == doc[:-1]
        parting = found.starts[stay[later]] - 1
        data = data.copy()
        data[parting], mask[parting] = 0x20, True
    else:
        doc = np.searchsorted(found.first, np.arange(len(gone)), side="right") - 1
        until = offsets[doc + 1]
        until[:-1] = np.minimum(until[:-1], found.starts[1:])
        np.add.at(change, found.starts[gone], 1)
        np.add.at(change, until[gone], -1)
        mask = np.cumsum(change[:-1]) == 0
    kept = np.concatenate([[0], np.cumsum(mask)])[offsets].astype(np.int32)
    out = pa.StringArray.from_buffers(len(texts), pa.py_buffer(kept.tobytes()), pa.py_buffer(data[mask].tobytes()))
    return out if one_space or not texts.null_count else pc.if_else(texts.is_null(), pa.scalar(None, pa.string()), out)
