"""Near-duplicate groups by SuperMinHash, banding, exact verification and union-find.

SuperMinHash gives every shingle a random permutation of ranks over the
signature's slots. A slot's value is the smallest rank that falls on it, so the
slots are negatively correlated and estimate similarity with less variance than
independent hashes; and once every slot has a value below the next rank, later
ranks cannot matter and the work stops.

Documents with equal shingle sets are one from the start. Signatures are cut
into bands, and documents that share a band are gathered into clusters. Within
a cluster full shingle sets are compared. Only documents outside the largest
group found so far need comparing with all others, so a large group of copies
costs little more than one pass over it. A cluster too large for one task is
cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.store import cut_lineage
from .rows import map_batches, with_possible
from .text import blocks, mix, sequence_codes, words

BANDS = 42
BAND_SLOTS = 6
BLOCK_SHINGLES = 1 << 20
GROUPED_SHINGLES = 1 << 12


def super_min_hash(shingles: np.ndarray, owners: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """Signatures of documents 0 to n_docs - 1, each with at least one shingle; `owners` has a shingle's document."""
    signature = np.full(n_docs * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = first = None
    for rank in range(slots):
        drawn = mix(shingles + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank)) >> np.uint64(32)).astype(np.int64) + rank
        if rank == 0:
            slot = first = pick
        else:
            rows = np.arange(len(shingles))
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.int16), (len(shingles), 1))
                order[rows, first] = 0
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        np.minimum.at(signature, owners * slots + slot, (drawn >> np.uint64(32)) + np.uint64(rank << 32))
        open_docs = signature.reshape(n_docs, slots).max(axis=1) >= np.uint64((rank + 1) << 32)
        if not open_docs.any():
            break
        stay = open_docs[owners]
        if not stay.all():
            shingles, owners, first = shingles[stay], owners[stay], first[stay]
            order = None if order is None else order[stay]
    return signature.reshape(n_docs, slots)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text its distinct runs of `size` words, case folded; a shorter text is one run; no words, none."""
    found = words(texts, fold_case=True)
    codes = sequence_codes(found.codes, size)
    sets = []
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(codes[start : end - size + 1]))
        else:
            sets.append(sequence_codes(found.codes[start:end], end - start) if end > start else codes[:0])
    return sets


def _signed(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of non-empty shingle sets, small sets being hashed together."""
    slots = BANDS * BAND_SLOTS
    signatures = np.empty((len(sets), slots), np.uint64)
    start = 0
    while start < len(sets):
        end, size = start + 1, len(sets[start])
        while end < len(sets) and size + len(sets[end]) <= GROUPED_SHINGLES:
            size += len(sets[end])
            end += 1
        group = sets[start:end]
        owners = np.repeat(np.arange(end - start), [len(s) for s in group])
        signatures[start:end] = super_min_hash(np.concatenate(group), owners, end - start, slots)
        start = end
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for slot in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(3) + signatures[:, slot::BAND_SLOTS] + np.arange(BANDS, dtype=np.uint64))
    return keys.view(np.int64)


def _signatures(texts: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            filled = [k for k, s in enumerate(sets) if len(s)]
            prints = np.zeros((2, len(sets)), np.uint64)
            for k in filled:
                prints[:, k] = sets[k].sum(), mix(sets[k]).sum()
            keys = np.zeros((len(sets), BANDS), np.int64)
            if filled:
                keys[filled] = _signed([sets[k] for k in filled])
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))
            columns = [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, prints.view(np.int64)), bands]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "print_a", "print_b", "bands"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, run, f"id {kind}, n_shingles long, print_a long, print_b long, bands array<long>")


def link_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set the position of the first set it is linked with, through any chain of links.

    Two sets are linked if their intersection is at least `percent` hundredths
    of their union.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    label, compared = np.arange(len(sets)), np.zeros(len(sets), bool)
    while True:
        largest = np.bincount(label).argmax()
        rest = np.flatnonzero((label != largest) & ~compared)
        if not len(rest):
            return label
        one = rest[0]
        member = np.zeros(tokens.max() + 1, np.int64)
        member[tokens[starts[one] : starts[one + 1]]] = 1
        common = np.add.reduceat(member[tokens], starts[:-1])
        linked = 100 * common >= percent * (sizes + sizes[one] - common)
        compared[one] = True
        joined = np.unique(label[linked])
        label[np.isin(label, joined)] = joined[0]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: the id, n_shingles, component_id and kept.

    component_id is the smallest id that links lead to; the document of that id
    is kept. Null texts and texts without words have no shingles and no links.
    Ids are expected to be unique.
    """
    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    signed = cut_lineage(_signatures(texts, shingle_words))
    sets = ["n_shingles", "print_a", "print_b"]
    distinct = signed.where("n_shingles > 0").groupBy(*sets).agg(F.min("id").alias("set_id"), F.first("bands").alias("bands"))
    banded = distinct.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("src"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A document's bands lead to up to BANDS first documents. Linking these with each other, which
    # all members of a large group do alike, leaves one link per document.
    firsts = banded.join(shared, "band").groupBy("set_id").agg(F.collect_set("src").alias("firsts"))
    clusters = connected_components(
        firsts.select(F.array_min("firsts").alias("src"), F.explode(F.array_append("firsts", F.col("set_id"))).alias("dst"))
    )
    kind = texts.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        label = link_labels(shingle_sets(group.column("text").combine_chunks(), shingle_words), percent)
        ids = group.column("id")
        return pa.table({"src": ids.take(pa.array(label)), "dst": ids})

    members = clusters.join(signed.select(F.col("id").alias("node"), "n_shingles"), "node")
    parts = members.groupBy("label").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    placed = cut_lineage(members.join(parts, "label").select(F.col("node").alias("id"), "label", part.alias("part"), others))
    links = cut_lineage(
        placed.join(with_possible(texts, "id", placed).where("possible"), "id")
        .select("id", "text", "label", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .groupBy("label", "low", "high")
        .applyInArrow(compare, f"src {kind}, dst {kind}")
    )
    linked = connected_components(links).select(F.col("node").alias("set_id"), F.col("label").alias("linked_id"))
    component = distinct.select(*sets, "set_id").join(linked, "set_id", "left").select(*sets, F.coalesce("linked_id", "set_id").alias("component"))
    return (
        signed.select("id", *sets)
        .join(component, sets, "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
