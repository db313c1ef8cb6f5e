"""Pack tokenised documents into full training windows.

Documents are cut into whole windows and a remainder each. How remainders
combine is a non-negative least-squares problem: every way to fill a window with
up to three length classes is a column, the histogram of remainders is the
right-hand side, and the solution says how often to repeat each way. The counts
are rounded down and filled; what is left over is packed greedily, cut to close
every gap. The last tokens of a block go to windows whose lengths are powers of
two, so no window needs padding.

Packing works on blocks of a bounded number of tokens inside the tasks that
read the documents, so it needs no shuffle and its memory does not depend on
the corpus. A document is never spread over blocks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .bpe import byte_letters
from .rows import map_batches
from .text import blocks

WINDOW = 1024
CLASSES = 64
MOST_PARTS = 3
BLOCK_TOKENS = 1 << 21
BATCH_PIECES = 1 << 10
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Byte-level BPE ids as little-endian 32-bit integers, a whole text at a time.

    Texts are not cut into words to remember their ids: most distinct words of a
    large corpus are rare, and a call for each costs more than the memory saves.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): n for t, n in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@cache
def window_fillings(classes: int = CLASSES, most_parts: int = MOST_PARTS) -> np.ndarray:
    """Ways to fill a window: a row per length class, a column per combination of up to `most_parts` classes."""
    fillings = [
        np.bincount([*parts, classes - sum(parts)], minlength=classes + 1)[1:]
        for n in range(most_parts)
        for parts in combinations_with_replacement(range(1, classes + 1), n)
        if classes - sum(parts) >= max(parts, default=1)
    ]
    return np.array(fillings, dtype=float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        slope = a.T @ (b - a @ x)
        slope[free] = -np.inf
        if slope.max() <= tolerance:
            break
        free[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (best <= tolerance)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - best[low], tolerance)).min()
            x += step * (best - x)
            free &= x > tolerance
        x = best
    return x


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces of documents of the given token counts: rows (document, start, length, sequence, offset).

    Every token is in one piece; every sequence holds `window` tokens or, at the
    end of the block, a power of two.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    left: list[tuple[int, int, int]] = []
    classes = min(CLASSES, window)
    width = -(-window // classes)
    waiting: list[list[tuple[int, int, int]]] = [[] for _ in range(classes + 1)]
    for doc, n in enumerate(lengths.tolist()):
        full = n - n % window
        pieces += [(doc, at, window, sequence + k, 0) for k, at in enumerate(range(0, full, window))]
        sequence += full // window
        if n > full:
            waiting[-(-(n - full) // width)].append((doc, full, n - full))
    fillings = window_fillings(classes)
    repeats = np.floor(non_negative_least_squares(fillings, np.array([len(w) for w in waiting[1:]], float)) + 1e-6)
    planned: list[list[tuple[int, int, int]]] = []
    for filling, times in zip(fillings.T, repeats.astype(int)):
        wanted = [k + 1 for k, n in enumerate(filling.astype(int)) for _ in range(n)] if times else []
        for _ in range(times):
            if any(len(waiting[k]) < wanted.count(k) for k in wanted):
                break
            planned.append([waiting[k].pop() for k in wanted])
    for row in waiting:
        left += row
    gaps = sum(window - sum(p[2] for p in parts) for parts in planned)
    spare = sum(p[2] for p in left)
    while planned and spare < gaps:
        undone = planned.pop()
        size = sum(p[2] for p in undone)
        left += undone
        spare, gaps = spare + size, gaps - (window - size)
    left.sort(key=lambda p: p[2])
    total = spare

    def fill(offset: int, room: int) -> None:
        """Put left-over pieces into the present sequence, cutting the last to fit."""
        while room:
            doc, start, n = left.pop()
            taken = min(n, room)
            pieces.append((doc, start, taken, sequence, offset))
            if taken < n:
                left.append((doc, start + taken, n - taken))
            offset, room = offset + taken, room - taken

    for parts in planned:
        offset = 0
        for doc, start, n in parts:
            pieces.append((doc, start, n, sequence, offset))
            offset += n
        fill(offset, window - offset)
        total -= window - offset
        sequence += 1
    while total:
        size = window if total >= window else 1 << (total.bit_length() - 1)
        fill(0, size)
        total -= size
        sequence += 1
    return np.array(pieces, dtype=np.int64).reshape(-1, 5)


def pack(
    docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut and pack all documents; one row per piece.

    Columns: the id, start (the document's tokens before the piece), length, ids
    (the piece's tokens as little-endian 32-bit integers), doc_tokens (with the
    closing `end_id`), sequence_id, and offset in the sequence. Null and empty
    texts consist of `end_id` alone.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def packed(ids: list[pa.Array], coded: list[bytes], first_sequence: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(c) // 4 for c in coded])
        pieces = pack_lengths(lengths, window)
        keys = pa.concat_arrays(ids)
        for start in range(0, len(pieces), BATCH_PIECES):
            doc, begin, n, sequence, offset = pieces[start : start + BATCH_PIECES].T
            tokens = [coded[d][4 * b : 4 * (b + m)] for d, b, m in zip(doc.tolist(), begin.tolist(), n.tolist())]
            columns = [keys.take(pa.array(doc)), *map(pa.array, (begin, n)), pa.array(tokens, pa.binary())]
            columns += map(pa.array, (lengths[doc], sequence + first_sequence, offset))
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_json)
        first_sequence = TaskContext.get().partitionId() << 40
        ids: list[pa.Array] = []
        coded: list[bytes] = []
        size = 0
        for batch in blocks(batches, "text"):
            ids.append(batch.column("id"))
            coded += [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            size += sum(map(len, coded[-batch.num_rows :])) // 4
            if size >= BLOCK_TOKENS:
                yield from packed(ids, coded, first_sequence)
                first_sequence += size
                ids, coded, size = [], [], 0
        if coded:
            yield from packed(ids, coded, first_sequence)

    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return map_batches(rows, run, schema).withColumnRenamed("id", id_col)
