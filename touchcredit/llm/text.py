"""Word and n-gram fingerprints of whole Arrow text columns, computed with numpy.

A text column is one run of UTF-8 bytes with document offsets. Words are the
runs between ASCII white space (space and 0x09 to 0x0D); a word's fingerprint
is a polynomial over its bytes modulo 2^64, taken from running sums, so a whole
block of documents costs a few vector operations and no Python per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = _BYTE_CODES[LOWER]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def take(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x5851F42D4C957F2D)
_WORD_POWERS = _Powers(0xD1342543DE82EF95)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and each document's offsets in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text; a longer text stands alone."""
    for batch in batches:
        _, offsets = column_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of a block: byte spans, and `first[d]:first[d + 1]` as those of document d."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split a text column into words and fingerprint each; fold_case reads A-Z as a-z."""
    data, offsets = column_bytes(texts)
    inside = ~SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _BYTE_POWERS.take(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if fold_case else _BYTE_CODES)[data] * up[: len(data)], out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), codes)


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of `length` consecutive words of a block.

    Runs may cross documents; callers keep the starts that stay inside one.
    """
    if len(codes) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS.take(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(codes) - length + 1])
