"""Rearrange documents so that a left-to-right model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix. A sentinel goes
before each part, and neighbouring blocks change places inside the text's own byte
array: reversing each of two blocks and then both together swaps them. The same
rotation the other way, less the sentinels, gives the text back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import column_types, put_back, set_apart
from .text import blocks, column_bytes

#: A sentinel can't arise where a text meets one, since "<" only opens them.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
LETTER = np.zeros(256, bool)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1] = True


def swap_blocks(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange data[start:middle] and data[middle:end] in place by three reversals."""
    for first, last in ((start, middle), (middle, end), (start, end)):
        data[first:last] = data[first:last][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text, cut at two byte positions, as prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    data = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = sentinel
    middle, suffix = len(PREFIX) + first, len(PREFIX + MIDDLE) + second
    swap_blocks(data, middle if form == "psm" else 0, suffix, len(data))
    return data


def put_in_order(output: bytes, form: str) -> bytes:
    """The text from which `rearrange` made the output; plain output is the text."""
    if form == "plain":
        return output
    data = bytearray(output)
    moved = data.index(MIDDLE if form == "psm" else PREFIX)
    swap_blocks(data, data.index(SUFFIX), moved, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at : at + len(sentinel)]
    return bytes(data)


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the units of a block's texts begin: runs of ASCII letters, and single other characters."""
    letter = LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = True
    return np.flatnonzero(begins)


def for_infilling(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange the texts; adds n_units, form, prefix_chars and middle_chars.

    Cuts fall between units: runs of ASCII letters, or single other characters. All
    choices follow from the seed and the document's id, so they never change with
    the order of rows. Of the texts, `plain_percent` stay as they are (form plain)
    with null as prefix_chars and middle_chars; so do empty texts and those that hold
    a sentinel. Of the rest, `spm_percent` take the form spm, the others psm. Null
    texts become empty; a null id counts as an empty one.
    """
    rows = set_apart(docs, id=id_col, text=text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)]
    added = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, offsets = column_bytes(batch.column("text"))
            starts = _unit_starts(data, offsets)
            first = np.searchsorted(starts, offsets)
            units = np.diff(first)
            h0, h1, h2, h3 = (batch.column(f"h{k}").to_numpy() for k in range(4))
            cuts = np.sort(np.stack([h0 % (units + 1), h1 % (units + 1)]), axis=0)
            places = np.append(starts, len(data))[first[:-1] + cuts]
            places = np.where(cuts == units, offsets[1:], places)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            prefix, middle = chars[places[0]] - chars[offsets[:-1]], chars[places[1]] - chars[places[0]]
            texts, forms = [], []
            for k in range(batch.num_rows):
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                plain = not text or h2[k] % 100 >= 100 - plain_percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE))
                forms.append("plain" if plain else "spm" if h3[k] % 100 < spm_percent else "psm")
                texts.append(text if plain else bytes(rearrange(text, *(places[:, k] - offsets[k]).tolist(), forms[-1])))
            plain = np.array(forms) == "plain"
            counts = [pa.array(v.astype(np.int64), mask=plain) for v in (prefix, middle)]
            columns = [batch.column("id"), pa.array(texts, pa.binary()).cast(pa.string()), batch.column("rest")]
            columns += [pa.array(units.astype(np.int64)), pa.array(forms), *counts]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "rest", *added])

    schema = ", ".join([column_types(rows), *(f"{name} {kind}" for name, kind in added.items())])
    cut = rows.select("*", *draws).mapInArrow(run, schema)
    return put_back(cut, docs, {name: name for name in added}, id=id_col, text=text_col)


def restored(docs: DataFrame, text_col: str = "text", form_col: str = "form", output: str = "restored") -> DataFrame:
    """Add the original text of rearranged documents, from their text and form alone.

    A null text gives null, and so does a null form.
    """
    rows = set_apart(docs, text=text_col, form=form_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            forms = batch.column("form").to_pylist()
            back = [None if t is None or f is None else put_in_order(t, f) for t, f in zip(texts, forms)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(back, pa.binary()).cast(pa.string())], [*batch.schema.names, "back"])

    told = rows.mapInArrow(run, f"{column_types(rows)}, back string")
    return put_back(told, docs, {"back": output}, text=text_col, form=form_col)
