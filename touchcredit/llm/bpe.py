"""Exact byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

An Aho-Corasick automaton over the vocabulary finds every token that occurs in
a word in one pass. The encoder walks the word taking the longest token that
may follow the previous one; a pair may stand side by side if merging their
joined text gives back just these two tokens. Where no token fits, the position
cannot be a token border, and the walk goes back one token. Every adjacent pair
being compatible, the result is what applying all merges in order would give.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .text import blocks

WORD_END = "\n"
CACHED_WORDS = 1 << 18


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {byte: chr(byte) for byte in plain}
    rest = [byte for byte in range(256) if byte not in letters]
    return letters | {byte: chr(0x100 + k) for k, byte in enumerate(rest)}


class WordEncoder(dict):
    """Token ids of a white-space-separated word, as little-endian 32-bit integers.

    Looking a word up encodes it on first use. At most CACHED_WORDS words are
    remembered, after which the memory starts afresh.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.suffix = suffix
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {tuple(map(self._mark, pair)): rank for rank, pair in enumerate(map(self._pair, spec["model"]["merges"]))}
        self.automaton = ahocorasick.Automaton()
        self.ids = {self._mark(token): number for token, number in self.vocabulary.items() if token not in self.special}
        for token in self.ids:
            self.automaton.add_word(token, (len(token) - 1, token))
        self.automaton.make_automaton()
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.compatible: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.shorter: dict[str, str] = {}
        self.encoded: dict[str, bytes] = {}

    @staticmethod
    def _pair(merge: str | list[str]) -> list[str]:
        return merge.split(" ") if isinstance(merge, str) else merge

    def _mark(self, token: str) -> str:
        ends = self.suffix and token.endswith(self.suffix) and token != self.suffix
        return token.removesuffix(self.suffix) + WORD_END if ends else token

    def _merge(self, text: str, down_to: int = 1) -> list[str]:
        """Parts of a short text by applying the merges in rank order until `down_to` are left."""
        parts = list(text)
        if parts[-1] == WORD_END:
            parts[-2:] = [parts[-2] + WORD_END]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: str) -> tuple[list, list] | None:
        """What stands at a token's left and right edge while it is being merged.

        Each edge lists (part, rank of the merge that takes the part up), from a
        single letter to the whole token. None if merging never gives the token.
        """
        if token in self.edges:
            return self.edges[token]
        if len(token.removesuffix(WORD_END)) == 1:
            out = [(token, len(self.ranks))], [(token, len(self.ranks))]
        elif self._merge(token) != [token]:
            out = None
        else:
            left, right = self._merge(token, 2)
            rank, whole = self.ranks[left, right], (token, len(self.ranks))
            out = (
                [*self._edges(left)[0][:-1], (left, rank), whole],
                [*self._edges(right)[1][:-1], (right, rank), whole],
            )
        self.edges[token] = out
        return out

    def _compatible(self, last: str, token: str) -> bool:
        """Whether no merge crosses the border between two tokens.

        Merges run in rank order, and of equal ones the leftmost first. So the
        parts that meet at the border at any time are known from the tokens'
        edges, and each such meeting is checked for an earlier merge.
        """
        before, after = self._edges(last)[1], self._edges(token)[0]
        x = y = 0
        while True:
            (left, left_up), (right, right_up) = before[x], after[y]
            rank = self.ranks.get((left, right), len(self.ranks))
            if rank < left_up and rank <= right_up and rank < len(self.ranks):
                return False
            if left_up == right_up == len(self.ranks):
                return True
            if left_up <= right_up:
                x += 1
            else:
                y += 1

    def _fits(self, last: str, token: str) -> bool:
        """Whether merging keeps `token` whole after `last` (empty at a word's start)."""
        known = self.compatible.get((last, token))
        if known is None:
            if len(self.compatible) >= 4 * CACHED_WORDS:
                self.compatible.clear()
            known = self._edges(token) is not None and (not last or self._compatible(last, token))
            self.compatible[last, token] = known
        return known

    def tokens(self, text: str) -> list[str]:
        """Tokens of one pre-tokenised part, written in byte letters and closed by WORD_END."""
        longest = [""] * len(text)
        for end, (reach, token) in self.automaton.iter(text):
            longest[end - reach] = token
        out: list[str] = []
        last, at, dead = "", 0, set()
        token = longest[0]
        while at < len(text):
            while token and (at + len(token) in dead or not self._fits(last, token)):
                token = self._shorter(token)
            if token:
                out.append(token)
                last, at = token, at + len(token)
                token = longest[at] if at < len(text) else ""
            elif out:
                dead.add(at)
                at -= len(last)
                token = self._shorter(out.pop())
                last = out[-1] if out else ""
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return out

    def _shorter(self, token: str) -> str:
        """The longest token that is a proper beginning of this one, or an empty string."""
        known = self.shorter.get(token)
        if known is None:
            known = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")
            self.shorter[token] = known
        return known

    def _encode_part(self, part: str) -> bytes:
        known = self.encoded.get(part)
        if known is None:
            if len(self.encoded) >= CACHED_WORDS:
                self.encoded.clear()
            letters = part.encode("utf-8").decode("latin-1").translate(self.letters)
            ids = [self.ids[token] for token in self.tokens(letters + (WORD_END if self.suffix else ""))]
            known = self.encoded[part] = np.asarray(ids, "<i4").tobytes()
        return known

    def __missing__(self, word: str) -> bytes:
        out = b""
        for piece in self.specials.split(word):
            if piece in self.special:
                out += self.special[piece].to_bytes(4, "little")
                continue
            folded = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            parts = [folded] if folded.isascii() and folded.isalpha() else self.parts.findall(folded)
            out += b"".join(map(self._encode_part, parts))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = out
        return out

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class OffsetTable:
    """All token texts in one byte string with their offsets; decoding gathers slices of it."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            texts[number] = name.encode("utf-8") + b" "
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts of the id lists `ids[first[d]:first[d + 1]]`, tokens parted by a space."""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends[:-1], lengths)
        borders = ends[first]
        filled = borders[1:] > borders[:-1]
        whole = np.ones(ends[-1], bool)
        whole[borders[1:][filled] - 1] = False
        borders = borders - np.concatenate([[0], np.cumsum(filled)])
        data = self.bytes[source[whole]]
        return pa.LargeStringArray.from_buffers(
            len(first) - 1, pa.py_buffer(borders.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())
        ).cast(pa.string())


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column and `ids`, an array of integers.

    `tokenizer_json` is the content of a tokenizer file whose model is a BPE with
    word ends over lower-case text. Special tokens written out in a text get
    their own ids. Null and empty texts give an empty array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        for batch in blocks(batches, "text"):
            coded = [encoder.encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            first = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(first, pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Replace each id array by its tokens' text, parted by spaces; null and empty arrays give an empty text."""
    others = [name for name in encoded.columns if name != ids_col]
    schema = ", ".join(f"`{n}` {encoded.schema[n].dataType.simpleString()}" for n in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = OffsetTable(tokenizer_json)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                lists = batch.column(ids_col)
                first = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))])
                texts = table.decode(np.asarray(lists.flatten(), np.int64), first)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), texts], [*others, text_col])

    return encoded.mapInArrow(run, f"{schema}, `{text_col}` string")


__all__ = ["OffsetTable", "WordEncoder", "decode", "encode"]
