"""Packing token sequences into windows of fixed length with little padding.

Documents arrive one after the other. One longer than a window fills whole
windows of its own first; what is left goes where it evens out the open windows
best: an array counts the open windows at each fill level, and the document
joins the level (or opens a new window) that leaves the smallest sum of the
squared counts. Levels that many windows share are used up, so few stay open.

Each task packs its own partition and keeps only its open windows in memory.
At the end of a partition, or when too many are open, the emptiest windows are
cut up to fill the fullest; the one rest is cut at powers of two, whose lengths
need no padding. Every token of every document lies in exactly one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendscope.llm.frames import column
from spendscope.llm.words import word_blocks

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
# A sequence id is the partition in the high bits and the window's number in the low ones.
WINDOW_BITS = 33
# Remembered words per Python worker, and the longest word worth remembering.
MEMO_ENTRIES, MEMO_BYTES = 800_000, 40
OUTPUT_BYTES = 8 << 20


class WordTokens:
    """Token ids of texts, for lower-case vocabularies that drop white space and merge within words only.

    Each word is encoded once and remembered; new words go to the tokenizer together.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[bytes]) -> None:
        # A comma or full stop after a letter is always a token sequence of its own.
        ended = {w for w in words if w[-1:] in (b",", b".") and w[-2:-1].isalpha()}
        parts = {w[:-1] for w in ended} | ({b",", b"."} if ended else set())
        plain = list((words - ended | parts).difference(self.known))
        self.known.update(zip(plain, self._encode(plain), strict=True))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)

    def encode(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        if any(s in text.lower() for s in self.special):
            return self._encode([text])[0]
        ids = []
        for words in word_blocks(text):
            if len(self.known) > MEMO_ENTRIES:
                self.known.clear()
            if new := set(words).difference(self.known):
                self._learn(new)
            ids += map(self.known.__getitem__, words)
            for word in new:
                if len(word) > MEMO_BYTES:
                    self.known.pop(word, None)
                    self.known.pop(word[:-1], None)
        return b"".join(ids)


@lru_cache(maxsize=2)
def _word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


class Piece:
    """Part of a document: where it starts in it, and its ids (four bytes each)."""

    __slots__ = ("doc", "doc_tokens", "ids", "start")

    def __init__(self, doc: int | None, doc_tokens: int, start: int, ids: bytes):
        self.doc, self.doc_tokens, self.start, self.ids = doc, doc_tokens, start, ids

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc, self.doc_tokens, self.start, self.ids[: 4 * at]),
            Piece(self.doc, self.doc_tokens, self.start + at, self.ids[4 * at :]),
        )


class LevelPacker:
    """Places pieces by the sum-of-squares rule; ``add`` and ``finish`` yield complete windows."""

    def __init__(self, window: int, max_open: int):
        self.window, self.max_open, self.n_open = window, max_open, 0
        # Twice the number of open windows at each level, plus one; 0 at the full level, which costs nothing.
        self.weight = np.ones(window + 1, np.int64)
        self.weight[window] = 0
        self.open: dict[int, list[list[Piece]]] = {}

    def _level(self, size: int) -> int:
        """The level to add ``size`` tokens to; 0 opens a window."""
        here, there = self.weight[1 : self.window - size + 1], self.weight[size + 1 :]
        if not len(here):
            return 0
        change = np.where(here > 1, there - here + 2, np.iinfo(np.int64).max)
        best = len(change) - 1 - int(change[::-1].argmin())  # of equals, the fullest
        return best + 1 if change[best] <= self.weight[size] else 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.window:
            whole, piece = piece.cut(self.window)
            yield [whole]
        if not len(piece):
            return
        level = self._level(len(piece))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.weight[level] -= 2
            self.n_open -= 1
        pieces.append(piece)
        level += len(piece)
        if level == self.window:
            yield pieces
            return
        self._keep(level, pieces)
        if self.n_open > self.max_open:
            yield from self._merge_open()

    def _keep(self, level: int, pieces: list[Piece]) -> None:
        self.open.setdefault(level, []).append(pieces)
        self.weight[level] += 2
        self.n_open += 1

    def _merge_open(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with what lies in the emptiest; one window at most stays open."""
        by_level = [(level, pieces) for level in sorted(self.open) for pieces in self.open[level]]
        self.open.clear()
        self.weight[: self.window] = 1
        self.n_open = 0
        emptiest = len(by_level) - sum(level for level, _ in by_level) // self.window  # the others can be filled
        donors = [p for _, pieces in by_level[:emptiest] for p in pieces]
        for level, pieces in reversed(by_level[emptiest:]):
            while level < self.window:
                piece = donors.pop()
                if len(piece) > self.window - level:
                    piece, rest = piece.cut(self.window - level)
                    donors.append(rest)
                pieces.append(piece)
                level += len(piece)
            yield pieces
        if donors:
            self._keep(sum(map(len, donors)), donors)

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._merge_open()
        rest = [p for windows in self.open.values() for pieces in windows for p in pieces]
        left = sum(map(len, rest))
        while left:
            size, part = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                piece = rest.pop()
                if len(piece) > size:
                    piece, more = piece.cut(size)
                    rest.append(more)
                part.append(piece)
                size -= len(piece)
            yield part


def pack(
    docs: DataFrame,
    definition: str,
    window: int = 2048,
    end_id: int = 1,
    max_open: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents' tokens, each document closed by ``end_id``, as pieces of windows of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` in that sequence and
    ``token_ids`` (BINARY, little-endian unsigned 32-bit). Sequences are full, but for a few per
    partition whose lengths are powers of two. A NULL or empty text is its end token alone;
    repeated rows and NULL ids are packed like any others; other columns are not returned.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_tokens(definition), np.array([end_id], "<u4").tobytes()
        packer, base, made = LevelPacker(window, max_open), TaskContext.get().partitionId() << WINDOW_BITS, 0
        rows: list[tuple] = []
        size = 0

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc, t in zip(batch.column(0), batch.column(1), strict=True):
                    ids = words.encode(t.as_py()) + end
                    yield from packer.add(Piece(doc.as_py(), len(ids) // 4, 0, ids))
            yield from packer.finish()

        for pieces in windows():
            offset = 0
            for p in pieces:
                rows.append((p.doc, p.start, len(p), p.doc_tokens, base + made, offset, p.ids))
                offset += len(p)
            made += 1
            size += 4 * offset
            if size >= OUTPUT_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    narrow = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").cast("binary").alias("text"))
    return narrow.mapInArrow(packed, PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
