"""Byte-pair encoding and decoding with an existing byte-level vocabulary.

Encoding finds the longest vocabulary entry at each position with an
Aho-Corasick automaton and accepts it only when it is compatible with the token
before it: merging their bytes in rank order must not join anything across the
boundary first. A sequence of compatible tokens is exactly the sequence that
applying the merges in rank order gives, so one pass with occasional
backtracking replaces the repeated merging, in time linear in the text.

Decoding copies byte ranges out of one table of all tokens' bytes by offset.

Token ids travel as a BINARY column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column, other_columns

# How byte-level vocabularies split text before merging; spaces are Unicode's White_Space.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A pretoken always starts at a space that is followed by something else than white space.
BOUNDARY = re.compile(r" (?=\S)")
# Remembered encodings per Python worker, and the longest piece worth remembering.
MEMO_ENTRIES, MEMO_CHARS = 500_000, 40
# Tokens decoded at a time, which bounds the index arrays for very long texts.
DECODE_TOKENS = 1 << 20


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class _SpacedPiece(Exception):
    """A piece between two single spaces that does not start a pretoken."""


class _Pieces(dict):
    """Encoded ids of text pieces, each preceded by one space; forgets all when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _SpacedPiece
        ids = self.encode(" " + piece)
        if len(piece) <= MEMO_CHARS and "\n" not in piece:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


class _Pretokens(dict):
    """Encoded ids of single pretokens; forgets all when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, pretoken: str) -> bytes:
        ids = np.array(self.encode(pretoken.encode()), "<u4").tobytes()
        if len(pretoken) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[pretoken] = ids
        return ids


class ByteVocabulary:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, symbols = parsed["model"], byte_symbols()
        vocabulary = model["vocab"]
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in parsed["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left part, right part, rank of their merge
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if whole in self.parts:
                raise ValueError(f"token {whole} is the result of two merges")
            self.merge_rank[pair] = rank
            self.parts[whole] = (*pair, rank)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})

        self.automaton = ahocorasick.Automaton()
        entries = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in parsed["added_tokens"])]))
        known = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items()}
        self.shorter: dict[int, tuple[int, int] | None] = {}  # the longest token that a token starts with
        for data, i in known.items():
            entries[i] = data
            self.automaton.add_word(data.decode("latin-1"), (i, len(data)))
            self.shorter[i] = next(((known[data[:n]], n) for n in range(len(data) - 1, 0, -1) if data[:n] in known), None)
        self.automaton.make_automaton()
        for t in parsed["added_tokens"]:
            entries[t["id"]] = t["content"].encode()
        self.token_bytes = np.frombuffer(b"".join(entries), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int32)

        self.pretokens = _Pretokens(self._merge)
        self.pieces = _Pieces(self._plain)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What lies at the left (0) or right (1) end of a token while it is merged: parts, and when each is merged away."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge = self.edges[side][token] = [(token, float("inf"))]
            part = token
            while part in self.parts:
                until = self.parts[part][2]
                part = self.parts[part][side]
                edge.append((part, until))
        return edge

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again."""
        rank, fits = self.merge_rank.get, True
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        for a, gone_a in ends:
            for b, gone_b in starts:
                # Of two equal merges the left one comes first, so one inside the right token comes after one across.
                if (r := rank((a, b))) is not None and r < gone_a and r <= gone_b:
                    fits = False
                    break
            if not fits:
                break
        if len(self.compatible) >= MEMO_ENTRIES:
            self.compatible.clear()
        self.compatible[left, right] = fits
        return fits

    def _merge(self, data: bytes) -> list[int]:
        """Token ids of one pretoken's bytes."""
        # Matches come by rising end, so the longest one from each start stays.
        longest = {last - match[1]: match for last, match in self.automaton.iter(data.decode("latin-1"))}
        compatible, path, starts = self.compatible.get, [], [0]
        dead: set[int] = set()  # positions from which no compatible sequence reaches the end
        start, match, size = 0, longest.get(-1), len(data)
        while start < size:
            while match:
                token, length = match
                if start + length not in dead:
                    fits = compatible((path[-1], token)) if path else True
                    if fits or fits is None and self._fits(path[-1], token):
                        break
                match = self.shorter[token]
            if match:
                path.append(token)
                start += length
                starts.append(start)
                match = longest.get(start - 1)
            elif path:
                dead.add(start)
                starts.pop()
                start = starts[-1]
                match = self.shorter[path.pop()]
            else:
                raise ValueError("the vocabulary cannot encode these bytes")
        return path

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.pretokens.__getitem__, PRETOKEN.findall(text)))

    def _ordinary(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        try:
            first, *rest = text.split(" ")
            return self._plain(first) + b"".join(map(self.pieces.__getitem__, rest))
        except _SpacedPiece:
            first, *rest = BOUNDARY.split(text)
            return self._plain(first) + b"".join(map(self.pieces.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.special and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self._ordinary(part) for part in self.special_split.split(text) if part)
        return self._ordinary(text)

    def decode(self, ids: bytes | None) -> str:
        tokens, out = np.frombuffer(ids or b"", "<u4"), []
        for begin in range(0, len(tokens), DECODE_TOKENS):
            some = tokens[begin : begin + DECODE_TOKENS]
            starts = self.offsets[some]
            lengths = self.offsets[some + 1] - starts
            ends = np.cumsum(lengths, dtype=np.int64)
            source = np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])
            out.append(self.token_bytes[source].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> ByteVocabulary:
    """One encoder per worker process and vocabulary, so that tasks share what it remembers."""
    return ByteVocabulary(definition)


def read_definition(path: str) -> str:
    """The vocabulary file, read once on the driver; tasks receive its text."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the token ids of the whole text (NULL and empty texts: no ids).

    All rows and columns are kept, repeated rows too; an input column called ``ids`` gives way.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(definition)
        return pa.array([vocabulary.encode(t.as_py()) for t in texts], pa.binary())

    return docs.select(*other_columns(docs, [ids]), encoded(column(text)).alias(ids))


def decode(tokens: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Add ``text``, the text that the token ids stand for, special tokens included (NULL: empty).

    Bytes that do not form UTF-8 become U+FFFD. An input column called ``text`` gives way.
    """

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(definition)
        return pa.array([vocabulary.decode(r.as_py()) for r in rows], pa.string())

    return tokens.select(*other_columns(tokens, [text]), decoded(column(ids)).alias(text))
