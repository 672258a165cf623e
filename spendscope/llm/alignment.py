"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Where their tokens end together the text falls
into groups, and two tokens whose bytes overlap are linked. How well a pair of tokens
corresponds shows in the number of documents that link it.

Most groups hold one token of each side with the same bytes. Those pairs are known
beforehand: ``Vocabularies.twin`` maps every id of the first tokenizer to the id with the
same bytes in the second, so counting them takes a vector as long as the vocabulary.
Only other pairs are shuffled, once per block of documents and not per document.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column
from spendscope.session import stored

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder backtracks over white space; longer runs than this go to the slower one.
LONG_SPACE = re.compile(r"\s{5000}")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Distinct pairs of one block of documents, and bytes of text encoded at a time.
BLOCK_PAIRS, TEXT_BYTES = 1 << 20, 1 << 20
# Words that a Python worker remembers, and the longest worth it.
MEMO_WORDS, MEMO_CHARS = 300_000, 40


class Alignment(NamedTuple):
    """Tokens on both sides, groups, the written groups, and one number ``a << 32 | b`` per link."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    links: np.ndarray


NOT_ALIGNED = Alignment(0, 0, 0, b"", np.empty(0, np.int64))


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabularies:
    """Both vocabularies as arrays, and the encoders. ``twin`` is -1 where no id has the same bytes."""

    encode_a: tiktoken.Encoding
    slow_a: tokenizers.Tokenizer
    encode_b: sentencepiece.SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    lengths_a: np.ndarray
    lengths_b: np.ndarray
    twin: np.ndarray
    written: list[bytes]

    def ids(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text, preceded by a space, on both sides."""
        a = [
            self.slow_a.encode(" " + t, add_special_tokens=False).ids if LONG_SPACE.search(t) else self.encode_a.encode_ordinary(" " + t)
            for t in texts
        ]
        return a, self.encode_b.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def read_vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    """The byte-level vocabulary (``tokenizers`` JSON) and the piece model at these paths."""
    with open(byte_level, encoding="utf-8") as file:
        definition = json.load(file)
    value = _byte_characters()
    special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
    known = {token: i for token, i in definition["model"]["vocab"].items() if token not in special}
    bytes_a = [b""] * (1 + max([*known.values(), *special.values()]))
    for token, i in known.items():
        bytes_a[i] = bytes(value[c] for c in token)
    slow = tokenizers.Tokenizer.from_file(byte_level)
    slow.encode_special_tokens = True
    slow.no_truncation()
    slow.no_padding()
    fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks={bytes_a[i]: i for i in known.values()}, special_tokens={})
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    names = model.id_to_piece(list(range(model.get_piece_size())))
    bytes_b = [
        bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else n.replace("▁", " ").encode()
        for i, n in enumerate(names)
    ]
    if any("▁" in n.lstrip("▁") for n in names):
        raise ValueError("a piece goes on after a space, so words can't be aligned by themselves")
    same = {b: i for i, b in reversed(list(enumerate(bytes_b))) if b}
    # Every id as it is written in a list of groups: a, b inside a side, then a, b at its end.
    written = [f"{i}{end}".encode() for end in (",", "|") for i in range(len(bytes_a))] + [f"{i}{end}".encode() for end in (",", ";") for i in range(len(bytes_b))]
    return Vocabularies(
        fast, slow, model, bytes_a, bytes_b,
        np.array([len(b) for b in bytes_a]), np.array([len(b) for b in bytes_b]),
        np.array([same.get(b, -1) for b in bytes_a]), written,
    )


class Aligner:
    """Aligns many texts at once and remembers the tokens of the words it has seen.

    No token of either side goes on from a word into the single space after it, so each
    word with the space before it can be encoded by itself.
    """

    def __init__(self, vocabularies: Vocabularies):
        self.v = vocabularies
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # Tokens of all words in a row, and where those of each word begin and end.
        self.ids = [np.empty(0, np.int64), np.empty(0, np.int64)]
        self.ends = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.faithful = np.empty(0, bool)

    def texts(self, texts: list[str]) -> Iterator[Alignment]:
        """The alignment of every text; one that a tokenizer doesn't give back byte for byte has no tokens."""
        if len(self.known) > MEMO_WORDS:
            self._forget()
        cut = [self._words(t) for t in texts]
        slots = self._encoded([w for words in cut for w in words])
        begins = np.cumsum([0, *map(len, cut)])
        whole = np.array([self.faithful[slots[i:j]].all() for i, j in zip(begins, begins[1:])], bool)
        found = self._aligned([slots[i:j] for i, j, ok in zip(begins, begins[1:], whole) if ok])
        for ok in whole:
            yield next(found) if ok else NOT_ALIGNED

    def _words(self, text: str) -> list[str]:
        """The text cut at single spaces between two characters that aren't white space."""
        words = text.split(" ")
        if all(w and w.strip() == w for w in set(words).difference(self.known)):
            return words
        return SINGLE_SPACE.split(text)

    def _encoded(self, words: list[str]) -> np.ndarray:
        """The place of each word among those whose tokens are held."""
        new = list(set(words).difference(self.known))
        if new:
            self._learn(new)
        out = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        for w in new:
            if len(w) > MEMO_CHARS or w.strip() != w:
                del self.known[w]
        return out

    def _learn(self, new: list[str]) -> None:
        v, sides, ends = self.v, self.v.ids(new), []
        self.known.update(zip(new, range(len(self.faithful), len(self.faithful) + len(new))))
        flat = [np.fromiter(chain.from_iterable(lists), np.int64) for lists in sides]
        for k, lists in enumerate(sides):
            ends.append(np.cumsum([len(x) for x in lists], dtype=np.int64))
            self.ids[k] = np.append(self.ids[k], flat[k])
            self.ends[k] = np.append(self.ends[k], self.ends[k][-1] + ends[k])
        # All words are compared at once; one by one only when some word isn't given back.
        cuts = [np.append(0, np.cumsum(lengths[ids]))[e] for lengths, ids, e in zip((v.lengths_a, v.lengths_b), flat, ends, strict=True)]
        text = (" " + " ".join(new)).encode()
        held = [b"".join(map(table.__getitem__, ids.tolist())) for table, ids in zip((v.bytes_a, v.bytes_b), flat, strict=True)]
        if held[0] == text == held[1] and np.array_equal(*cuts):
            faithful = np.ones(len(new), bool)
        else:
            faithful = [b"".join(map(v.bytes_a.__getitem__, a)) == b" " + w.encode() == b"".join(map(v.bytes_b.__getitem__, b)) for w, a, b in zip(new, *sides, strict=True)]
        self.faithful = np.append(self.faithful, np.array(faithful, bool))

    def _tokens(self, side: int, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words in a row, and how many tokens come before each word and in all."""
        begin, end = self.ends[side][slots], self.ends[side][slots + 1]
        before = np.append(0, np.cumsum(end - begin))
        return self.ids[side][np.arange(before[-1]) + np.repeat(begin - before[:-1], end - begin)], before

    def _aligned(self, texts: list[np.ndarray]) -> Iterator[Alignment]:
        if not texts:
            return
        v, words = self.v, np.cumsum([0, *map(len, texts)])
        slots = np.concatenate(texts)
        (a, before_a), (b, before_b) = self._tokens(0, slots), self._tokens(1, slots)
        ends_a, ends_b = np.cumsum(v.lengths_a[a]), np.cumsum(v.lengths_b[b])
        flags = np.zeros(ends_a[-1] + 1, np.uint8)
        flags[ends_a] = 1
        flags[ends_b] += 2
        last_a, last_b = flags[ends_a] == 3, flags[ends_b] == 3
        # A token comes after all tokens of earlier groups; within a group the first side comes first.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        closed_a, closed_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + closed_b[group_a]] = a + last_a * len(v.bytes_a)
        order[np.arange(len(b)) + closed_a[group_b + 1]] = b + last_b * len(v.bytes_b) + 2 * len(v.bytes_a)
        # Between two neighbouring ends of either side lies exactly one pair of overlapping tokens.
        seen = flags[np.flatnonzero(flags)]
        links = a[np.cumsum(seen & 1) - (seen & 1)] << 32 | b[np.cumsum(seen >> 1) - (seen >> 1)]
        ends = zip(before_a[words].tolist(), before_b[words].tolist(), np.append(group_a, last_a.sum())[before_a[words]].tolist())
        i, j, g = next(ends)
        for i2, j2, g2 in ends:
            groups = b"".join(map(v.written.__getitem__, order[i + j : i2 + j2].tolist()))[:-1]
            yield Alignment(i2 - i, j2 - j, g2 - g, groups, links[i + j - g : i2 + j2 - g2])
            i, j, g = i2, j2, g2


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(read_vocabularies(byte_level, pieces))


def align(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text on both sides and link the tokens; one stored row per document.

    ``groups_sha256`` digests the groups in order, written like ``a1,a2|b1;a3|b2,b3``. ``pairs``
    holds the distinct linked pairs, each as ``a << 32 | b``, and ``times`` how often each is linked.
    NULL and empty texts, and texts that a tokenizer does not give back byte for byte, have no
    tokens and an empty digest. Repeated rows stay. ``block`` numbers runs of documents with a
    bounded number of pairs.
    """
    narrow = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in _slices(batch):
                ids, texts = part.column(0), part.column(1).to_pylist()
                found = aligner.texts([t for t in texts if t])
                rows, pairs, times = [], [], []
                for t in texts:
                    f = next(found) if t else NOT_ALIGNED
                    distinct, n = np.unique(f.links, return_counts=True)
                    if held > BLOCK_PAIRS:
                        block, held = block + 1, 0
                    held += len(distinct)
                    pairs.append(distinct)
                    times.append(n)
                    rows.append((f.n_a, f.n_b, f.n_groups, hashlib.sha256(f.groups).hexdigest() if f.n_groups else "", block))
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string(), pa.int64()], strict=True)]
                columns += [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "block", "pairs", "times"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, block long, pairs array<long>, times array<long>"
    return stored(narrow.mapInArrow(aligned, schema))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``TEXT_BYTES`` of text, one document at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
    begins = [*np.flatnonzero(np.diff(parts, prepend=-1)), len(batch)]
    for begin, end in zip(begins, begins[1:]):
        yield batch.slice(begin, end - begin)


def pair_counts(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Documents that link each pair of tokens: ``block``, ``pair`` and ``documents``, still to be added up.

    Pairs of tokens with the same bytes are counted in one vector per task and have no block.
    """
    twin = vocabularies.twin

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = np.zeros(len(twin), np.int64)
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            pairs = batch.column(1).flatten().to_numpy()
            blocks = np.repeat(blocks, pc.list_value_length(batch.column(1)).to_numpy())
            twins = twin[pairs >> 32] == pairs & 0xFFFFFFFF
            same += np.bincount(pairs[twins] >> 32, minlength=len(same))
            pairs, blocks = pairs[~twins], blocks[~twins]
            for block in np.unique(blocks):
                distinct, n = np.unique(pairs[blocks == block], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), block)), pa.array(distinct), pa.array(n)], ["block", "pair", "documents"])
        a = np.flatnonzero(same)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(a << 32 | twin[a]), pa.array(same[a])], ["block", "pair", "documents"])

    return aligned.select("block", "pairs").mapInArrow(counted, "block long, pair long, documents long")


def score_links(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to the rows of ``align``.

    A link counts as many documents as link its pair anywhere in the table. ``n_best`` is the
    number of links whose count is the highest of their first token, ties included.
    """
    twin = vocabularies.twin
    counts = stored(pair_counts(aligned, vocabularies))
    first = F.shiftrightunsigned("pair", 32).alias("a")
    others = counts.where("block is not null")
    totals = others.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # Two vectors with one entry per token of the first vocabulary: the count of the pair with the
    # same bytes, and the highest count of any pair.
    same_count = _vector(counts.where("block is null").groupBy(first).agg(F.sum("documents").alias("documents")), len(twin))
    top_count = np.maximum(same_count, _vector(totals.groupBy(first).agg(F.max("documents").alias("documents")), len(twin)))
    needed = others.select("block", "pair").join(totals, "pair")

    def scored(documents: pa.Table, block: pa.Table) -> pa.Table:
        known, total = block.column("pair").to_numpy(), block.column("documents").to_numpy()
        order = np.argsort(known)
        lists = documents.column("pairs").combine_chunks()
        pairs, times = lists.flatten().to_numpy(), documents.column("times").combine_chunks().flatten().to_numpy()
        a = pairs >> 32
        count = same_count[a]
        other = np.flatnonzero(twin[a] != pairs & 0xFFFFFFFF)
        if len(other):
            count[other] = total[order][np.searchsorted(known[order], pairs[other])]
        ends = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        out = documents.drop_columns(["block", "pairs", "times"])
        for name, value in (("n_links", times), ("n_best", times * (count == top_count[a])), ("count_sum", times * count)):
            running = np.append(0, np.cumsum(value))
            out = out.append_column(name, pa.array(running[ends[1:]] - running[ends[:-1]], pa.int64()))
        return out

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(scored, schema)


def _vector(counts: DataFrame, size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    for row in counts.collect():  # at most one row per token of the vocabulary
        out[row.a] = row.documents
    return out


def token_pairs(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """The token map itself: ``id_a``, ``id_b`` and ``documents``, for every pair linked anywhere."""
    totals = pair_counts(aligned, vocabularies).groupBy("pair").agg(F.sum("documents").alias("documents"))
    return totals.select(F.shiftrightunsigned("pair", 32).alias("id_a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("id_b"), "documents")
