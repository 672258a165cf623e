"""Document fingerprints by consistent weighted sampling.

For each slot of the fingerprint every weighted term draws a sample from gamma
and uniform variates that depend on the term and the slot alone, and the
smallest one wins. Two documents agree in a slot with a probability equal to
the generalised Jaccard similarity of their weighted terms: the sum of the
smaller weights over the sum of the larger ones.

Terms are words in lower case, weighted by how often they occur; a word longer
than ``LONG_WORD`` characters counts as its five-character pieces, so that
texts without spaces can be alike in part.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.frames import column, other_columns
from spendscope.session import shuffle_partitions, stored

LONG_WORD, LONG_PIECE = 40, 5
# Draws remembered per Python worker, and terms compared at a time.
MEMO_TERMS, TERM_BLOCK = 240_000, 4096


def terms(text: str) -> Counter:
    """The weighted terms of a text."""
    words = text.lower().split()
    if max(map(len, words), default=0) > LONG_WORD:
        words = [p for w in words for p in ([w] if len(w) <= LONG_WORD else [w[i : i + LONG_PIECE] for i in range(len(w) - LONG_PIECE + 1)])]
    return Counter(words)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WeightedSampler:
    """Fingerprints of ``slots`` 16-bit values; remembers the draws of frequent (term, weight) pairs."""

    def __init__(self, slots: int):
        self.slots = slots
        self.steps = np.arange(1, 3 * slots + 1, dtype=np.uint64).reshape(3, slots) * np.uint64(0x9E3779B97F4A7C15)
        self.rows: dict[tuple[str, int], int] = {}
        self.ranks = np.empty((MEMO_TERMS + TERM_BLOCK, slots), np.float32)
        self.values = np.empty((MEMO_TERMS + TERM_BLOCK, slots), np.uint16)

    def _draw(self, items: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Each item's sample (as a logarithm) and value in every slot."""
        seeds = np.fromiter((xxhash.xxh64_intdigest(term) for term, _ in items), np.uint64, len(items))
        weights = np.log(np.fromiter((w for _, w in items), np.float32, len(items)))[:, None]
        bits = _mixed(seeds[:, None, None] + self.steps)
        halves = bits.view(np.uint32).reshape(len(items), 3, self.slots, 2)
        uniform = (halves.astype(np.float32) + np.float32(0.5)) * np.float32(2**-32)
        # A gamma variate of shape 2 is the sum of two exponential ones.
        gamma, scale = np.moveaxis(np.maximum(-np.log(uniform[:, :2, :, 0] * uniform[:, :2, :, 1]), np.float32(1e-30)), 1, 0)
        offset = uniform[:, 2, :, 0]
        level = np.floor(weights / gamma + offset)
        rank = np.log(scale) - gamma * (level - offset + 1)
        value = halves[:, 2, :, 1] + level.astype(np.int64).astype(np.uint32) * np.uint32(0x9E3779B1)
        return rank, (value >> np.uint32(16)).astype(np.uint16)

    def _known(self, items: list[tuple[str, int]]) -> np.ndarray:
        """Rows of the remembered draws of at most ``TERM_BLOCK`` items."""
        if len(self.rows) > MEMO_TERMS:
            self.rows.clear()
        if missing := list(set(items).difference(self.rows)):
            begin = len(self.rows)
            end = begin + len(missing)
            if end > len(self.ranks):
                self.rows.clear()
                return self._known(items)
            for at in range(0, len(missing), 256):
                some = missing[at : at + 256]
                here = slice(begin + at, begin + at + len(some))
                self.ranks[here], self.values[here] = self._draw(some)
            self.rows.update(zip(missing, range(begin, end), strict=True))
        return np.fromiter(map(self.rows.__getitem__, items), np.int64, len(items))

    def fingerprint(self, text: str | None) -> np.ndarray:
        """The text's value in every slot; zeros when it has no words."""
        items, slots = list(terms(text or "").items()), np.arange(self.slots)
        best, out = np.full(self.slots, np.inf, np.float32), np.zeros(self.slots, np.uint16)
        for begin in range(0, len(items), TERM_BLOCK):
            rows = self._known(items[begin : begin + TERM_BLOCK])
            ranks = self.ranks[rows]
            first = ranks.argmin(axis=0)
            rank, value = ranks[first, slots], self.values[rows[first], slots]
            # Of equal samples the smaller value wins, in whatever order the words came.
            better = (rank < best) | ((rank == best) & (value < out))
            best, out = np.where(better, rank, best), np.where(better, value, out)
        return out


@lru_cache(maxsize=2)
def _sampler(slots: int) -> WeightedSampler:
    return WeightedSampler(slots)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of slots that agree: an estimate of the generalised Jaccard similarity."""
    return float(np.mean(a == b))


def to_bytes(values: np.ndarray) -> bytes:
    return values.astype(">u2").tobytes()


def to_hex(values: np.ndarray) -> str:
    return to_bytes(values).hex()


def add_sample(docs: DataFrame, slots: int = 128, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the whole text as four hex digits per slot.

    NULL, empty and blank texts have zeros throughout. Equal texts have equal
    fingerprints. All rows are kept; an input column called ``out`` gives way.
    """

    @F.arrow_udf("string")
    def sampled(texts: pa.Array) -> pa.Array:
        sampler = _sampler(slots)
        return pa.array([to_hex(sampler.fingerprint(t.as_py())) for t in texts], pa.string())

    return docs.select(*other_columns(docs, [out]), sampled(column(text)).alias(out))


PAIR_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary,"
    " near_edited double, near_next double, part int, edge string, text string"
)


def compare_with_next(docs: DataFrame, slots: int = 128, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How alike each document is to the next one and to a mixture of both.

    Documents are ordered by descending ``doc_id`` (NULL last, ties by a hash of the
    text) and the last is followed by the first. The edited text ends in the start of
    the next text, for a third of its length. One row per document: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next``. A single document is its own next.

    The texts are moved once, into ranges of the order. Where a range ends, the next
    text lies in another task: those documents come back unfinished with the first
    ones of all ranges, a few per task, and are finished in a second step.
    """
    spark = docs.sparkSession
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text"), F.col("text")]
    narrow = docs.select(column(doc_id).cast("long").alias("doc_id"), F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))
    ranges = narrow.repartitionByRange(shuffle_partitions(spark), *order[:2]).sortWithinPartitions(*order)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                here = (doc, t.as_py())
                if before is None:
                    rows.append((doc, *[None] * 6, part, "first", here[1]))
                else:
                    rows.append((*_pair(before, here, slots), None, None, None))
                before = here
            yield _pairs(rows)
        if before is not None:
            yield _pairs([(before[0], *[None] * 6, part, "last", before[1])])

    result = stored(ranges.mapInArrow(compared, PAIR_SCHEMA))
    edges = result.where("edge is not null")
    firsts = edges.where("edge = 'first'").select("part", F.col("text").alias("next_text"))
    parts = firsts.select("part")  # one row per task that had rows
    following = parts.select(
        "part",
        F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next_part"),
    )
    ends = (
        edges.where("edge = 'last'")
        .select("doc_id", "text", "part")
        .join(following, "part")
        .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
        .select("doc_id", "text", "next_text")
    )

    def finished(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pairs([(*_pair((doc, a), (None, b), slots), None, None, None) for doc, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True)])

    whole = result.where("edge is null").unionByName(ends.mapInArrow(finished, PAIR_SCHEMA))
    shown = {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    return whole.drop("part", "edge", "text").withColumns(shown)


def _pair(here: tuple[int | None, str], following: tuple[int | None, str], slots: int) -> tuple:
    doc, text = here
    keep = len(text) - len(text) // 3
    edited = text[:keep] + following[1][: len(text) - keep]
    own, other, after = (_last_fingerprint(slots, t) for t in (text, edited, following[1]))
    return doc, len(text), _sha256(edited), to_bytes(own), to_bytes(other), likeness(own, other), likeness(own, after)


@lru_cache(maxsize=4)
def _last_fingerprint(slots: int, text: str) -> np.ndarray:
    """A document is the next one of the document before it, so its fingerprint is asked for twice in a row."""
    return _sampler(slots).fingerprint(text)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PAIR_SCHEMA.split(",")]
    types = [pa.int64()] * 2 + [pa.string()] + [pa.binary()] * 2 + [pa.float64()] * 2 + [pa.int32()] + [pa.string()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
