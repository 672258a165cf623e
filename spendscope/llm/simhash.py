"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes, bit by bit, the majority over the 64-bit hashes of the
text's word shingles. Two fingerprints link when few bits differ.

Candidates: cut into ``radius + 2`` fields, two linked fingerprints agree in two
of them at least, so each distinct fingerprint goes to one bucket per pair of
fields. A bucket with too many members is dealt out again by pairs of fields of
its remaining bits; no member is dropped. Copies share a fingerprint and are one
member.

Within a bucket the fingerprints lie as bit planes, 64 members to a word. The
planes are compared one after the other with every member; carry-save counters
of a few bit planes hold all distances at once, and a block is given up as soon
as every distance is over the radius.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column, other_columns
from spendscope.llm.graph import connected_components
from spendscope.llm.words import word_blocks
from spendscope.session import stored

HASH = partial(xxhash.xxh64_intdigest, seed=42)
# Hashes expanded to bits at a time.
HASH_BLOCK = 1 << 14


def fingerprint(data: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text; 0 without words. Fewer words than ``shingle`` are one shingle."""
    ones, total, last = np.zeros(64, np.int64), 0, []
    for block in word_blocks(data):
        words = last + block
        last = words[-(shingle - 1) :] if shingle > 1 else []
        if len(words) < shingle:
            continue
        n = len(words) - shingle + 1
        hashes = np.fromiter(map(HASH, map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))), np.uint64, n)
        for begin in range(0, n, HASH_BLOCK):
            bits = np.unpackbits(hashes[begin : begin + HASH_BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.uint32)
        total += n
    if not total:
        return HASH(b" ".join(last)) if last else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def add_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a LONG with the same 64 bits. All rows are kept; a column called ``out`` gives way."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.select(*other_columns(docs, [out]), fingerprints(column(text).cast("binary")).alias(out))


def links_within(values: np.ndarray, radius: int, block: int = 2048) -> np.ndarray:
    """For each of the distinct fingerprints, which lie within ``radius`` bits, itself included: rows of packed bits.

    ``block`` fingerprints at a time are compared with all. One whose distances all exceed the
    radius is given up at once, and a block ends when none is left.
    """
    n = len(values)
    words = -(-n // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    near = np.zeros((n, words), np.uint64)
    for begin in range(0, n, block):
        rows = np.arange(begin, min(n, begin + block))
        # Bits past the last fingerprint and each one's own count as too far from the start.
        over = np.repeat(~np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)[None, :], len(rows), axis=0)
        over[np.arange(len(rows)), rows // 64] |= np.uint64(1) << (rows % 64).astype(np.uint64)
        counters = [np.zeros_like(over) for _ in range((radius + 1).bit_length())]
        for k, plane in enumerate(planes):
            flip = np.where(bits[rows, k], np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
            carry = plane[None, :] ^ flip[:, None]
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            # A count above the radius stays so: it is marked before its counter can wrap.
            reached = np.full_like(over, 0xFFFFFFFFFFFFFFFF)
            for i, counter in enumerate(counters):
                reached &= counter if (radius + 1) >> i & 1 else ~counter
            over |= reached
            if k % 8 == 7:
                left = (over != 0xFFFFFFFFFFFFFFFF).any(axis=1)
                if not left.all():
                    rows, over, counters = rows[left], over[left], [c[left] for c in counters]
                if not len(rows):
                    break
        near[rows] = ~over
    own = np.arange(n)
    near[own, own // 64] |= np.uint64(1) << (own % 64).astype(np.uint64)
    return near


def star_edges(members: list[int], radius: int) -> list[dict[str, int]]:
    """Links that join the members of a bucket as all links within ``radius`` would: each to the first of its group."""
    values = np.unique(np.array(members, np.int64)).view(np.uint64)
    if len(values) == 2:
        return [{"a": int(values.view(np.int64)[1]), "b": int(values.view(np.int64)[0])}] if int(values[0] ^ values[1]).bit_count() <= radius else []
    near = links_within(values, radius)
    signed, edges, left = values.view(np.int64), [], np.ones(len(values), bool)
    for i in range(len(values)):
        if not left[i]:
            continue
        left[i], frontier = False, np.array([i])
        while len(frontier):
            reached = np.bitwise_or.reduce(near[frontier], axis=0)
            frontier = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[: len(values)].astype(bool) & left)
            left[frontier] = False
            edges += [{"a": int(signed[j]), "b": int(signed[i])} for j in frontier]
    return edges


def _field_pairs(bits: list[int], radius: int) -> list[list[int]]:
    """The bits of each pair of fields, when ``bits`` are cut into ``radius + 2`` fields."""
    fields = [list(map(int, f)) for f in np.array_split(bits, radius + 2)]
    return [a + b for a, b in combinations(fields, 2)]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def near_links(fingerprints: DataFrame, radius: int = 2, bucket_size: int = 2048, name: str = "fingerprint") -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all that lie within ``radius`` bits of one another."""
    star = F.arrow_udf(
        lambda buckets: pa.array(
            [star_edges(b.as_py(), radius) for b in buckets], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        ),
        "array<struct<a: long, b: long>>",
    )
    found: DataFrame | None = None
    masks = {_mask(m): m for m in _field_pairs(list(range(64)), radius)}
    fine = {parent: [(_mask(parent_bits + m)) for m in _field_pairs([b for b in range(64) if b not in set(parent_bits)], radius)] for parent, parent_bits in masks.items()}
    value = column(name)

    def keyed(rows: DataFrame, use: Column) -> DataFrame:
        return rows.withColumn("mask", F.explode(use)).withColumn("key", value.bitwiseAND(F.col("mask")))

    coarse = keyed(fingerprints.select(value), F.array(*[F.lit(m) for m in masks]))
    sizes = coarse.groupBy("mask", "key").count().where("count > 1")
    members = coarse.join(sizes, ["mask", "key"])
    small = members.where(F.col("count") <= bucket_size)
    # Buckets over the size are dealt out by 48 of the 64 bits, so that 65,536 distinct members are the most for radius 2.
    finer = F.create_map(*[x for p, subs in fine.items() for x in (F.lit(p), F.array(*[F.lit(s) for s in subs]))])
    large = keyed(members.where(F.col("count") > bucket_size).select(value, F.col("mask").alias("parent")), finer[F.col("parent")])
    for part in (small, large):
        buckets = part.groupBy("mask", "key").agg(F.collect_set(value).alias("members")).where(F.size("members") > 1)
        edges = buckets.select(F.explode(star("members")).alias("e")).select("e.a", "e.b")
        found = edges if found is None else found.unionByName(edges)
    return found.distinct()


def add_component(docs: DataFrame, radius: int = 2, doc_id: str = "doc_id", name: str = "fingerprint", out: str = "component_id") -> DataFrame:
    """Add ``out``: the smallest ``doc_id`` that can be reached over links of at most ``radius`` bits, itself included.

    ``docs`` should be stored, as it is read more than once. NULL ids are never smallest; a
    group of NULL ids alone has a NULL component.
    """
    smallest = stored(docs.groupBy(column(name).alias("_fp")).agg(F.min(column(doc_id)).alias("_least")))
    labels = connected_components(near_links(smallest.select("_fp"), radius, name="_fp"))
    linked = smallest.join(labels.withColumnRenamed("node", "_fp"), "_fp")
    by_label = linked.groupBy("label").agg(F.min("_least").alias("_all"))
    joined = linked.join(by_label, "label").select("_fp", "_all")
    final = smallest.join(joined, "_fp", "left").select("_fp", F.coalesce("_all", "_least").alias(out))
    return docs.select(*other_columns(docs, [out])).join(final, column(name) == F.col("_fp")).drop("_fp")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each linked group the one with the smallest id stays.

    NULL ids come last; of rows with equal ids in a group one stays. Columns do not change.
    """
    numbered = docs.select(F.struct(*map(column, docs.columns)).alias("_doc"), F.monotonically_increasing_id().alias("_row"), column(text).alias("_text"))
    rows = stored(add_fingerprint(numbered, shingle, "_text", "_print").drop("_text"))
    keys = rows.select("_row", "_print", F.struct(F.col("_doc")[doc_id].isNull(), F.col("_doc")[doc_id], "_row").alias("_order"))
    groups = add_component(keys, radius, "_row", "_print", "_group")
    first = groups.groupBy("_group").agg(F.min_by("_row", "_order").alias("_row"))
    return rows.join(first, "_row", "left_semi").select("_doc.*")
