"""Approximate nearest neighbours on graphs that NN-descent builds.

Each distinct vector is a node. The nodes are dealt at random to shards of bounded
size, and each shard gets a graph of its own. NN-descent starts from random
neighbours. Then, round by round, each node looks at neighbours of its neighbours and
of those that name it, as these are likely to be near, and keeps the best. Rounds go on
until hardly any list changes.

Every query searches every shard greedily: it starts from its own node's neighbours and
from the best of every eighth node, looks at the neighbours of the best nodes that it
has not visited, and goes on until it has visited all of the best. As a shard doesn't
grow with the table, neither does the share of neighbours that a search misses. The
nodes found are then compared by their original vectors in double precision.

While building and searching, vectors travel as one byte per component and one
scale; this rounding affects which nodes are found, never a returned score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import column
from spendscope.session import ensure_checkpoint_dir, stored

# The most nodes of a graph, on average, and the most queries that one task searches it for.
SHARD = 16384
ASKED = 32768
# Lists are compared for so many nodes at once.
TOGETHER = 256
FOUND = "array<struct<score: float, b: long>>"

# A list entry is one whole number, so that lists sort fast: the score above, the node's place in its shard below.
NOBODY = np.iinfo(np.int64).min
VISITED = 1 << 31


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row (``vec_id``, ``embedding``) per id, without vectors that are NULL, zero or hold NULL or non-finite components.

    Of the vectors under a repeated id the first in order stays. Vectors must all have the most common length; others are left out.
    """
    value = column(embedding)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(column(vec_id).isNotNull() & finite & F.exists(value, lambda x: x != 0))
    rows = rows.groupBy(column(vec_id).cast("long").alias("vec_id")).agg(F.min(value).alias("embedding"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common["n"] if common else 0))


@F.arrow_udf(returnType=T.BinaryType())
def _coded(vectors: pa.Array) -> pa.Array:
    """The scale as four bytes, then each component as a signed byte."""
    out = []
    for v in vectors:
        x = np.array(v.as_py(), np.float64)
        scale = np.abs(x).max() / 127
        out.append(np.float32(scale).tobytes() + np.round(x / scale).astype(np.int8).tobytes())
    return pa.array(out, pa.binary())


def _vectors(codes: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    return rows[:, 4:] * np.ascontiguousarray(rows[:, :4]).view(np.float32)


def _ordered(bits: np.ndarray) -> np.ndarray:
    """The bits of floats as whole numbers in the same order, and back."""
    return np.where(bits < 0, bits ^ 0x7FFFFFFF, bits)


def _places(best: np.ndarray, nobody: int) -> np.ndarray:
    return np.where(best == NOBODY, nobody, best & (VISITED - 1))


def _improved(values: np.ndarray, asking: np.ndarray, best: np.ndarray, offered: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The lists ``best`` after each of ``asking`` has met those offered to it that it doesn't know; it knows them then."""
    offered = np.sort(offered, axis=1)
    new = ~np.take_along_axis(known, offered, 1)
    new[:, 1:] &= offered[:, 1:] != offered[:, :-1]
    row, col = np.nonzero(new)
    place = offered[row, col]
    known[row, place] = True
    scores = np.einsum("ij,ij->i", values[place], asking[row])
    entries = np.full(offered.shape, NOBODY)
    entries[row, col] = _ordered(scores.view(np.int32)).astype(np.int64) << 32 | place
    return np.sort(np.concatenate([best, entries], axis=1), axis=1)[:, : -best.shape[1] - 1 : -1]


def _naming(near: np.ndarray, pick: np.random.Generator) -> np.ndarray:
    """For each node, others that have it in their list: as many as a list holds, at random."""
    order = pick.permutation(near.size)
    order = order[np.argsort(near.ravel()[order], kind="stable")]
    named = near.ravel()[order]
    at = np.arange(near.size) - np.searchsorted(named, named)
    kept = (at < near.shape[1]) & (named < len(near))
    out = np.full(near.shape, len(near))
    out[named[kept], at[kept]] = order[kept] // near.shape[1]
    return out


def _descended(values: np.ndarray, neighbours: int, settled: float) -> np.ndarray:
    """Each node's nearest others, best first, by NN-descent."""
    n, pick = len(values), np.random.default_rng(0)
    best, around = np.full((n, neighbours), NOBODY), pick.integers(0, n, (n + 1, 2 * neighbours))
    while True:
        around[n] = n
        renewed, changed = np.empty_like(best), 0
        for begin in range(0, n, TOGETHER):
            here = np.arange(begin, min(begin + TOGETHER, n))
            known = np.zeros((len(here), n + 1), bool)
            np.put_along_axis(known, np.column_stack([here, np.full(len(here), n), _places(best[here], n)]), True, 1)
            # A quarter of the neighbours, and half of theirs, drawn anew each time.
            through = around[here][:, pick.permutation(2 * neighbours)[: neighbours // 2]]
            offered = around[through][:, :, pick.permutation(2 * neighbours)[:neighbours]].reshape(len(here), -1)
            renewed[here] = _improved(values, values[here], best[here], offered, known)
            kept = (best[here] >= renewed[here][:, -1:]) & (best[here] != NOBODY)
            changed += (renewed[here] != NOBODY).sum() - kept.sum()
        best = renewed
        if changed <= settled * best.size:
            return best
        near = _places(best, n)
        around[:n] = np.concatenate([near, _naming(near, pick)], axis=1)


def _searched(values: np.ndarray, near: np.ndarray, asking: np.ndarray, own: np.ndarray, beam: int) -> np.ndarray:
    """The best nodes found for each of ``asking``, best first; ``own`` is its place among the nodes, if any."""
    n, step = len(values), 16
    near, starts = np.vstack([near, np.full((1, near.shape[1]), n)]), np.arange(0, n, 8)
    first = min(32, len(starts))
    out = np.full((len(asking), beam), NOBODY)
    for begin in range(0, len(asking), TOGETHER):
        query, me, best = asking[begin : begin + TOGETHER], own[begin : begin + TOGETHER], out[begin : begin + TOGETHER]
        known = np.zeros((len(query), n + 1), bool)
        np.put_along_axis(known, np.column_stack([me, np.full(len(me), n)]), True, 1)
        entrances = starts[np.argpartition(-(query @ values[starts].T), first - 1, axis=1)[:, :first]]
        best[:] = _improved(values, query, best, np.hstack([entrances, near[me]]), known)
        going = np.arange(len(query))
        while True:
            unseen = (best[going] != NOBODY) & (best[going] & VISITED == 0)
            going, unseen = going[unseen.any(axis=1)], unseen[unseen.any(axis=1)]
            if not len(going):
                break
            row, col = np.nonzero(unseen & (np.cumsum(unseen, axis=1) <= step))
            visited = np.full(best[going].shape, n)
            visited[row, col] = _places(best[going[row], col], n)
            best[going[row], col] |= VISITED
            offered, met = near[np.sort(visited, axis=1)[:, :step]].reshape(len(going), -1), known[going]
            best[going] = _improved(values, query[going], best[going], offered, met)
            known[going] = met
    return out


def _lists(best: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Lists of (score, id) from lists of entries."""
    held = best != NOBODY
    scores = _ordered((best[held] >> 32).astype(np.int32)).view(np.float32)
    pairs = pa.StructArray.from_arrays([pa.array(scores), pa.array(ids[_places(best[held], 0)])], ["score", "b"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held.sum(axis=1))), pa.int32()), pairs)


def _shards(nodes: DataFrame) -> int:
    return max(1, -(-nodes.count() // SHARD))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")


def build_graph(nodes: DataFrame, neighbours: int = 32, settled: float = 0.02) -> DataFrame:
    """The graphs of ``nodes`` (``node``, ``code``), with ``near``: each node's nearest found in its shard, as (score, b), best first.

    A graph is done when a round replaces no more than the share ``settled`` of all neighbours.
    """

    def built(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        best = _descended(_vectors(shard["code"].to_pylist()), neighbours, settled)
        near = _lists(best, shard["node"].to_numpy())
        return pa.table({"node": shard["node"], "code": shard["code"], "near": near})

    shards = _shards(nodes)
    dealt = nodes.select(_shard(shards).alias("shard"), "node", "code").repartitionById(shards, F.col("shard"))
    return dealt.groupBy("shard").applyInArrow(built, f"node long, code binary, near {FOUND}")


def search_graph(graph: DataFrame, queries: DataFrame, k: int = 20, beam: int = 192) -> DataFrame:
    """For each node in ``queries``, the ``k`` best nodes found: ``node`` and ``found``, (score, b) best first.

    The search of a shard ends when the ``beam`` best nodes found there are visited.
    """

    def searched(group: pa.Table) -> pa.Table:
        nodes, asking = group.filter(~pc.field("asks")).sort_by("node"), group.filter(pc.field("asks"))
        ids, asked = nodes["node"].to_numpy(), asking["node"].to_numpy()
        if not len(ids) or not len(asked):
            return pa.table({"node": pa.array([], pa.int64()), "found": _lists(np.empty((0, 1), np.int64), ids)})

        def places(wanted: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            return np.where(ids[at] == wanted, at, len(ids))

        around = nodes["around"].combine_chunks()
        sizes = around.value_lengths().to_numpy()
        near = np.full((len(ids), max(1, sizes.max())), len(ids))
        near[np.arange(near.shape[1]) < sizes[:, None]] = places(around.flatten().to_numpy())
        values, wanted = _vectors(nodes["code"].to_pylist()), _vectors(asking["code"].to_pylist())
        found = _searched(values, near, wanted, places(asked), max(beam, k))
        return pa.table({"node": asking["node"], "found": _lists(found[:, :k], ids)})

    shards, parts = _shards(graph), max(1, -(-queries.count() // ASKED))
    nobody = F.array().cast("array<long>")
    own_part = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(parts))
    everywhere = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: (shard * parts + own_part).cast("int"))
    all_parts = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda part: _shard(shards) * parts + part)
    asked = graph.join(queries, "node", "left_semi").select(F.explode(everywhere).alias("at"), "node", "code", nobody.alias("around"), F.lit(True).alias("asks"))
    held = graph.select(F.explode(all_parts).alias("at"), "node", "code", F.coalesce("near.b", nobody).alias("around"), F.lit(False).alias("asks"))
    dealt = held.unionByName(asked).repartitionById(shards * parts, F.col("at"))
    found = dealt.groupBy("at").applyInArrow(searched, f"node long, found {FOUND}")
    return found.groupBy("node").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found")), asc=False), 1, k).alias("found"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, compared: int = 3) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself left out.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` picks the queries by ``vec_id``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id.
    Rows that ``usable`` leaves out neither ask nor answer. Equal vectors are one node; of its
    ids the ``k + 1`` smallest can be among the nearest. ``compared`` times ``k`` nodes are compared exactly.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = stored(usable(vectors))
    same = rows.groupBy("embedding").agg(F.min("vec_id").alias("node"))
    nodes = stored(same.select("node", "embedding", _coded("embedding").alias("code")))
    members = stored(rows.join(nodes.select("embedding", "node"), "embedding").select("node", "vec_id"))
    place = Window.partitionBy("node").orderBy("vec_id")
    smallest = members.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k + 1)
    smallest = smallest.groupBy("node").agg(F.collect_list("vec_id").alias("ids"))

    queries = members.where(is_query)
    graph = stored(build_graph(nodes.select("node", "code")))
    found = search_graph(graph, queries.select("node").distinct(), compared * k)
    own = F.array(F.struct(F.lit(float("inf")).cast("float").alias("score"), F.col("node").alias("b")))
    pairs = found.select("node", F.explode(F.concat(own, "found")).alias("n")).select("node", "n.b")
    exact = (
        pairs.join(nodes.select("node", F.col("embedding").alias("x")), "node")
        .join(nodes.select(F.col("node").alias("b"), F.col("embedding").alias("y")), "b")
        .select("node", "b", F.aggregate(F.zip_with("x", "y", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, p: s + p).alias("score"))
    )
    answers = exact.join(smallest.withColumnRenamed("node", "b"), "b").select("node", "score", F.explode("ids").alias("id"))
    answers = answers.groupBy("node").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("all"))
    answers = answers.select("node", F.slice("all", 1, k + 1).alias("all"))
    others = F.slice(F.filter("all", lambda n: n["id"] != F.col("vec_id")), 1, k)
    return (
        queries.join(answers, "node")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "n"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("n.id").alias("vec_id"), (-F.col("n.far")).alias("score"))
    )
