"""Repairing the structure of conversations.

A sound conversation is an optional system turn followed by pairs of user and assistant
turns. Blank turns and repeated ones have to go; others may be kept, given the other
role or deleted, and empty turns may be inserted, each at a price. The cheapest repair
is a shortest path through four states: nothing yet, after the system turn, after a user
turn, after an assistant turn.

Only the role and the fault of a turn matter for its price, so equal neighbours form a
run. A run of n turns changes the costs still ahead like the n-th power of one 4 x 4
min-plus matrix, put together from cached binary powers. The choices are then read off
from the first turn to the last.

Turns are lined up in ranges over all tasks, so a very long conversation is spread over
many. Each of its parts is summed up in one matrix; the driver sees those of at most two
conversations per task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import column
from spendscope.operators.ranking import ordered_positions
from spendscope.session import shuffle_partitions

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
INF = float("inf")
# The state that a turn of each role leads to, from every state that allows it.
ALLOWED = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# What an inserted turn or one with a new role can only be: its state and role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Cost from each state at the end of a conversation: a missing answer, or a missing pair, is inserted.
CLOSING = (0, 2 * INSERT, INSERT, 0)
# A turn that has to go. Other turns have the initial of their role, or x; in upper case when unfinished.
GONE = "d"

Costs = tuple[float, ...]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, float]]:
    """What may be done with a turn: the letter, the state after it, and the price. In ASCII order."""
    yield "D", state, DELETE
    if symbol != GONE:
        extra = UNFINISHED if symbol.isupper() else 0
        if (after := ALLOWED.get(symbol.lower(), {}).get(state)) is not None:
            yield "K", after, KEEP + extra
        yield "R", NEXT[state], REROLE + extra


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """The least cost from each state to each state over 2**k equal turns."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in range(4)) for j in range(4)) for i in range(4))
    matrix = [[INF] * 4 for _ in range(4)]
    for i in range(4):
        state, paid = i, 0
        for _ in range(3):  # turns inserted before this one
            for _, after, price in _choices(symbol, state):
                matrix[i][after] = min(matrix[i][after], paid + price)
            state, paid = NEXT[state], paid + INSERT
    return tuple(map(tuple, matrix))


@lru_cache(maxsize=1 << 16)
def _before(symbol: str, n: int, ahead: Costs) -> tuple[Costs, float]:
    """Costs still ahead before a run, given those after it; less their minimum, which comes second."""
    k = 0
    while n >> k:
        if n >> k & 1:
            ahead = tuple(min(row[j] + ahead[j] for j in range(4)) for row in _power(symbol, k))
        k += 1
    least = min(ahead)
    return tuple(c - least for c in ahead), least


@lru_cache(maxsize=1 << 16)
def _choose(symbol: str, state: int, ahead: Costs) -> tuple[str, int]:
    """The first of the cheapest ways past one turn, as letters, and the state after it."""
    letters = ""
    while True:
        (now, least), options = _before(symbol, 1, ahead), list(_choices(symbol, state))
        options.insert(1, ("I", NEXT[state], INSERT))
        for letter, after, price in options:
            rest = now[after] + least if letter == "I" else ahead[after]
            if price + rest == now[state] + least:
                letters, state = letters + letter, after
                break
        if letters[-1] != "I":
            return letters, state


def _runs(symbols: list[str], copies: list[int]) -> list[list]:
    """Equal neighbours together: [symbol, turns]. All copies of a turn but the first have to go."""
    runs: list[list] = []
    for symbol, n in zip(symbols, copies, strict=True):
        for s, m in ((symbol, n),) if symbol == GONE else ((symbol, 1), (GONE, n - 1)):
            if m and runs and runs[-1][0] == s:
                runs[-1][1] += m
            elif m:
                runs.append([s, m])
    return runs


def cost_matrix(symbols: list[str], copies: list[int]) -> list[list[float]]:
    """The least cost from each state (row) to each state (column) over these turns."""
    columns, runs = [], _runs(symbols, copies)
    for j in range(4):
        ahead, total = tuple(0 if i == j else INF for i in range(4)), 0
        for symbol, n in reversed(runs):
            ahead, least = _before(symbol, n, ahead)
            total += least
        columns.append([c + total for c in ahead])
    return [list(row) for row in zip(*columns, strict=True)]


def choose_edits(symbols: list[str], copies: list[int], state: int = START, ahead: Costs = CLOSING) -> tuple[list[str], int]:
    """The letters for each row of turns, and the state after the last one."""
    costs = [ahead]
    for symbol, n in reversed(_runs(symbols, copies)):
        for _ in range(1 if symbol == GONE else n):
            costs.append(_before(symbol, n if symbol == GONE else 1, costs[-1])[0])
    costs.pop()
    edits, gone_before = [], False
    for symbol, n in zip(symbols, copies, strict=True):
        letters = ""
        if symbol != GONE:
            letters, state = _choose(symbol, state, costs.pop())
            gone_before, n = False, n - 1
        if n:  # deleting comes first in ASCII order, so nothing is inserted before these
            if not gone_before:
                costs.pop()
            letters, gone_before = letters + "D" * n, True
        edits.append(letters)
    return edits, state


def _line_up(turns: DataFrame) -> DataFrame:
    """One narrow row per distinct turn, in the order of the conversations, with its fault and copies."""
    text = F.rtrim(F.col("text"), F.lit(WHITE))
    rows = turns.select("conv_id", "turn", "role", "key", (text == "").alias("blank"), F.right(text, F.lit(1)).isin(".", "!", "?").alias("whole"))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    when = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    again = rows.groupBy("key").agg(F.min(when).alias("_first"), F.count(F.lit(1)).alias("_turns")).where("_turns > 1")
    rows = rows.join(again, "key", "left").withColumn("_seen", F.coalesce(when != F.col("_first"), F.lit(False)))
    fault = F.when(F.col("blank"), "blank").when(F.col("_seen"), "duplicate").when(~F.col("whole"), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("blank") | F.col("_seen"), GONE).when(F.col("whole"), known).otherwise(F.upper(known))
    rows = rows.select("conv_id", "turn", "role", "key", "copies", fault.alias("fault"), symbol.alias("symbol"))
    return ordered_positions(rows, [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("key")])


Piece = tuple[int | None, list[str], list[int]]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    """The conversations of a task, one after the other; the first and last may go on in other tasks."""
    now, symbols, copies = None, [], []
    for batch in batches:
        for conv, symbol, n in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "symbol", "copies")), strict=True):
            if symbols and conv != now:
                yield now, symbols, copies
                symbols, copies = [], []
            now = conv
            symbols.append(symbol)
            copies.append(n)
    if symbols:
        yield now, symbols, copies


def _at_edges(lined: DataFrame, summary: Callable[[Piece, int], list]) -> dict:
    """``summary`` of the first and last conversation of every task: {conversation: {task: summary}}."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last = TaskContext.get().partitionId(), None, None
        for piece in _pieces(batches):
            first, last = first or piece, piece
        found = [] if first is None else [first] if first[0] == last[0] else [first, last]
        values = [[float(x) for x in summary(piece, part)] for piece in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p in found], pa.int64()), pa.array([part] * len(found), pa.int32()), pa.array(values, pa.list_(pa.float64()))],
            ["conv_id", "part", "summary"],
        )

    out: dict = defaultdict(dict)
    for row in lined.select("conv_id", "symbol", "copies").mapInArrow(edges, "conv_id long, part int, summary array<double>").collect():
        out[row.conv_id][row.part] = row.summary
    return {conv: dict(sorted(parts.items())) for conv, parts in out.items() if len(parts) > 1}


def _long_conversations(lined: DataFrame) -> dict:
    """For conversations that span tasks: the state before and the costs ahead of each part."""
    matrices = _at_edges(lined, lambda piece, part: [c for row in cost_matrix(*piece[1:]) for c in row])
    ahead = {}
    for conv, parts in matrices.items():
        costs = CLOSING
        for part in reversed(parts):
            ahead[conv, part] = costs
            matrix = parts[part]
            costs = tuple(min(matrix[4 * i + j] + costs[j] for j in range(4)) for i in range(4))
            costs = tuple(c - min(costs) for c in costs)
    if not ahead:
        return {}
    ends = _at_edges(lined, lambda piece, part: [choose_edits(*piece[1:], s, ahead[piece[0], part])[1] for s in range(4)] if (piece[0], part) in ahead else [])
    found = {}
    for conv, parts in ends.items():
        state = START
        for part, after in parts.items():
            found[conv, part] = (state, ahead[conv, part])
            state = int(after[state])
    return found


REPAIR_COLUMNS = "conv_id long, turn long, role string, key string, copies long, fault string, symbol string, position long"


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, as one row per distinct turn in ``position`` order.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    NULL role or text counts as one space. Turns are ordered by ``turn`` (NULL first), ties by role
    and a hash of the text; ``copies`` equal rows are one row here. ``fault`` is ``blank``,
    ``duplicate``, ``truncated`` or NULL. ``edits`` has one letter per step: I(nsert) before a turn,
    then K(eep), R(erole) or D(elete) for each copy. ``text`` is NULL when the turn was deleted.
    What the end of a conversation lacks is added by ``repaired_turns`` and ``summarise``.
    """
    text, role = (F.coalesce(column(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    conv, turn = column("conv_id").cast("long"), column("turn").cast("long")
    named = F.concat(F.coalesce(conv.cast("string"), F.lit("-")), F.lit(":"), F.length(role), F.lit(":"), role, text)
    turns = conversations.select(conv.alias("conv_id"), turn.alias("turn"), role.alias("role"), text.alias("text"), F.md5(named.cast("binary")).alias("key"))
    lined = _line_up(turns).select(*[f.split()[0] for f in REPAIR_COLUMNS.split(", ")])
    spanning = _long_conversations(lined)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), []

        def kept() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held.append(batch)
                yield batch

        edits: list[str] = []
        for conv_id, symbols, copies in _pieces(kept()):
            edits += choose_edits(symbols, copies, *spanning.get((conv_id, part), (START, CLOSING)))[0]
            while held and len(held[0]) <= len(edits):
                n = len(held[0])
                yield _with(held.pop(0), edits[:n])
                del edits[:n]
        for batch in held:
            yield _with(batch, edits)

    edits = lined.mapInArrow(edited, REPAIR_COLUMNS + ", edits string")
    texts = turns.groupBy("key").agg(F.max("text").alias("text"))
    # Rows without a text to look up are spread by their position, which matches no key.
    stays = F.when(F.col("edits").rlike("[KR]"), F.col("key")).otherwise(F.col("position").cast("string"))
    return edits.withColumn("_stays", stays).join(texts.withColumnRenamed("key", "_stays"), "_stays", "left").drop("_stays", "key", "symbol")


def _with(batch: pa.RecordBatch, edits: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.string())], [*batch.schema.names, "edits"])


def _turns_of(role: str, text: str | None, edits: str, state: int) -> tuple[list[tuple[str, str]], int]:
    """The turns that a row leaves in the repaired conversation, and the state after them."""
    turns = []
    for letter in edits.rstrip("D"):
        if letter == "D":
            continue
        after = ALLOWED[role[0]][state] if letter == "K" else NEXT[state]
        turns.append((role if letter == "K" else ROLES[after], "" if letter == "I" else text))
        state = after
    return turns, state


def _closing_turns(state: int) -> list[tuple[str, str]]:
    turns = []
    while state not in (START, ASSISTANT):
        state = NEXT[state]
        turns.append((ROLES[state], ""))
    return turns


def _in_order(repairs: DataFrame) -> DataFrame:
    spark = repairs.sparkSession
    return repairs.repartition(shuffle_partitions(spark), "conv_id").sortWithinPartitions("conv_id", "position")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, dict]]:
    """Every row of ``repair`` with its conversation and whether it is that conversation's first."""
    now = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv_id"], row["conv_id"] != now, row
            now = row["conv_id"]


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, number, out = None, START, 0, []

        def add(turns: list[tuple[str, str]]) -> None:
            nonlocal number
            for role, text in turns:
                out.append((conv, number, role, text))
                number += 1

        for conv_id, first, row in _by_conversation(batches):
            if first:
                add(_closing_turns(state))
                conv, state, number = conv_id, START, 0
            turns, state = _turns_of(row["role"], row["text"], row["edits"], state)
            add(turns)
            if len(out) > 5000:
                yield _batch(out, TURN_TYPES)
                out = []
        add(_closing_turns(state))
        yield _batch(out, TURN_TYPES)

    return _in_order(repairs).mapInArrow(written, "conv_id long, turn long, role string, text string")


TURN_TYPES = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SUMMARY_TYPES = {"conv_id": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}
PRICES = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}


def _batch(rows: list[tuple], types: dict) -> pa.RecordBatch:
    values = zip(*rows, strict=True) if rows else ([] for _ in types)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types.values(), strict=True)], list(types))


class _Summary:
    """Counts and digests of one conversation, row by row; holds no texts."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.counts, self.audit, self.digest = conv_id, dict.fromkeys(COUNTS, 0), [], hashlib.sha256()
        self.state, self.before, self.lowest, self.turn, self.turns, self.written = START, None, None, None, 0, False

    def add(self, row: dict) -> None:
        counts, n, initial, turn = self.counts, row["copies"], row["role"][:1], row["turn"]
        if turn is not None:
            self.lowest = turn if self.lowest is None else self.lowest
            self.turns += turn != self.turn
            self.turn = turn
        # Copies of a turn are duplicates of it, unless all are blank.
        if row["fault"] in ("blank", "duplicate"):
            counts[row["fault"]] += n
        else:
            counts["duplicate"] += n - 1
            counts["truncated"] += row["fault"] == "truncated"
            counts["cost"] += row["fault"] == "truncated" and row["text"] is not None
        counts["illegal"] += n - 1 + (self.before is not None and self.before + initial not in ("su", "ua", "au"))
        self.before = initial
        turns, self.state = _turns_of(row["role"], row["text"], row["edits"], self.state)
        self._write(turns, row["edits"])

    def _write(self, turns: list[tuple[str, str]], edits: str) -> None:
        self.counts["cost"] += sum(edits.count(letter) * price for letter, price in PRICES.items())
        self.audit.append(edits)
        for role, text in turns:
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written = True

    def finished(self) -> tuple:
        closing = _closing_turns(self.state)
        self._write(closing, "I" * len(closing))
        if self.turns:
            self.counts["gaps"] = self.turn - self.lowest + 1 - self.turns
        return self.conv_id, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def summarise(repairs: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the result.

    A digest needs the turns in order, so each conversation is read by one task, but as a
    stream: a task holds the letters of one conversation and no texts.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        for conv_id, first, row in _by_conversation(batches):
            if first:
                if now is not None:
                    out.append(now.finished())
                now = _Summary(conv_id)
            now.add(row)
            if len(out) > 5000:
                yield _batch(out, SUMMARY_TYPES)
                out = []
        if now is not None:
            out.append(now.finished())
        yield _batch(out, SUMMARY_TYPES)

    schema = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"
    return _in_order(repairs).mapInArrow(summed, schema)
