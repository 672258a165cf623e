"""Conversation repair on made-up turns, against a search over all repairs."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from spendscope.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows):
    """Cost, letters and turns of the best repair, by trying edits in order of cost and then of letters."""
    seen, faults = set(), []
    for role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return faults, cost, letters, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        ways = [(cost + 2, letters + "I", at, r[0], (*out, (r, ""))) for r in new]
        if at < len(rows):
            (role, text), extra = rows[at], faults[at] == "truncated"
            ways.append((cost + 3, letters + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                ways += [(cost + 2 + extra, letters + "R", at + 1, r[0], (*out, (r, text))) for r in new]
                if role[:1] and role[:1] in FOLLOWS[last]:
                    ways.append((cost + extra, letters + "K", at + 1, role[0], (*out, (role, text))))
        for way in ways:
            heapq.heappush(heap, way)


@pytest.fixture(scope="module")
def made_up(spark):
    """Short conversations and one that is far longer than a task's share of all turns."""
    pick, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(600 if conv == 30 else pick.randrange(1, 9)):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            text = pick.choice(["Yes.", "No!", "cut off", "", " \n", None, f"Number {pick.randrange(50)}.", f"Part {turn}"])
            rows += [(None if conv == 7 else conv, None if pick.random() < 0.02 else turn + turn // 5, role, text, "x")] * pick.choice([1, 1, 1, 1, 2, 5])
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(5)


def test_repairs_are_the_cheapest_ones(made_up):
    rows = defaultdict(list)
    for r in made_up.collect():
        role, text = (" " if v is None else v for v in (r.role, r.text))
        key = hashlib.md5(f"{'-' if r.conv_id is None else r.conv_id}:{len(role)}:{role}{text}".encode()).hexdigest()
        rows[r.conv_id].append((r.turn is not None, r.turn or 0, role, key, text))
    repairs = conversations.repair(made_up)
    assert repairs.count() < made_up.count()
    got = {r.conv_id: r for r in conversations.summarise(repairs).collect()}
    turns = defaultdict(list)
    for r in conversations.repaired_turns(repairs).collect():
        turns[r.conv_id].append((r.turn, r.role, r.text))
    assert set(got) == set(rows)
    for conv, members in rows.items():
        ordered = [(m[2], m[4]) for m in sorted(members)]
        faults, cost, letters, out = _cheapest(ordered)
        found = got[conv]
        assert (found.cost, found.audit) == (cost, letters), conv
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert sorted(turns[conv]) == [(i, r, t) for i, (r, t) in enumerate(out)]
        assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        known = {m[1] for m in members if m[0]}
        assert found.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        initials = "".join(r[:1] or "?" for r, _ in ordered)
        assert found.illegal == sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def test_a_run_of_any_length_costs_as_much_as_its_turns():
    for symbol in "suaxSUAXd":
        ahead, total = conversations.CLOSING, 0
        for _ in range(13):
            ahead, least = conversations._before(symbol, 1, ahead)
            total += least
        assert conversations._before(symbol, 13, conversations.CLOSING) == (ahead, total)
    # A million copies of a turn: one stays, the others are deleted.
    edits, state = conversations.choose_edits(["u"], [10**6])
    assert edits == ["K" + "D" * (10**6 - 1)] and state == conversations.USER


def test_an_empty_table_has_no_repairs(made_up):
    assert conversations.summarise(conversations.repair(made_up.limit(0))).count() == 0
