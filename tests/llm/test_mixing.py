"""Mixing on small rows that the tests make up, against worked-out targets and direct sums."""

from __future__ import annotations

from collections import defaultdict

import pytest

from spendscope.llm import mixing


def _mixed(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.group].append(r)
    return by_source


def test_targets_follow_weights_up_to_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 600), ("c", 200), ("Z", 190), (None, 0)], "group string, size long")
    got = {r.group: r.target for r in mixing.weighted_targets(sizes, "group").collect()}
    # Code point order Z, a, b, c, NULL: weights 5, 2, 1, 5, 2. Of 1000 tokens, a stops at 30 and NULL at 0;
    # Z stops at 570 of the 970 left (5/11 of them would be 441), so b and c share by weight.
    level = 970 / 11
    assert got == pytest.approx({"Z": 5 * level, "a": 30.0, "b": level, "c": 5 * level, None: 0.0})


def test_a_mix_meets_its_targets_with_whole_copies(spark):
    docs = [(i, f"s{i % 4}" if i % 9 else None, " ".join(["w"] * (1 + i * 37 % 101)), "x") for i in range(400)]
    docs += [(500, "s0", None, "x"), (501, "s1", " \n", "x"), (502, "s2", "w " * 3000, "x"), (7, "s3", "w " * 8, "x"), (None, "s3", "w", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string, rate string")
    rows = mixing.mix_by_weight(frame).collect()
    assert len(rows) == len(docs)
    for source, members in _mixed(rows).items():
        assert sum(r.size for r in members) == members[0].group_size, source
        assert sum(r.size * r.copies for r in members) == pytest.approx(members[0].target, abs=3)
        assert all(0 <= r.copies <= 3 and abs(r.copies - r.rate) < 1 for r in members)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.mix_by_weight(frame).collect()), key=repr)
    assert mixing.mix_by_weight(frame.limit(0)).count() == 0


def test_two_groupings_are_balanced_together(spark):
    rows = [(i, f"s{i % 3}", "de" if i % 5 < 2 else "en", 1 + i % 17) for i in range(900)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long")
    total = sum(r[3] for r in rows)
    wanted = {"source": {"s0": 0.5 * total, "s1": 0.3 * total, "s2": 0.2 * total}, "lang": {"de": 0.6 * total, "en": 0.4 * total}}
    targets = {c: spark.createDataFrame(list(t.items()), f"{c} string, target double") for c, t in wanted.items()}
    cells = mixing.document_rates(sizes, targets).collect()
    for c, t in wanted.items():
        for group, target in t.items():
            assert sum(r._tokens * r.rate for r in cells if r[c] == group) == pytest.approx(target, rel=1e-6)
    taken = mixing.add_copies(sizes, targets).collect()
    assert sum(r.size * r.copies for r in taken if r.lang == "de") == pytest.approx(0.6 * total, abs=10)


def test_the_mix_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string")
    copies = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "doc_id long, copies long")
    assert sorted((r.doc_id, r.text) for r in mixing.repeat_documents(docs, copies).collect()) == [(1, "a"), (1, "a"), (3, None)]
