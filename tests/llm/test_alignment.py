"""Token alignment on small made-up texts, against a plain comparison of every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from spendscope.llm import alignment

# Made-up texts: white space of all kinds, special tokens as text, a piece's own space mark, long runs.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "  two  spaces\n\n line\t", "end\n", "a\n b c", "</s> <|endoftext|> <0x41>",
    "x ▁ y", "Élodie wohnt in Köln, 日本語 ok", "it's 'll go 12a " * 3, "\n" * 6000 + "x", "b  c d", "w" * 300,
]


@pytest.fixture(scope="module")
def paths():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _plainly(text, v):
    """Groups and links of one text, by comparing all tokens of one side with all of the other."""
    if not text:
        return "", []
    a, b = v.slow_a.encode(" " + text, add_special_tokens=False).ids, v.encode_b.encode(text)
    if b"".join(v.bytes_b[i] for i in b) != (" " + text).encode():
        return "", []
    spans = []
    for ids, table in ((a, v.bytes_a), (b, v.bytes_b)):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(table[i])))
            at = side[-1][2]
        spans.append(side)
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e] if len(a) < 2000 else None
    groups = defaultdict(lambda: ([], []))
    common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    for k, side in enumerate(spans):
        at = 0
        for i, _, e in side:
            while e > common[at]:
                at += 1
            groups[at][k].append(str(i))
    return ";".join(f"{','.join(x)}|{','.join(y)}" for _, (x, y) in sorted(groups.items())), links


def test_alignment_equals_a_comparison_of_all_tokens(spark, paths):
    v = alignment.read_vocabularies(*paths)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    aligned = alignment.align(rows, *paths)
    got = {r.doc_id: r for r in alignment.score_links(aligned, v).collect()}
    assert len(got) == len(TEXTS)
    plain = [_plainly(t, v) for t in TEXTS]
    # The text of 6000 line breaks has too many pairs for the plain way: its links are one per step.
    links = {r.doc_id: Counter({(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(r.pairs, r.times)}) for r in aligned.collect()}
    counts = Counter(pair for found in links.values() for pair in found)
    top = defaultdict(int)
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    for i, (groups, expected) in enumerate(plain):
        assert got[i].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else ""), TEXTS[i]
        if expected is not None:
            assert links[i] == Counter(expected)
        assert got[i].n_links == sum(links[i].values()) == got[i].n_a + got[i].n_b - got[i].n_groups
        assert got[i].count_sum == sum(counts[p] * n for p, n in links[i].items())
        assert got[i].n_best == sum(n for p, n in links[i].items() if counts[p] == top[p[0]])
    assert {(r.id_a, r.id_b): r.documents for r in alignment.token_pairs(aligned, v).collect()} == counts


def test_blocks_do_not_change_the_counts(spark, paths):
    rows = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)]) for i in range(60)], "doc_id long, text string")
    v = alignment.read_vocabularies(*paths)
    scored = [alignment.score_links(alignment.align(r, *paths), v).orderBy("doc_id").collect() for r in (rows.coalesce(1), rows.repartition(7))]
    assert scored[0] == scored[1]
    assert alignment.score_links(alignment.align(rows.limit(0), *paths), v).count() == 0
