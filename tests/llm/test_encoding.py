"""Token ids against the tokenizers library, and packing of every token."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendscope.llm import bpe, packing

PARTS = ["a", "B", "the", " ", "  ", "\n", "'s", "'LL", "é", "1", ".", ",", "½", "中文", "<|endoftext|>", "<|ENDOFTEXT|>", "\xa0", "\x1c", "́", "İ", "!!", "😀", "x" * 50]


def _texts() -> list[str]:
    pick = random.Random(5)
    return ["", " ", "aaaa" * 500, *("".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(3000))]


@pytest.fixture(scope="module")
def definitions() -> dict[str, str]:
    return {n: bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json")) for n in ("byte_bpe_50k", "word_bpe_49k")}


def test_byte_level_ids_equal_rank_order_merging(definitions):
    ours, library = bpe.ByteVocabulary(definitions["byte_bpe_50k"]), Tokenizer.from_str(definitions["byte_bpe_50k"])
    for text in _texts():
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == text


def test_word_ids_equal_the_library(definitions):
    ours, library = packing.WordTokens(definitions["word_bpe_49k"]), Tokenizer.from_str(definitions["word_bpe_49k"])
    for text in _texts():
        assert np.frombuffer(ours.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("max_open", [3, 1000])
def test_windows_hold_every_token_once(max_open):
    pick, packer, seen, lengths = random.Random(3), packing.LevelPacker(64, max_open), {}, []
    sizes = [pick.randint(1, 200) for _ in range(500)]

    def take(windows):
        for pieces in windows:
            lengths.append(sum(map(len, pieces)))
            for p in pieces:
                seen.setdefault(p.doc, []).append((p.start, p.ids))

    for doc, n in enumerate(sizes):
        take(packer.add(packing.Piece(doc, n, 0, np.arange(n, dtype="<u4").tobytes())))
    take(packer.finish())
    for doc, n in enumerate(sizes):
        assert np.frombuffer(b"".join(ids for _, ids in sorted(seen[doc])), "<u4").tolist() == list(range(n))
    assert sum(lengths) == sum(sizes)
    assert all(n == 64 or n.bit_count() == 1 for n in lengths)


def test_packed_rows_of_odd_documents(spark, definitions):
    docs = spark.createDataFrame([(1, None, 7), (1, "", 7), (None, "Some text", 7), (2, "word " * 3000, 7)], "doc_id long, text string, length int")
    rows = packing.pack(docs.coalesce(1), definitions["word_bpe_49k"]).collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows if r.start == 0) == [(0, 3), (1, 1), (1, 1), (2, 3001)]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.token_ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert packing.pack(docs.limit(0), definitions["word_bpe_49k"]).count() == 0
