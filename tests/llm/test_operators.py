"""Each operator on small made-up rows, odd ones included, against brute force or worked-out answers."""

from __future__ import annotations

import math
import os
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import frames, language, lattice, licences, neighbours, pages, personal, sampling, simhash

# Made-up rows: NULL and blank texts, a repeated row, a NULL id, and a column named like an output.
ODD = [(1, None, "x"), (2, "", "x"), (3, "  \n", "x"), (4, "The cat sat on the mat", "x"), (4, "The cat sat on the mat", "x"), (None, "the  CAT sat on the mat", "x"), (6, "1234", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, fingerprint string").cache()


def test_fingerprints_link_as_brute_force_says():
    pick = np.random.default_rng(1)
    values = np.unique(np.concatenate([v ^ (np.uint64(1) << pick.integers(0, 64, 30).astype(np.uint64)) for v in pick.integers(0, 2**62, 5).astype(np.uint64)]))
    for radius in (1, 2, 3):
        near = np.unpackbits(simhash.links_within(values, radius).view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
        assert near.tolist() == [[int(int(a ^ b).bit_count() <= radius) for b in values] for a in values]


@pytest.mark.parametrize("bucket_size", [2, 2048])
def test_near_links_join_chains_in_any_bucket_size(spark, bucket_size):
    chain, n = [0], 0
    for bit in range(0, 60, 2):  # each differs from the one before in two bits, and from the first in many
        n |= 3 << bit
        chain.append(n)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*chain, 0x5555555555555555])], "doc_id long, fingerprint long")
    edges = simhash.near_links(rows, 2, bucket_size)
    assert edges.count() > 0
    found = {r.doc_id: r.component_id for r in simhash.add_component(rows).collect()}
    assert set(found[i] for i in range(len(chain))) == {0} and found[len(chain)] == len(chain)


def test_near_copies_of_odd_documents(odd):
    rows = simhash.add_component(simhash.add_fingerprint(odd)).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(ODD) and groups == {1: 1, 2: 1, 3: 1, 4: 4, None: 4, 6: 6}
    assert sorted(r.doc_id for r in simhash.keep_one(odd).collect()) == [1, 4, 6]
    assert simhash.keep_one(odd.limit(0)).count() == 0


def test_sampling_estimates_weighted_overlap(odd):
    sampler = sampling.WeightedSampler(2048)
    a, b = "a a a b c d e f", "a b b c d x y"
    x, y = sampling.terms(a), sampling.terms(b)
    truth = sum((x & y).values()) / sum((x | y).values())
    assert abs(sampling.likeness(sampler.fingerprint(a), sampler.fingerprint(b)) - truth) < 0.05
    prints = [r.fingerprint for r in sampling.add_sample(odd).orderBy("doc_id").collect()]
    assert prints[1] == prints[2] == prints[3] == "0" * 512 and prints[4] == prints[5] == prints[0]


def test_next_document_crosses_partitions(spark):
    texts = {i: f"{'word ' * i}{i}" for i in range(40)}
    rows = sampling.compare_with_next(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == 40
    assert any(r.near_next * 64 % 1 for r in rows) and all(r.near_next * 128 % 1 == 0 for r in rows)
    import hashlib

    for r in rows:
        text, after = texts[r.doc_id], texts[(r.doc_id - 1) % 40]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_language_of_unseen_words_and_odd_rows(spark, odd):
    labelled = spark.createDataFrame(
        [("the thing is that they think", "en"), ("der die das und nicht schlecht", "de"), (None, "en"), ("x", None)], "text string, lang string"
    )
    model = language.train(labelled)
    scores = language._Scores(model)
    assert language.predict(scores, "thinking thinks")[0] == "en" and language.predict(scores, "schlechte nichts")[0] == "de"
    rows = {r.doc_id: r.lang_pred for r in language.add_language(odd, model).collect()}
    assert rows == {1: "und", 2: "und", 3: "und", 4: "en", None: "en", 6: "und"}
    assert {r.lang_pred for r in language.add_language(odd, language.train(labelled.limit(0))).collect()} == {"und"}


def test_likelihood_sums_over_all_segmentations(spark, odd):
    pieces = [b" ", b" a", b"a", b"b", b"ab", lattice.END]
    model = lattice.Lattice(pieces, np.log([0.1, 0.2, 0.2, 0.2, 0.2, 0.1]))
    # " ab" is " "+"ab", " "+"a"+"b" or " a"+"b".
    assert math.exp(model.word(b"ab")) == pytest.approx(0.1 * 0.2 + 0.1 * 0.2 * 0.2 + 0.2 * 0.2)
    corpus = lattice.train(odd, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), frequent=2)
    rows = lattice.add_score(odd, corpus).collect()
    counts = Counter(w for _, t, _ in ODD for w in (t or "").lower().split())
    total, distinct = sum(counts.values()) + len(ODD), len(counts) + 1
    assert len(rows) == len(ODD) and corpus.tokens == total
    base = sum(math.log10((c + 1) / (total + distinct + 1)) for c in [*map(counts.__getitem__, "the cat sat on the mat".split()), len(ODD)])
    assert [r.base_score for r in rows if r.doc_id == 4] == pytest.approx([base, base])
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in rows)


def test_personal_data_spans_and_redaction(spark, odd):
    # Invented addresses and numbers.
    text = "Mail é.x@mail.example.com, call +1 (555) 555-0100; card 4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.256 or 10.0.0.25."
    spans = [(personal.KINDS[k], text[s:e]) for s, k, e in personal.base_spans(text)]
    assert spans == [("email", ".x@mail.example.com"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    model = personal.train(odd)
    secret = spark.createDataFrame([('token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" and 10.1.2.3',), (None,)], "text string")
    assert [r.text for r in personal.redact(secret, model).collect()] == ['token = "[credential]" and [ip]', None]
    assert all(r.spans == [] for r in personal.add_spans(odd, model).collect())


def test_names_are_whole_runs_without_titles():
    # Invented people.
    text = "Dear Dr Maria Lopez, Juan Carlos Garcia and Élodie Martin met Ángel Ruiz, Jean-Pierre O'Neil and Frau Müller."
    found = {text[s:e]: pattern for (s, _, e), pattern in personal.candidates(text, [])}
    assert list(found) == ["Maria Lopez", "Juan Carlos Garcia", "Élodie Martin", "Ángel Ruiz", "Jean-Pierre O'Neil", "Müller"]
    assert [name for name, pattern in found.items() if pattern[3]] == ["Maria Lopez", "Müller"]


def test_licences_in_order(spark):
    docs = spark.createDataFrame(
        [(1, "Intro.\nReleased under the MIT License.\nText"), (2, None), (3, "LICENSED!! UNDER!! CC BY-NC 4.0."), (4, "Our license is a secret."),
         (5, "Unless the above copyright. " + ". ".join(licences.SENTENCES[s].capitalize() for s in licences.RULES["BSD-3-Clause"]) + "."),
         (6, ". ".join(licences.SENTENCES[s] for s in reversed(licences.RULES["MIT"])))],
        "doc_id long, text string",
    )
    found = {r.doc_id: r.licences for r in licences.add_licences(docs).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["CC-BY-NC-4.0"], 4: [], 5: ["BSD-3-Clause"], 6: []}


PUBLISHED = {
    "MIT": """Copyright (c) 2020 Somebody
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}


def test_published_licences_however_wrapped(spark):
    def wrapped(text, mark=""):
        return "\n".join(mark + line for paragraph in text.split("\n") for line in textwrap.wrap(paragraph, 72) or [""])

    forms = {"as published": str, "wrapped": wrapped, "comment": lambda t: wrapped(t, " * "), "one line": lambda t: " ".join(t.partition("Somebody\n")[2].split() or t.split())}
    rows = [(name, form, change(text)) for name, text in PUBLISHED.items() for form, change in forms.items()]
    rows.append(("MIT", "line among others", "A heading\nReleased under the MIT License\nmore text"))
    found = licences.add_licences(spark.createDataFrame(rows, "name string, form string, text string")).collect()
    assert [(r.name, r.form, r.licences) for r in found if r.licences != [r.name]] == []


def test_fingerprint_blocks_equal_all_comparisons():
    pick = np.random.default_rng(9)
    base = pick.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ np.uint64(1 << 62), base[:9] ^ np.uint64(5), base[:5] ^ np.uint64(0x8001)]))
    near = np.unpackbits(simhash.links_within(values, 2, block=7).view(np.uint8), axis=1, bitorder="little")
    expected = [[int(a ^ b).bit_count() <= 2 for b in values] for a in values]
    assert near[:, : len(values)].tolist() == expected and not near[:, len(values) :].any()


def test_least_counts_reach_no_more_rows_than_asked(spark):
    pick = np.random.default_rng(6)
    counts = {"a": (pick.pareto(0.5, 900) * 10 + 1).astype(int).tolist(), "b": [7] * 50, "c": [1, 2, 3]}
    table = spark.createDataFrame([(part, n) for part, values in counts.items() for n in values], "part string, n long")
    least = frames.least_counts(table, 40)
    reached = {part: sum(n >= least[part] for n in values) for part, values in counts.items()}
    assert 30 <= reached["a"] <= 40 and reached["b"] == 0 and reached["c"] == 3
    assert frames.least_counts(table.where("false"), 40) == {}


def test_a_small_language_keeps_its_own_words(spark):
    small = [("da", f"{w} hygge") for w in ("smørrebrød", "æble", "kærlighed")]
    large = [("en", " ".join(f"{a}{b}ing{i % 9}" for b in "bcdfghklm")) for i, a in enumerate("aeiouy" * 20)]
    model = language.train(spark.createDataFrame(small + large, "lang string, text string"), words=8, ngrams=400)
    assert "hygge" in model.words and len(model.words) <= 8 and len(model.ngrams) <= 400


def test_notices_by_tag_short_name_and_heading(spark):
    bsd2, bsd3 = (". ".join(licences.SENTENCES[s] for s in licences.RULES[name]) for name in ("BSD-2-Clause", "BSD-3-Clause"))
    cases = [
        ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-or-later OR Apache-2.0) */", ["Apache-2.0", "GPL-2.0"]),
        ("Licensed under MIT.", ["MIT"]),
        ("MIT License\n\nCopyright Ann", ["MIT"]),
        ("Released under the GPLv3.", ["GPL-3.0"]),
        ("This project is dual-licensed under the MIT License and the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
        ("Distributed under the GNU LGPL v3, see the file COPYING.", ["LGPL-3.0"]),
        ("The text is available under the Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("He studied at MIT. A driving license is required.", []),
        ("The band was released under pressure and without licence.", []),
        (f"{bsd2}. {bsd3}.", ["BSD-2-Clause", "BSD-3-Clause"]),
        (f"{bsd3}. {bsd2}.", ["BSD-2-Clause", "BSD-3-Clause"]),
    ]
    found = licences.add_licences(spark.createDataFrame(cases, "text string, expected array<string>")).collect()
    assert [(r.text, r.licences) for r in found if r.licences != r.expected] == []


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One  <b>two</b>\nthree.<p>So."
        "<div class='comments'><p>First! I liked this long article a lot.</p></div></article><aside>Buy this thing now, it is good.</aside><footer>&copy; me</footer>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>unclosed <a href='x")], "page_id long, html string")
    texts = {r.page_id: r.text for r in pages.add_main_text(rows, pages.train(rows)).collect()}
    assert texts[1] == "A & B\nOne two three.\nSo." and texts[2] == texts[3] == ""


def test_article_keeps_formulas_and_paragraphs_with_telling_class_names(spark):
    page = (
        "<body><nav class='top-nav'><a href='/'>Home</a></nav><article><p>The area is <math><mi>a</mi><mo>+</mo><mn>2</mn></math> here.</p>"
        "<div class='share-price'>The share price rose by nine percent this week.</div><p>See <object data='x'>the old drawing</object> below.</p>"
        "<div class='share-buttons'>Share this now with all of your friends.</div></article><footer class='site-footer'>&copy; me</footer></body>"
    )
    rows = spark.createDataFrame([(1, page)], "page_id long, html string")
    text = pages.add_main_text(rows, pages.train(rows)).first().text
    assert text == "The area is a+2 here.\nThe share price rose by nine percent this week.\nSee the old drawing below."


def test_minimum_cut_is_the_best_labelling():
    pick = np.random.default_rng(2)
    for _ in range(50):
        gain, links = pick.normal(size=7).tolist(), [(i, j, float(pick.random() * 2)) for i in range(7) for j in range(i) if pick.random() < 0.5]

        def worth(label):
            return sum(g for g, chosen in zip(gain, label, strict=True) if chosen) - sum(w for a, b, w in links if label[a] != label[b])

        best = max(worth([bool(k >> i & 1) for i in range(7)]) for k in range(128))
        assert worth(pages.minimum_cut(gain, links)) == pytest.approx(best)


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    pick = np.random.default_rng(4)
    vectors = [(i, v) for i, v in enumerate(pick.normal(size=(60, 8)).astype(np.float32).tolist())]
    vectors += [(100 + i, vectors[0][1]) for i in range(30)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (5, vectors[5][1])]
    rows = neighbours.nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect()
    known = {i: np.array(v, float) for i, v in vectors if i < 200}
    for query in (i for i in known if i % 20 == 0):
        expected = sorted((-float(known[query] @ v), i) for i, v in known.items() if i != query)[:5]
        assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == query] == [i for _, i in expected]


def test_search_goes_on_until_the_best_are_visited(spark):
    # Each node knows only the next, which is nearer to the first node than all before it.
    rows = [(i, [float(i + 1), 0.0], [(float(i + 2), i + 1)] if i < 9 else []) for i in range(10)]
    graph = spark.createDataFrame(rows, "node long, v array<float>, near array<struct<score: float, b: long>>").select("node", neighbours._coded("v").alias("code"), "near")
    found = neighbours.search_graph(graph, graph.where("node = 0").select("node")).first().found
    assert [n.b for n in found] == list(range(9, 0, -1))


def test_vectors_of_many_shards_are_found_with_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 2000, raising=False)
    values = np.random.default_rng(5).normal(size=(5000, 16)).astype(np.float32)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<float>")
    spark.sparkContext.setJobGroup("search", "search")
    rows = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("search"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    scores = values[::20].astype(float) @ values.T.astype(float)
    scores[np.arange(250), np.arange(250) * 20] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    assert len(rows) == 250 * 20
    assert sum(r.vec_id in nearest[r.query_id // 20] for r in rows) >= 0.95 * len(rows)
    # However long building and searching take to settle, they do so within a task.
    assert jobs <= 60
