"""Every cleaning stage on made-up documents, odd ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline

ENGLISH = "the cat sat on the mat and the dog ran to the house with a ball"
GERMAN = "der hund lief mit dem ball in das haus und die katze schlief auf dem bett"
# Made-up documents, with a made-up address.
DOCS = [
    (1, ENGLISH, "en", "a", 1, "x"), (2, GERMAN, "de", "a", 1, "x"), (3, ENGLISH + " again", None, "b", 1, "x"), (4, None, "en", None, None, "x"),
    (5, "", None, "b", 0, "x"), (6, "½ 123 …", "en", "b", 7, "x"), (7, "zyx", "en", "b", 3, "x"), (8, GERMAN, None, "c", 1, "x"),
    (9, "write to jane.roe@example.org about the house and the dog", "en", "c", 1, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, n_chars long, _predicted string").cache()


def test_language_stage_rejects_texts_without_letters(spark, docs):
    kept = {r.doc_id: r for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert sorted(kept) == [1, 2, 3, 7, 8, 9]
    assert kept[3].lang == "en" and kept[8].lang == "de" and kept[1]._predicted == "x"


def test_near_copy_stage_keeps_one_of_each_group(spark, docs):
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids & {2, 8}) == 1 and {1, 7, 9} <= ids


def test_personal_data_stage_keeps_every_document(spark, docs):
    rows = {r.doc_id: r for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert len(rows) == len(DOCS) and "jane.roe@example.org" not in rows[9].text
    assert rows[9].n_chars == len(rows[9].text) and rows[1].text == ENGLISH


def test_packing_stage_holds_every_document(spark, docs):
    assert {r.doc_id for r in corpus_pipeline.packed_sequences(spark, docs, "").collect()} == set(range(1, 10))


def test_stages_accept_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
