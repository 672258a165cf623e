"""Cleaning a document table for language-model training, from raw documents to packed sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. It works on all
documents that the stage before it kept. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import bpe, jobs, language, packing, personal, simhash
from spendscope.llm.frames import read_table
from spendscope.session import ensure_checkpoint_dir

# Documents whose language is less certain than this are rejected, if they have enough words to judge by.
LEAST_CERTAINTY, ENOUGH_WORDS = 0.5, 10


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents without letters or without a clear language; fills in missing language labels.

    Short texts stay: a few rare words can't settle a language. Repeated rows stay, an
    empty table stays empty. Without any label nothing can be learnt and nothing is kept.
    """
    names = tuple(f"_{uuid.uuid4().hex}" for _ in range(2))  # no column of the input has these names
    predicted, certainty = map(F.col, names)
    judged = language.add_language(docs, language.train(docs), names=names)
    clear = (certainty >= LEAST_CERTAINTY) | (F.regexp_count("text", F.lit(r"\S+")) < ENOUGH_WORDS)
    kept = judged.where((predicted != language.UNKNOWN) & clear)
    return kept.withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one(docs, shingle=3, radius=2)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind; every document stays."""
    clean = personal.redact(docs, personal.train(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences of 2048."""
    return packing.pack(docs, bpe.read_definition(jobs.vocabulary_path("word_bpe_49k.json")))


STAGES = [
    ("known_language", known_language),
    ("without_near_copies", without_near_copies),
    ("without_personal_data", without_personal_data),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to ``documents``; each result is stored in the shared checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    base = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
