"""The operators applied to the stored tables of a folder.

Each job takes ``(spark, folder)`` and returns a DataFrame. The folder holds
``documents``, ``pages`` and ``embeddings`` as Parquet. Vocabulary files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import alignment, bpe, language, lattice, licences, mixing, neighbours, packing, pages, personal, sampling, simhash
from spendscope.llm.frames import read_table
from spendscope.session import stored


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int) -> Column:
    """Whether a document is kept from training: the third of ``parts`` by a checksum of its id; a NULL id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    definition = bpe.read_definition(vocabulary_path("byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = bpe.decode(bpe.encode(docs, definition), definition)
    return rows.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into windows of 2048: one row per piece, with a checksum of its ids."""
    definition = bpe.read_definition(vocabulary_path("word_bpe_49k.json"))
    pieces = packing.pack(read_table(spark, folder, "documents"), definition)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    prints = stored(simhash.add_fingerprint(docs).select("doc_id", "fingerprint"))
    return simhash.add_component(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def likeness_to_next(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampled fingerprint, compared with the next document and with a mixture of both."""
    return sampling.compare_with_next(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", _held_out(4).alias("held_out"), "text", "lang")
    model = language.train(docs.where("not held_out"))
    return language.add_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a subword model of the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", _held_out(7).alias("held_out"), "text")
    model = lattice.train(docs.where("not held_out"), vocabulary_path("piece_bpe_32k.model"))
    return lattice.add_score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts of the checked kinds, their digest, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = personal.add_spans(docs, personal.train(docs)).select("doc_id", "spans")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE_KINDS))
    return rows.select(
        "doc_id", *map(counted, personal.BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    table = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return pages.add_main_text(table, pages.train(table)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all others."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes, and the licence sentences it holds in their order."""
    rows = licences.add_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.array_join("licences", ",").alias("licences"), F.array_join("licence_sentences", ",").alias("sentences"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that each document gives to a mix in which the sources weigh 5, 2 and 1 in turn."""
    rows = mixing.mix_by_weight(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "size", F.col("group_size").alias("source_size"), "target", (F.col("size") * F.col("copies")).alias("taken"), F.col("group").alias("source"), "rate"
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are in the whole table."""
    paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    aligned = alignment.align(read_table(spark, folder, "documents"), *paths)
    rows = alignment.score_links(aligned, alignment.read_vocabularies(*paths))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
