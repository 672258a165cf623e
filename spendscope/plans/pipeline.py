"""The whole review run, and the composed stages that queries read.

Stage order: ingest -> clean -> validate -> engineer features -> score ->
rank -> review. In a publishing run the records and the ledger are first
stored as Parquet in a staging folder the run creates (this also cuts lineage: later
stages read the stored ledger instead of recomputing ingestion). The CSV
tables appear together once all are written, so a failed run leaves the previous
versions in place.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendscope.functions.text import col
from spendscope.operators.clean import clean_ledger
from spendscope.operators.peers import PERCENTILE_COLUMNS, ROW_KEY, engineer_features, ledger_statistics
from spendscope.operators.quality import validation_report
from spendscope.operators.review import RANKED_BY, review_dataset, review_rank
from spendscope.operators.rules import score_records
from spendscope.plans.storage import publish_outputs, read_outputs, remove_own_folder
from spendscope.session import stored, write_parquet
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings
from spendscope.sources.ingest import checkpointed, ingest_returns
from spendscope.sources.tables import LandedInputs

TABLE_NAMES = ("ingested", "cleaned", "validation", "scored", "review")


@dataclass(frozen=True)
class RunTables:
    ingested: DataFrame
    cleaned: DataFrame
    validation: DataFrame
    scored: DataFrame
    review: DataFrame

    def as_dict(self) -> dict:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def scored_rows(ledger: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Features, flags, explanations, priority and the global review rank over a ledger, which should be stored.

    Only percentiles and ranks depend on other rows. They are worked out on the few columns
    that they need and joined to the ledger once, by hash, so that whole rows are moved once and
    never sorted. All other columns follow from a row and the statistics of its peer group.
    """
    stats = checkpointed(ledger_statistics(ledger))
    scores = score_records(engineer_features(ledger, stats), settings)
    placed = review_rank(scores.select(*ROW_KEY, *RANKED_BY, *PERCENTILE_COLUMNS.values()))
    placed = placed.select(*ROW_KEY, *PERCENTILE_COLUMNS.values(), "review_rank")
    rows = ledger.join(placed.hint("shuffle_hash"), list(ROW_KEY))
    ranked = score_records(engineer_features(rows, stats), settings)
    return ranked.select(*[col(c) for c in ranked.columns if c != "review_rank"], "review_rank")


def build_run(inputs: LandedInputs, settings: ReviewSettings = DEFAULT_SETTINGS) -> RunTables:
    """The five tables of a run; ingested rows and the ledger are stored, nothing is published."""
    ingested = ingest_returns(inputs, settings, materialize=True)
    cleaned = stored(clean_ledger(ingested, settings))
    scored = scored_rows(cleaned, settings)
    return RunTables(ingested, cleaned, validation_report(cleaned, settings), scored, review_dataset(scored))


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A published table of a run; one never published has no rows and the columns of a run without readable files."""
    schema_of = None
    if name in ("ingested", "cleaned", "scored"):
        schema_of = spark.createDataFrame([], "file_id long, record_no long, source_url string, source_file string")
        if name != "ingested":
            schema_of = clean_ledger(schema_of)
        if name == "scored":
            schema_of = scored_rows(schema_of)
    return read_outputs(spark, out_dir, name, schema_of)


def _stage(df: DataFrame, folder: str) -> DataFrame:
    write_parquet(df, folder)
    return df.sparkSession.read.parquet(folder)


def audit_run(
    inputs: LandedInputs,
    out_dir: str,
    settings: ReviewSettings = DEFAULT_SETTINGS,
    csv: bool = True,
) -> DataFrame:
    """Run every stage, publish the five tables under ``out_dir`` and return the review rows.

    Staging lives in ``out_dir/_staging/<run id>``, made by this run and removed
    by it once publishing is done. Only what several tables are built from is staged:
    ingested records and the ledger, each once.
    """
    spark: SparkSession = inputs.records.sparkSession
    staging = os.path.join(out_dir, "_staging", uuid.uuid4().hex)
    ingested = _stage(ingest_returns(inputs, settings), os.path.join(staging, "ingested"))
    cleaned = _stage(clean_ledger(ingested, settings), os.path.join(staging, "cleaned"))
    scored = scored_rows(cleaned, settings)
    review = review_dataset(scored)
    tables = RunTables(ingested, cleaned, validation_report(cleaned, settings), scored, review)
    publish_outputs(tables.as_dict(), out_dir, csv=csv)
    remove_own_folder(spark, staging)
    return read_outputs(spark, out_dir, "review", schema_of=review)
