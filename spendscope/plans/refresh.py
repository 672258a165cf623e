"""Bringing a stored review run up to date, stage by stage.

Each stage is stored with a checksum of what it read. On the next run a stage whose input
has the same checksum keeps its table, and so do the stages after it. The checksum adds up
one hash per row, so it notices repeated rows but neither their order nor how they are stored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import col
from spendscope.operators.clean import clean_ledger
from spendscope.operators.quality import validation_report
from spendscope.operators.review import review_dataset
from spendscope.plans.pipeline import scored_rows
from spendscope.plans.storage import publish_outputs, read_outputs, remove_own_folder
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings
from spendscope.sources.ingest import ingest_returns
from spendscope.sources.tables import LandedInputs

# The table that each stage leaves, in the order of the run.
STAGES = {"ingest": "ingested", "clean": "cleaned", "validate": "validation", "score": "scored", "rank": "review"}
STAGE_TABLE = "stages"
STAGE_SCHEMA = "stage string, read string, row_count bigint"


def checksum(df: DataFrame) -> str:
    """A fingerprint of the rows of ``df`` and its column names, whatever their order."""
    names = sorted(df.columns)
    # A NULL leaves a hash as it was, so each value is followed by whether it is NULL.
    values = [v for n in names for v in (col(n), col(n).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")) for salt in (1, 2)]
    rows, *totals = df.agg(F.count(F.lit(1)), *sums).first()
    return ":".join(map(str, [",".join(names), rows, *totals]))


def refresh_audit_run(inputs: LandedInputs, out_dir: str, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Update the run stored under ``out_dir`` (or make the first one): ``stage``, ``rerun`` and ``row_count``.

    Afterwards ``storage.read_outputs`` gives the same five tables as a whole run over ``inputs``.
    The new tables appear together once every stage has succeeded. Other settings than
    those of the stored run make every stage run again.
    """
    spark = inputs.records.sparkSession
    before = {r.stage: r for r in read_outputs(spark, out_dir, STAGE_TABLE, spark.createDataFrame([], STAGE_SCHEMA)).collect()}
    staging, made, stages = os.path.join(out_dir, "_staging", uuid.uuid4().hex), {}, []

    def run(stage: str, read: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
        """The stage's table and whether it is new."""
        table = STAGES[stage]
        rerun = stage not in before or before[stage].read != read
        if rerun:
            build().write.parquet(os.path.join(staging, table))
            made[table] = spark.read.parquet(os.path.join(staging, table))
        result = made[table] if rerun else read_outputs(spark, out_dir, table)
        stages.append((stage, read, result.count() if rerun else before[stage].row_count, rerun))
        return result, rerun

    def read_by(stage: str, table: DataFrame, changed: bool) -> str:
        """Checksum of a table that ``stage`` reads; an unchanged one was summed in an earlier run."""
        return f"{settings}|{checksum(table)}" if changed or stage not in before else before[stage].read

    landed = f"{settings}|" + "|".join(map(checksum, (inputs.pages, inputs.landings, inputs.records)))
    ingested, changed = run("ingest", landed, lambda: ingest_returns(inputs, settings))
    cleaned, changed = run("clean", read_by("clean", ingested, changed), lambda: clean_ledger(ingested, settings))
    ledger = read_by("score", cleaned, changed)
    run("validate", ledger, lambda: validation_report(cleaned, settings))
    scored, changed = run("score", ledger, lambda: scored_rows(cleaned, settings))
    run("rank", read_by("rank", scored, changed), lambda: review_dataset(scored))
    if made:
        made[STAGE_TABLE] = spark.createDataFrame([s[:3] for s in stages], STAGE_SCHEMA)
        publish_outputs(made, out_dir, csv=False)
        remove_own_folder(spark, staging)
    return spark.createDataFrame([(s[0], s[3], s[2]) for s in stages], "stage string, rerun boolean, row_count bigint")
