"""A stored cleaned ledger kept current by merge, and rescoring over it.

The stored ledger is Parquet partitioned by ``url_bucket``, a hash bucket of
the source URL. A merge compares each link's chosen landing with the landing
its stored rows came from, and rewrites only the buckets holding a changed
link: unchanged links keep their rows, rows of a superseded landing are
replaced, a link whose new landing is unreadable loses its rows. Nothing
changes when nothing changed, so a repeated merge is a no-op.

Peer statistics pool every year and every publisher, so after a merge every
row is rescored; no score is patched in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.clean import clean_ledger
from spendscope.operators.review import review_dataset
from spendscope.plans.pipeline import scored_rows
from spendscope.plans.storage import path_exists, publish_outputs, read_outputs, remove_own_folder
from spendscope.session import require_exact_names
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings
from spendscope.sources.ingest import readable_chosen_landings, assemble_records, checkpointed, header_column_order
from spendscope.sources.tables import LandedInputs

BUCKET = "url_bucket"
DEFAULT_BUCKETS = 64


def url_bucket(url, buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(url), F.lit(buckets)).cast("int")


def read_stored_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger without its bucket column; its names can differ in case only."""
    require_exact_names(spark)
    return spark.read.option("mergeSchema", "true").parquet(path).drop(BUCKET)


def write_stored_ledger(ledger: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store a whole ledger, replacing any earlier one."""
    ledger.withColumn(BUCKET, url_bucket(F.col("source_url"), buckets)).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def _ledger_for(inputs: LandedInputs, readable: DataFrame, columns: list[str], settings: ReviewSettings) -> DataFrame:
    return clean_ledger(assemble_records(inputs.records, readable, columns, lineage=True), settings)


def upsert_cleaned_ledger(
    inputs: LandedInputs,
    path: str,
    settings: ReviewSettings = DEFAULT_SETTINGS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the current input into the stored ledger at ``path`` and return the stored table."""
    spark = inputs.records.sparkSession
    require_exact_names(spark)
    readable = readable_chosen_landings(inputs, settings)
    columns = header_column_order(readable)
    if not path_exists(spark, path):
        write_stored_ledger(_ledger_for(inputs, readable, columns, settings), path, buckets)
        return read_stored_ledger(spark, path)

    stored = read_stored_ledger(spark, path)
    was = stored.groupBy("source_url").agg(F.max("file_id").alias("stored_file"))
    now = readable.select("source_url", F.col("file_id").alias("current_file"))
    changed = (
        was.join(now, "source_url", "full_outer")
        .where(~F.col("stored_file").eqNullSafe(F.col("current_file")))
        .select("source_url", "current_file", url_bucket(F.col("source_url"), buckets).alias(BUCKET))
    )
    changed = checkpointed(changed)
    affected = sorted(r[BUCKET] for r in changed.select(BUCKET).distinct().collect())
    if not affected:
        return stored

    fresh_landings = readable.join(changed.where(F.col("current_file").isNotNull()).select("source_url"), "source_url", "left_semi")
    fresh = _ledger_for(inputs, fresh_landings, columns, settings).withColumn(BUCKET, url_bucket(F.col("source_url"), buckets))
    kept = (
        spark.read.option("mergeSchema", "true")
        .parquet(path)
        .where(F.col(BUCKET).isin(affected))
        .join(changed.select("source_url"), "source_url", "left_anti")
    )
    merged = checkpointed(kept.unionByName(fresh, allowMissingColumns=True))
    present = {r[BUCKET] for r in merged.select(BUCKET).distinct().collect()}
    if present:
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    for bucket in affected:
        if bucket not in present:
            merged.where(F.lit(False)).drop(BUCKET).write.mode("overwrite").parquet(os.path.join(path, f"{BUCKET}={bucket}"))
    return read_stored_ledger(spark, path)


def rescore_stored_ledger(
    spark: SparkSession, path: str, out_dir: str, settings: ReviewSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore every stored row, replace the ``scored`` and ``review`` tables under ``out_dir``, return the review rows."""
    staging = os.path.join(out_dir, "_staging", uuid.uuid4().hex)
    scored = scored_rows(read_stored_ledger(spark, path), settings)
    scored.write.parquet(os.path.join(staging, "scored"))
    scored = spark.read.parquet(os.path.join(staging, "scored"))
    review = review_dataset(scored)
    publish_outputs({"scored": scored, "review": review}, out_dir)
    remove_own_folder(spark, staging)
    return read_outputs(spark, out_dir, "review")
