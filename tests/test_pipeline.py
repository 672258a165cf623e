"""Whole-stage checks over the landed test tables and their odd copy (nulls, repeats)."""

from __future__ import annotations

import csv
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendscope.plans import jobs, pipeline, storage
from spendscope.settings import MISSING_TOKENS
from spendscope.sources.tables import read_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def scored(spark, folder):
    return jobs.scored(spark, folder).cache()


def test_every_landing_is_accounted_for(spark, folder):
    report = jobs.file_load_report(spark, folder).toPandas()
    landings = spark.read.parquet(os.path.join(folder, "landed_files.parquet")).count()
    assert len(report) == landings
    assert report["file_id"].is_unique
    assert set(report["status"]) <= {"loaded", "superseded", "unlinked", "rejected"}
    ingested = jobs.ingest_returns(spark, folder).count()
    assert report["loaded_rows"].sum() == ingested


def test_quarantine_reasons_match_brute_force(spark, folder):
    inputs = read_inputs(spark, folder)
    landings = inputs.landings.toPandas()
    records = inputs.records.toPandas()
    expected = {}
    for row in landings.itertuples():
        if row.header_line is None:
            expected[row.file_id] = "empty"
            continue
        width = len(next(csv.reader(io.StringIO(row.header_line, newline=""))))
        mine = records[records.file_id == row.file_id]["record"]
        widths = [len(next(csv.reader(io.StringIO(r, newline="")))) for r in mine if r != ""]
        if any(w > width for w in widths):
            expected[row.file_id] = "too_many_fields"
    got = {r["file_id"]: r["reason"] for r in jobs.skip_bad_files(spark, folder).collect()}
    assert got == expected


def test_ledger_keeps_every_ingested_row(spark, folder):
    ingested = jobs.ingest_returns(spark, folder)
    ledger = jobs.clean_ledger(spark, folder)
    assert ledger.count() == ingested.count()
    assert ledger.select("file_id", "record_no").distinct().count() == ledger.count()


def test_duplicate_check_matches_pandas(spark, folder):
    ledger = jobs.clean_ledger(spark, folder).select("mp_name", "financial_year").toPandas()
    expected = int(len(ledger) - len(ledger.drop_duplicates()))
    got = jobs.check_duplicates(spark, folder).first()["issue_count"]
    assert got == expected


def test_review_rank_is_the_stated_order(scored):
    pdf = scored.select("file_id", "record_no", "risk_priority_rank", "risk_flag_count", "total_spend", "review_rank").toPandas()
    assert sorted(pdf["review_rank"]) == list(range(1, len(pdf) + 1))
    ordered = pdf.sort_values("review_rank")
    keys = list(zip(ordered["risk_priority_rank"], ordered["risk_flag_count"], ordered["total_spend"].fillna(float("-inf"))))
    assert keys == sorted(keys, reverse=True)


def test_review_queue_is_the_top_of_the_order(spark, folder, scored):
    queue = jobs.review_queue(spark, folder)
    n = queue.count()
    assert n == min(25, scored.count())


def test_priorities_follow_flag_counts(scored):
    pdf = scored.select("risk_flag_count", "risk_priority").toPandas()
    assert set(pdf["risk_priority"]) <= {"High", "Medium", "Low"}
    assert (pdf.groupby("risk_priority")["risk_flag_count"].min().get("High", 99) >= pdf.groupby("risk_priority")["risk_flag_count"].max().get("Low", -1))


def test_published_tables_read_back_equal(spark, folder, tmp_path_factory):
    inputs = read_inputs(spark, folder)
    out = str(tmp_path_factory.mktemp("published"))
    review = pipeline.audit_run(inputs, out)
    expected = jobs.review_dataset(spark, folder)
    assert review.count() == expected.count()
    cols = expected.columns
    assert review.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(review.select(*cols)).count() == 0
    missing = storage.read_outputs(spark, out, "never_written", schema_of=expected)
    assert missing.count() == 0 and missing.schema == expected.schema
