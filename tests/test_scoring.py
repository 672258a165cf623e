"""What scoring stores and moves, and that it doesn't depend on the order of rows. All records are made up."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from spendscope.operators import peers, reports
from spendscope.plans import jobs, pipeline
from spendscope.session import ensure_checkpoint_dir

DAY = datetime.datetime(2024, 5, 1)
URL = "https://body.example.org/f?type=totalSpend&year=22_23"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One landed file with five records."""
    out = str(tmp_path_factory.mktemp("landed"))
    tables = {
        "publication_pages": ([(1, "https://body.example.org/annual", DAY, '<a href="/f?type=totalSpend&amp;year=22_23">a</a>')], "page_id long, url string, fetched_at timestamp_ntz, html string"),
        "landed_files": ([(1, "p", URL, "22_23.csv", DAY, "MP's name,Constituency,Office budget,Office spend,Notes")], "file_id long, publisher string, source_url string, source_file string, landed_at timestamp_ntz, header_line string"),
        "return_records": ([(1, i, f"M{i},North,100,{spend},x") for i, spend in enumerate((99, 20, 97, 20, 3), 1)], "file_id long, record_no long, record string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _stored(spark) -> set[str]:
    """The tables in the checkpoint folder."""
    path = ensure_checkpoint_dir(spark).removeprefix("file:")
    return {os.path.join(path, name) for name in os.listdir(path) if name.startswith("table-")}


def test_a_ledger_is_stored_once_and_scoring_stores_no_whole_rows(spark, folder):
    before = _stored(spark)
    ledger = jobs.clean_ledger(spark, folder)
    after = _stored(spark)
    assert len(after - before) == 1
    scored = pipeline.scored_rows(ledger)
    rows = scored.orderBy("review_rank").collect()
    assert _stored(spark) == after
    assert [(r.mp_name, r.notes, r.review_rank) for r in rows] == [("M1", "x", 1), ("M3", "x", 2), ("M2", "x", 3), ("M4", "x", 4), ("M5", "x", 5)]
    assert [r.total_spend_peer_percentile for r in rows] == [1.0, 0.8, 0.5, 0.5, 0.2]


def test_reports_store_only_the_columns_that_they_read(spark, folder):
    before = _stored(spark)
    kpis = jobs.overview_kpis(spark, folder).collect()
    (table,) = _stored(spark) - before
    assert spark.read.parquet(table).columns == list(reports.LEDGER_COLUMNS)
    assert len(kpis) == 1


def test_group_statistics_do_not_depend_on_the_order_of_rows(spark):
    def statistics(order):
        rows = spark.range(1000).select(F.lit("g").alias("peer_group"), (F.col("id") / 7).alias("spend")).coalesce(1)
        return peers.group_statistics(rows.sortWithinPartitions(order), ("spend",)).first()

    assert statistics(F.col("spend").asc()) == statistics(F.col("spend").desc()) == statistics(F.xxhash64("spend"))
