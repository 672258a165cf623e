"""The stored ledger in a session that reads column names in any case, on made-up landings."""

import datetime

from spendscope.plans import pipeline, stored
from spendscope.sources.tables import LandedInputs

PAGE = '<a href="/f?type=totalSpend&amp;year=22_23">a</a><a href="/f?type=totalSpend&amp;year=23_24">b</a>'
DAY = datetime.datetime(2024, 5, 1)


def _inputs(spark) -> LandedInputs:
    pages = [(1, "https://body.example.org/annual", DAY, PAGE)]
    landings = [
        (i, "p", f"https://body.example.org/f?type=totalSpend&year={year}", f"{year}.csv", DAY, f"{number},MP's name,Office budget,Office spend")
        for i, year, number in [(1, "22_23", "PID"), (2, "23_24", "pid")]
    ]
    return LandedInputs(
        spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string"),
        spark.createDataFrame(landings, "file_id long, publisher string, source_url string, source_file string, landed_at timestamp_ntz, header_line string"),
        spark.createDataFrame([(1, 1, "7,Ada,100,99"), (2, 1, "8,Bo,100,20")], "file_id long, record_no long, record string"),
    )


def test_headers_that_differ_in_case_only_are_merged_and_rescored(spark, tmp_path):
    inputs = _inputs(spark)
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "false")
    try:
        stored.upsert_cleaned_ledger(inputs, str(tmp_path / "ledger"))
        spark.conf.set("spark.sql.caseSensitive", "false")
        review = stored.rescore_stored_ledger(spark, str(tmp_path / "ledger"), str(tmp_path / "out"))
        assert [(r.review_rank, r.mp_name) for r in review.orderBy("review_rank").collect()] == [(1, "Ada"), (2, "Bo")]
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def test_wide_tables_are_kept_as_files_of_which_readers_take_single_columns(spark):
    run = pipeline.build_run(_inputs(spark))
    assert all(name.endswith(".parquet") for table in (run.ingested, run.cleaned, run.scored) for name in table.inputFiles())
    assert run.cleaned.inputFiles()
