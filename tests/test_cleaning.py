"""Links, ingestion, cleaning, checks and peer features, worked out by hand on made-up files."""

from __future__ import annotations

import datetime

import pytest

from spendscope.operators import clean, peers, quality
from spendscope.sources import ingest, links
from spendscope.sources.tables import LandedInputs

SITE = "https://body.example.org"
PAGE = """<a href="/f?type=totalSpend&amp;year=22_23">a</a> <a class=x href='/f?type=totalSpend&year=22_23'>again</a>
<a href="g?year=2021_22&type=totalSpend">b</a> <a href="https://other.example.org/h?type=totalSpend">c</a> <a href="/f?type=staffing&year=22_23">d</a>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, f"{SITE}/annual?x=1", PAGE), (2, f"{SITE}/annual?x=1", PAGE), (3, SITE, "no links")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_links_are_resolved_once(pages):
    found = links.discover_links(pages)
    assert {r.link for r in found.collect()} == {f"{SITE}/f?type=totalSpend&year=22_23", f"{SITE}/g?year=2021_22&type=totalSpend", "https://other.example.org/h?type=totalSpend"}
    manifest = [(r.ordinal, r.year, r.type, r.file_name) for r in links.source_manifest(found).orderBy("ordinal").collect()]
    assert manifest == [
        (1, "file_01", "totalSpend", "ipsa_totalspend_file_01.csv"),
        (2, "2021_22", "totalSpend", "ipsa_totalspend_2021_22.csv"),
        (3, "22_23", "totalSpend", "ipsa_totalspend_22_23.csv"),
    ]


def test_ingestion_matches_columns_by_name(spark, pages):
    urls = [f"{SITE}/f?type=totalSpend&year=22_23", f"{SITE}/g?year=2021_22&type=totalSpend", "unlinked", f"{SITE}/f?type=totalSpend&year=22_23"]
    headers = ["A,B", "B,source_url,C", "D", "A,B"]
    landings = [(i + 1, "p", u, f"f{i + 1}", datetime.datetime(2024, 1, 9 - i), h) for i, (u, h) in enumerate(zip(urls, headers))]
    landings = spark.createDataFrame(landings, "file_id long, publisher string, source_url string, source_file string, landed_at timestamp_ntz, header_line string")
    records = [(1, 1, 'x,"y, ""z"""'), (1, 2, ""), (1, 3, "only"), (2, 1, "b,own url,N/A"), (3, 1, "d"), (4, 1, "older,version")]
    inputs = LandedInputs(pages, landings, spark.createDataFrame(records, "file_id long, record_no long, record string"))
    ingested = ingest.ingest_returns(inputs)
    assert set(ingested.columns) == {"file_id", "record_no", "source_url", "source_file", "A", "B", "C"}
    got = {(r.file_id, r.record_no): (r.A, r.B, r.C) for r in ingested.collect()}
    assert got == {(1, 1): ("x", 'y, "z"', None), (1, 3): ("only", None, None), (2, 1): (None, "b", None)}
    assert {tuple(r) for r in ingest.source_lineage(ingested).collect()} == {(1, 1, urls[0], "f1"), (1, 3, urls[0], "f1"), (2, 1, urls[1], "f2")}
    union = ingest.union_by_name(inputs)
    assert set(union.columns) == {"file_id", "record_no", "A", "B", "C", "D", "source_url"} and union.count() == 5
    assert union.where("file_id = 2").first().source_url == "own url"


RAW = {
    "MP's name": ["  Ada ", None, None],
    "Constituency": [None, " N ", None],
    "Previous constituency": ["Old Seat", "ignored", None],
    "Office budget": [None, "50", None],
    "Office maximum budget available": ["£1,000.00", "60", None],
    "Office spend": ["(£250.50)", "10", None],
    "Remaining office budget": ["5", None, None],
    "Accommodation budget": ["10", "0", None],
    "Accommodation spend": ["20", None, None],
    "Start-up spend": [None, "7", None],
    "Travel and subsistence (uncapped)": ["3", "Uncapped", None],
    "Other costs (uncapped)": ["4", None, None],
    "Overall total spend for this financial year": [None, "99", None],
    "Reason for budget set": ["Inner LONDON rate", "Standard", None],
    "financial_year": [None, "19_20", None],
    "Party": ["P", None, None],
}


@pytest.fixture(scope="module")
def ledger(spark):
    lineage = [(1, 1, "u?year=22_23", "x/21_22.csv"), (1, 2, "u?year=22_23", "f"), (2, 1, "u?year=2021_22", "batch/09_10/f.csv")]
    rows = [(*where, *values) for where, values in zip(lineage, zip(*RAW.values()))]
    schema = "file_id long, record_no long, source_url string, source_file string, " + ", ".join(f"`{c}` string" for c in RAW)
    return clean.clean_ledger(spark.createDataFrame(rows, schema)).cache()


# Expected ledger values of the three rows, column by column.
LEDGER = {
    "mp_name": ["Ada", None, None],
    "constituency": ["Old Seat", "N", None],
    "office_budget": [1000.0, 50.0, None],
    "office_spend": [-250.5, 10.0, None],
    "travel_spend": [3.0, None, None],
    "remaining_office_budget": [5.0, None, None],
    "remaining_accommodation_budget": [None, None, None],
    "total_spend": [-223.5, 99.0, None],
    "total_budget": [1010.0, 50.0, None],
    "total_remaining_budget": [5.0, None, None],
    "uncapped_spend_total": [7.0, None, None],
    "has_accommodation_budget": [True, False, False],
    "has_startup_budget": [False, True, False],
    "is_london_group": [True, False, False],
    "financial_year": ["22_23", "19_20", "09_10"],
    "record_id": ["22_23::Ada", "19_20::unknown", "09_10::unknown"],
    "party": ["P", None, None],
}


def test_ledger_values(ledger):
    rows = ledger.orderBy("file_id", "record_no").collect()
    assert {c: [r[c] for r in rows] for c in LEDGER} == LEDGER


def test_remaining_budgets_can_be_derived(ledger):
    rows = clean.remaining_budget(ledger, derive=True).orderBy("file_id", "record_no").collect()
    assert [r.remaining_office_budget for r in rows] == [5.0, 40.0, None]
    assert [r.remaining_accommodation_budget for r in rows] == [-10.0, None, None]


def test_canonical_names(spark):
    names = {"﻿MP's name": "mp_name", "Start-up maximum budget available": "startup_budget", "PID": "mp_id", "Reason for budget set.1": "reason_for_budget_set_1", "Odd -- Name!": "odd_name"}
    table = clean.canonical_columns(spark.createDataFrame([(n,) for n in names], "raw_name string"))
    assert {r.raw_name: r.canonical_name for r in table.collect()} == names


def test_quality_checks(ledger):
    report = {r.check_name: (r.issue_count, r.issue_pct, r.status) for r in quality.validation_report(ledger).collect()}
    assert report["missing_mp_name"] == (2, 66.67, "review") and report["missing_financial_year"] == (0, 0.0, "pass")
    assert report["negative_office_spend"] == report["negative_total_spend"] == (1, 33.33, "review")
    assert report["utilisation_bounds_office"] == report["utilisation_bounds_accommodation"] == (1, 33.33, "review")
    assert report["utilisation_bounds_staffing"] == (0, 0.0, "pass") and report["duplicate_mp_year_records"] == (0, 0.0, "pass")
    required = quality.check_required(ledger.drop("source_file")).collect()
    assert {r.column_name: r.status for r in required if r.status != "pass"} == {"source_file": "fail"}
    assert quality.check_missing(ledger).count() == len(ledger.columns) - 2


def test_peer_groups_and_ratios(ledger):
    rows = peers.engineer_features(ledger).orderBy("file_id", "record_no").collect()
    assert [r.peer_group for r in rows] == ["returning_mp|london|with_accommodation", "new_mp|non_london|without_accommodation", "returning_mp|non_london|without_accommodation"]
    assert [r.office_utilisation_pct for r in rows] == pytest.approx([-25.05, 20.0, None])
    assert rows[0].overall_utilisation_pct == pytest.approx(-223.5 / 1010 * 100)
    # Shares of a total that isn't above zero have no meaning.
    assert [r.travel_spend_share_pct for r in rows] == [None, None, None]
    # Each row is alone in its group: top of it, with no spread.
    assert [r.total_spend_peer_percentile for r in rows] == [1.0, 1.0, None] and rows[0].total_spend_zscore == 0.0
