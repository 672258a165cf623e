"""Header changes and the download worklist on small made-up files, with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime

from spendscope.operators.headers import header_drift
from spendscope.sources.landings import download_worklist, readable_landings

LANDINGS = "file_id long, publisher string, source_url string, source_file string, landed_at timestamp_ntz, header_line string"
RECORDS = "file_id long, record_no long, record string"


def day(number: int) -> datetime:
    return datetime(2024, 1, number)


def test_drift_against_the_year_before(spark):
    landings = spark.createDataFrame(
        [
            (1, "A", "x?year=99_00", "a", day(1), "MP's name,Office budget,Notes"),
            (2, "A", "x?year=00_01", "a", day(1), "MP's name,Office allowance,Notes"),
            (3, "A", "y", "more/00_01.csv", day(1), "MP's name,Office allowance,Office-allowance"),
            (4, "A", "x?year=02_03", "a", day(1), "MP's name"),  # no files the year before
            (5, "B", "x?year=00_01", "a", day(1), "Party"),
            (6, "A", "z", "none", day(1), "Party"),  # no year
        ],
        LANDINGS,
    )
    records = spark.createDataFrame(
        [
            (1, 1, "Ann,5,x"), (1, 2, "Bo,,x"), (1, 3, "Cy"),
            (2, 1, "Ann,5,x"), (2, 2, "Bo,n/a,x"),
            (3, 1, "Di,1,2"), (3, 2, "Ed,,7"), (3, 3, "Flo,,"), (3, 4, ""),
        ],
        RECORDS,
    )
    got = header_drift(readable_landings(landings, records), records)
    assert {tuple(r) for r in got.collect()} == {
        ("A", "00_01", "office_budget", "lost", 1, True),
        ("A", "00_01", "office_allowance", "added", 3, False),  # two headers of one column count a record once
    }


def test_worklist_names_missing_and_unreadable_files(spark):
    seen = spark.createDataFrame(
        [(link, day(1), day(2)) for link in ("never", "good", "emptied", "mended", "wide")], "link string, first_seen timestamp_ntz, last_seen timestamp_ntz"
    )
    landings = spark.createDataFrame(
        [
            (1, "A", "good", "f", day(1), "a,b"),
            (2, "A", "emptied", "f", day(1), "a,b"),
            (3, "A", "emptied", "f", day(2), None),
            (4, "A", "mended", "f", day(1), None),
            (5, "A", "mended", "f", day(2), "a,b"),
            (6, "A", "wide", "f", day(1), "a,b"),
            (7, "A", "unlinked", "f", day(1), None),
        ],
        LANDINGS,
    )
    records = spark.createDataFrame([(1, 1, "1,2"), (6, 1, "1,2"), (6, 2, "1,2,3")], RECORDS)
    assert {tuple(r) for r in download_worklist(seen, landings, records).collect()} == {
        ("never", "missing", 0, day(1), day(2)),
        ("emptied", "empty", 2, day(1), day(2)),
        ("wide", "too_many_fields", 1, day(1), day(2)),
    }
