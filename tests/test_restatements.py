"""Changes between two versions of a published file, worked out by hand on made-up files."""

from __future__ import annotations

import datetime

import pytest

from spendscope.operators.restatements import restated_amounts

LANDINGS = "file_id long, publisher string, source_url string, source_file string, landed_at timestamp_ntz, header_line string"
HEADER = "MP's name,Constituency,Office spend,Travel and subsistence (uncapped)"
# Made-up files: url -> landings in order of arrival, each with its header and records.
FILES = {
    "changed": [
        (HEADER, ["Ada,North,£10.00,5", "Bo,,7,", "Gone,West,3,0", "Ada,North,999,999"]),
        (HEADER, ["broken,one,2,3,4"]),  # too wide, so not a version to compare with
        ("Constituency,MP's name,Office spend,Subtotal of office running costs", ["North, Ada ,,12", "East,New,4,", ",Bo,7.00,8"]),
    ],
    "retried": [(HEADER, ["Ada,North,1,2"]), (HEADER, ["Ada,North,1,2"])],
    "once": [(HEADER, ["Ada,North,1,2"])],
    "now unreadable": [(HEADER, ["Ada,North,1,2"]), (None, [])],
    "never readable before": [(None, []), (HEADER, ["Ada,North,1,2"])],
    "not linked": [(HEADER, ["Ada,North,1,2"]), (HEADER, ["Ada,North,1,3"])],
}


@pytest.fixture(scope="module")
def changes(spark):
    landings, records = [], []
    for url, versions in FILES.items():
        for day, (header, lines) in enumerate(versions):
            landings.append((len(landings) + 1, "p", url, "f", datetime.datetime(2024, 1, 1 + day), header))
            records += [(len(landings), n, line) for n, line in enumerate(lines)]
    links = spark.createDataFrame([(url,) for url in FILES if url != "not linked"], "link string")
    found = restated_amounts(links, spark.createDataFrame(landings, LANDINGS), spark.createDataFrame(records, "file_id long, record_no long, record string"))
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_only_changed_amounts_are_listed(changes):
    assert {c[0] for c in changes} == {"changed"} and {c[4:6] for c in changes} == {(1, 3)}
    assert {(*c[1:4], *c[6:]) for c in changes} == {
        ("Ada", "North", "office_spend", 10.0, 12.0),
        ("Ada", "North", "travel_spend", 5.0, None),
        ("Gone", "West", "office_spend", 3.0, None),
        ("Gone", "West", "travel_spend", 0.0, None),
        ("New", "East", "office_spend", None, 4.0),
    }
