"""Which stages of a stored run are worked out again, on made-up landings."""

from __future__ import annotations

import datetime

import pytest

from spendscope.plans import pipeline, refresh
from spendscope.plans.storage import read_outputs
from spendscope.sources.tables import LandedInputs

PAGE = '<a href="/f?type=totalSpend&amp;year=22_23">a</a><a href="/f?type=totalSpend&amp;year=23_24">b</a>'
HEADER = "MP's name,Constituency,Office budget,Office spend"
DAY = datetime.datetime(2024, 5, 1)


def _inputs(spark, landings, records) -> LandedInputs:
    pages = spark.createDataFrame([(1, "https://body.example.org/annual", DAY, PAGE)], "page_id long, url string, fetched_at timestamp_ntz, html string")
    landings = [(i, "p", f"https://body.example.org/f?type=totalSpend&year={year}", f"{year}.csv", DAY, HEADER) for i, year in landings]
    return LandedInputs(
        pages,
        spark.createDataFrame(landings, "file_id long, publisher string, source_url string, source_file string, landed_at timestamp_ntz, header_line string"),
        spark.createDataFrame(records, "file_id long, record_no long, record string"),
    )


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run"))


def _rerun(inputs, out) -> dict[str, bool]:
    return {r.stage: r.rerun for r in refresh.refresh_audit_run(inputs, out).collect()}


def test_only_stages_with_new_input_run_again(spark, out):
    landings = [(1, "22_23"), (2, "23_24")]
    records = [(1, 1, "Ada,North,100,99"), (1, 2, "Bo,South,100,20"), (2, 1, "Ada,North,£100,7"), (2, 2, "Bo,South,1,1"), (2, 2, "Bo,South,1,1")]
    assert set(_rerun(_inputs(spark, landings, records), out).values()) == {True}
    # The same rows in another order and other files.
    same = _inputs(spark, landings[::-1], records[::-1])
    assert set(_rerun(LandedInputs(same.pages, same.landings, same.records.repartition(3)), out).values()) == {False}
    unlinked = _inputs(spark, [*landings, (3, "24_25")], records)
    assert _rerun(unlinked, out) == {"ingest": True, "clean": False, "validate": False, "score": False, "rank": False}
    changed = _inputs(spark, landings, [*records[:1], (1, 2, "Bo,South,100,21"), *records[2:]])
    assert set(_rerun(changed, out).values()) == {True}
    expected = pipeline.build_run(changed).as_dict()
    for name, table in expected.items():
        stored = read_outputs(spark, out, name)
        assert sorted(map(repr, stored.select(table.columns).collect())) == sorted(map(repr, table.collect())), name


def test_checksums_tell_rows_apart_but_not_their_order(spark):
    def total(rows):
        return refresh.checksum(spark.createDataFrame(rows, "a string, b string"))

    assert total([("x", None), ("y", "z")]) == total([("y", "z"), ("x", None)])
    assert len({total(r) for r in ([("x", None)], [(None, "x")], [("x", None)] * 2, [("x", "")], [])}) == 5
