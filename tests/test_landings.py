"""Which landings are unreadable, and how that is counted."""

from __future__ import annotations

import datetime

from spendscope.sources.landings import landing_status

LANDINGS = "file_id long, publisher string, source_url string, source_file string, landed_at timestamp_ntz, header_line string"


def _tables(spark):
    # Made-up landings: one readable, one with a record that is too wide, one empty, one without records.
    day = datetime.datetime(2024, 1, 1)
    landings = spark.createDataFrame([(i, "p", f"u{i}", f"f{i}", day, h) for i, h in ((1, "a,b"), (2, "a,b"), (3, None), (4, "a"))], LANDINGS)
    records = [(1, 1, "x,y"), (1, 2, "x"), (1, 3, ""), (2, 1, "x,y,z"), (2, 2, "x,y"), (3, 1, "x")]
    return landings, spark.createDataFrame(records, "file_id long, record_no long, record string")


def test_status_counts_records_and_reasons(spark):
    rows = {r["file_id"]: (r["record_count"], r["filled_count"], r["bad_records"], r["reason"]) for r in landing_status(*_tables(spark)).collect()}
    assert rows == {1: (3, 2, 0, None), 2: (2, 2, 1, "too_many_fields"), 3: (1, 1, 0, "empty"), 4: (0, 0, 0, None)}


def test_records_are_counted_before_they_meet_the_landings(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = landing_status(*_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    inner = plan[plan.rindex("Join Inner") :]
    assert "Aggregate [file_id" in inner
