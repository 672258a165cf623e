"""Member and publisher reports on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import pytest

from spendscope.operators import checks, members
from spendscope.plans import jobs
from spendscope.settings import CAPPED_CATEGORIES, SPEND_COLUMNS
from spendscope.sources.tables import LandedInputs


def rows(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


@pytest.fixture(scope="module")
def landings(spark):
    return spark.createDataFrame(
        [(1, "A", "x?year=10_11", "a.csv"), (2, "B", "y", "b/11_12.csv"), (3, "B", "z", "none.csv")],
        "file_id long, publisher string, source_url string, source_file string",
    )


@pytest.fixture(scope="module")
def register(spark):
    return spark.createDataFrame(
        [
            (1, 7, "A", "10_11", "Ann Lee ", "North"),
            (2, 7, "A", "10_11", "Ann Lee", "North"),
            (3, 8, "A", "10_11", "Jo Poe", "East"),
            (4, 9, "A", "10_11", "Jo Poe", " West"),
            (5, 10, "B", "12_13", "Kim", None),
            (6, 11, "A", "10_11", "Absent", "South"),
        ],
        "entry_id long, member_id long, publisher string, financial_year string, member_name string, constituency string",
    )


@pytest.fixture(scope="module")
def resolved(spark, landings, register):
    ledger = spark.createDataFrame(
        [
            (1, 1, "x", " 42 ", "Ann Lee", "North", "10_11"),
            (1, 2, "x", "99999999999999999999", "Ann Lee", None, "10_11"),
            (1, 3, "x", None, "Jo Poe", "West", "10_11"),
            (1, 4, "x", None, "Jo Poe", "East", "10_11"),
            (1, 5, "x", "4a", "Jo Poe", None, "10_11"),
            (2, 1, "y", None, "Ann Lee", "North", "10_11"),
            (2, 2, "y", None, None, None, None),
        ],
        "file_id long, record_no long, source_url string, mp_id string, mp_name string, constituency string, financial_year string",
    )
    return members.resolve_members(ledger, landings, register)


def test_members_are_resolved_by_id_then_name_then_seat(resolved):
    assert rows(resolved.select("file_id", "record_no", "member_id", "matched_by")) == {
        (1, 1, 42, "published"),
        (1, 2, 7, "name"),
        (1, 3, 9, "seat"),
        (1, 4, 8, "seat"),
        (1, 5, None, "none"),
        (2, 1, None, "none"),  # another body's register does not count
        (2, 2, None, "none"),
    }


def test_missing_returns_tell_absent_members_from_absent_bodies(resolved, register):
    assert rows(members.missing_returns(resolved, register)) == {
        (10, "12_13", "B", "Kim", None, 0),
        (11, "10_11", "A", "Absent", "South", 5),
    }


def test_shared_names_list_their_members(resolved):
    assert rows(members.shared_name_members(resolved)) == {("10_11", "Ann Lee", 2, (7, 42)), ("10_11", "Jo Poe", 2, (8, 9))}


def test_change_is_taken_from_the_year_before_only(spark):
    def row(file_id, record_no, url, member, year, total, office):
        amounts = {c: None for c in SPEND_COLUMNS} | {"office_spend": office}
        return (file_id, record_no, url, member, year, "N", total, *amounts.values())

    names = "file_id long, record_no long, source_url string, member_id long, financial_year string, mp_name string, total_spend double"
    table = spark.createDataFrame(
        [
            row(1, 1, "a", 1, "99_00", 100.0, 1.0),
            row(2, 1, "b", 1, "00_01", 150.0, None),
            row(2, 2, "b", 1, "00_01", 999.0, 5.0),  # a later record of the same year
            row(3, 1, "c", 1, "02_03", 10.0, 1.0),  # after a gap
            row(4, 1, "d", 2, "10_11", 0.0, 1.5),
            row(5, 1, "e", 2, "11_12", 3.0, 2.0),
            row(6, 1, "f", 2, "11_13", 3.0, 2.0),  # not two consecutive years
        ],
        names + "".join(f", {c} double" for c in SPEND_COLUMNS),
    )
    got = members.year_on_year_change(table).select(
        "member_id", "financial_year", "total_spend", "previous_total_spend", "total_spend_change", "total_spend_change_pct", "office_spend_change"
    )
    assert rows(got) == {(1, "00_01", 150.0, 100.0, 50.0, 50.0, None), (2, "11_12", 3.0, 0.0, 3.0, None, 0.5)}


def test_priority_changes_between_two_runs(spark):
    names = "file_id long, record_no long, source_url string, member_id long, financial_year string, risk_priority string, risk_flag_count long"
    old = spark.createDataFrame([(1, 1, "a", 1, "10_11", "Low", 0), (1, 2, "a", 2, "10_11", "Low", 0), (1, 3, "a", 3, "10_11", "High", 3)], names)
    new = spark.createDataFrame([(2, 1, "a", 1, "10_11", "Medium", 2), (2, 2, "a", 2, "10_11", "Low", 1), (2, 3, "a", None, "10_11", "Low", 0)], names)
    assert rows(members.priority_changes(old, new)) == {(1, "10_11", "Low", "Medium", 0, 2), (3, "10_11", "High", None, 3, None)}


def test_totals_are_compared_with_their_parts(spark):
    columns = ["overall_total_spend", *SPEND_COLUMNS, *(f"{c}_budget" for c in CAPPED_CATEGORIES), *(f"remaining_{c}_budget" for c in CAPPED_CATEGORIES)]

    def row(number, **amounts):
        return (1, number, *(amounts.get(c) for c in columns))

    ledger = spark.createDataFrame(
        [
            row(1, overall_total_spend=0.3, office_spend=0.1, travel_spend=0.2),  # equal once rounded
            row(2, overall_total_spend=5.0),  # no parts
            row(3, overall_total_spend=5.0, office_spend=4.0, office_budget=10.0, remaining_office_budget=7.0),
            row(4, office_spend=4.0, remaining_office_budget=7.0),  # no budget
        ],
        "file_id long, record_no long" + "".join(f", {c} double" for c in columns),
    )
    assert rows(checks.reconcile_totals(ledger)) == {
        (1, 3, "overall_total_spend", 5.0, 4.0, 1.0),
        (1, 3, "remaining_office_budget", 7.0, 6.0, 1.0),
    }


def test_publishers_count_records_and_files_by_year(spark, landings):
    scored = spark.createDataFrame(
        [(1, "10_11", 5.0, 1), (1, "10_11", None, 0), (3, None, 2.0, 0)], "file_id long, financial_year string, total_spend double, risk_flag_count long"
    )
    quarantined = spark.createDataFrame([(2,)], "file_id long")
    assert rows(checks.publisher_summary(scored, landings, quarantined)) == {
        ("A", "10_11", 2, 5.0, 0.5, 1, 0),
        ("B", "11_12", 0, 0.0, None, 1, 1),
        ("B", None, 1, 2.0, 0.0, 1, 0),
    }


def test_member_reports_store_only_the_columns_they_read(spark):
    page = '<a href="/f?type=totalSpend&amp;year=22_23">a</a>'
    url = "https://body.example.org/f?type=totalSpend&year=22_23"
    inputs = LandedInputs(
        spark.createDataFrame([(1, "https://body.example.org/annual", page)], "page_id long, url string, html string"),
        spark.createDataFrame([(1, "p", url, "f.csv", 1, "PID,MP's name,Office spend,Notes")], "file_id long, publisher string, source_url string, source_file string, landed_at long, header_line string"),
        spark.createDataFrame([(1, 1, "7,Ada,£5,a long note")], "file_id long, record_no long, record string"),
    )
    row = jobs.ledger_columns(inputs, jobs.MEMBER_COLUMNS).first().asDict()
    assert list(row) == list(jobs.MEMBER_COLUMNS)
    assert (row["mp_id"], row["mp_name"], row["financial_year"], row["total_spend"]) == ("7", "Ada", "22_23", 5.0)
