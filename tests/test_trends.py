"""Member-and-year reports on small made-up rows: worked out by hand, and by plain loops over many rows."""

from __future__ import annotations

import random
import statistics

from spendscope.operators import trends
from spendscope.settings import SPEND_COLUMNS

LEDGER = "file_id long, record_no long, source_url string, member_id long, financial_year string, mp_name string, constituency string, total_budget double, total_spend double"
SCORED = "file_id long, record_no long, source_url string, member_id long, financial_year string, mp_name string, risk_flag_count long, risk_priority string, total_spend double"


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_ledger_keeps_the_first_row_of_a_member_and_year(spark):
    def row(file_id, record_no, url, member, year, name, total):
        return (file_id, record_no, url, member, year, name, "Seat", 10.0, total, *[None] * len(SPEND_COLUMNS))

    resolved = spark.createDataFrame(
        [
            row(1, 5, "a", 7, "10_11", "Ann", 5.0),
            row(2, 9, "b", 7, "10_11", "Ann Lee", None),  # the later address comes first, even with fewer amounts
            row(2, 12, "b", 7, "10_11", "Ann L", 3.0),
            row(2, 13, "b", 8, "10_11", "Ann Lee", 1.0),  # a namesake
            row(2, 14, "b", 7, "2010_11", "Ann", 1.0),  # another label is another year
            row(2, 15, "b", None, "10_11", "Who", 1.0),
            row(2, 16, "b", 7, None, "Ann", 1.0),
        ],
        LEDGER + "".join(f", {c} double" for c in SPEND_COLUMNS),
    )
    got = trends.member_year_ledger(resolved).select("member_id", "financial_year", "file_id", "record_no", "mp_name", "total_spend", "records", "files")
    assert rows(got) == {
        (7, "10_11", 2, 9, "Ann Lee", None, 3, 2),
        (8, "10_11", 2, 13, "Ann Lee", 1.0, 1, 1),
        (7, "2010_11", 2, 14, "Ann", 1.0, 1, 1),
    }


def test_streaks_end_at_gaps_and_unflagged_years(spark):
    years = [
        (1, "09_10", "Old", 1, "Low", 5.0),
        (1, "10_11", "Mid", 3, "High", None),
        (1, "11_12", "New", 2, "Medium", 1.5),
        (1, "12_13", "New", 0, "Low", 9.0),
        (1, "13_14", "New", 1, "Low", 9.0),  # alone between an unflagged and a missing year
        (1, "15_16", "New", 1, "Low", 1.0),
        (1, "16_17", None, 1, "Low", 1.0),
        (2, "98_99", "Kim", 1, "Low", 1.0),
        (2, "99_00", "Kim", 1, "Low", 1.0),  # outside the years that can be put in order
        (2, "00_01", "Kim", 1, "Low", 1.0),
        (3, "10_12", "Jo", 1, "Low", 1.0),
        (3, "12_13", "Jo", 1, "Low", 1.0),
    ]
    table = spark.createDataFrame([(1, i, "a", *y) for i, y in enumerate(years)], SCORED)
    got = trends.flag_streaks(table).select("member_id", "first_year", "last_year", "years", "mp_name", "flag_total", "high_years", "total_spend")
    assert rows(got) == {(1, "09_10", "11_12", 3, "New", 6, 1, 6.5), (1, "15_16", "16_17", 2, None, 2, 0, 2.0)}


def test_trends_equal_plain_loops(spark):
    draw = random.Random(5)
    amounts = ["total_spend", *SPEND_COLUMNS]
    labels = {"98_99": None, "99_00": "98_99", "00_01": "99_00", "01_02": "00_01", "04_05": "03_04", "odd": None}
    table = {
        (member, year): {c: draw.choice([None, -5.0, 0.0, 10.0, 10.0, round(draw.uniform(0, 99), 2)]) for c in amounts}
        for member in range(40)
        for year in labels
        if draw.random() < 0.8
    }
    for (_, year), spend in table.items():
        if year == "04_05":
            spend["startup_spend"] = None
    ledger = spark.createDataFrame([(*key, *spend.values()) for key, spend in table.items()], "member_id long, financial_year string" + "".join(f", {c} double" for c in amounts))
    got = {(r["financial_year"], r["category"]): r for r in trends.spend_trends(ledger).collect()}
    assert len(got) == len(labels) * len(amounts)
    for (year, category), r in got.items():
        column = f"{category}_spend"
        mine = {m: s[column] for (m, y), s in table.items() if y == year and s[column] is not None}
        past = {m: s[column] for (m, y), s in table.items() if y == labels[year] and s[column] is not None and m in mine}
        assert (r["members"], r["compared_members"]) == (len(mine), len(past))
        assert r["median_spend"] == (statistics.median(mine.values()) if mine else None)
        assert r["spend"] is None if not mine else abs(r["spend"] - sum(mine.values())) < 1e-6
        before = sum(past.values())
        if past and before > 0:
            assert abs(r["change_pct"] - (sum(mine[m] for m in past) - before) / before * 100) < 1e-6
        else:
            assert r["change_pct"] is None


def test_trends_of_nothing_are_empty(spark):
    columns = "member_id long, financial_year string" + "".join(f", {c} double" for c in ["total_spend", *SPEND_COLUMNS])
    assert trends.spend_trends(spark.createDataFrame([], columns)).collect() == []
