"""Column functions: CSV field splitting, money parsing and header names."""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import functions as F

from spendscope.functions.csv_fields import field_values, header_names, split_fields
from spendscope.functions.money import parse_money
from spendscope.settings import MISSING_TOKENS


def python_fields(text: str) -> list[str]:
    if text == "":
        return [""]
    return next(csv.reader(io.StringIO(text, newline="")))


def test_split_matches_python_csv_on_made_up_records(spark):
    # Made-up records covering quoting edge cases.
    texts = [
        "a,b,c",
        ",,",
        '"x, y",2',
        '"say ""hi""",3',
        '"line one\nline two",4',
        '"",5',
        'plain,"£1,234.56\nnote",',
        "single",
        '"' + "long note " * 500 + '",9',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", F.transform(split_fields(F.col("t")), lambda f: f).alias("raw")).collect()
    values = df.select("t", field_values(split_fields(F.col("t"))).alias("v")).collect()
    for row, vrow in zip(got, values):
        expected = python_fields(row["t"])
        assert len(row["raw"]) == len(expected), row["t"]
        assert [None if e in MISSING_TOKENS else e for e in expected] == vrow["v"]


def test_split_matches_python_csv_on_landed_records(spark, small_dir):
    records = spark.read.parquet(os.path.join(small_dir, "return_records.parquet"))
    rows = records.where(F.col("record") != "").select("record", field_values(split_fields(F.col("record"))).alias("v")).collect()
    assert rows
    for r in rows:
        expected = [None if e in MISSING_TOKENS else e for e in python_fields(r["record"])]
        assert r["v"] == expected


def test_parse_money(spark):
    cases = {
        "£1,234.56": 1234.56,
        "1234.56": 1234.56,
        "£1,235": 1235.0,
        " £12.00 ": 12.0,
        "(£250.50)": -250.5,
        "-£577.49\nrepaid later": -577.49,
        "Uncapped": None,
        "uncapped": None,
        "N/A": None,
        "n/a": None,
        "": None,
        " £3.50\t": 3.5,
        "no amount": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_money(F.col("t")).alias("v")).collect()}
    for text, expected in cases.items():
        assert got[text] == (None if expected is None else pytest_approx(expected)), text


def pytest_approx(x: float):
    import pytest

    return pytest.approx(x)


def test_header_names_drop_bom_and_number_repeats(spark):
    df = spark.createDataFrame([("\ufeffName,Reason,Reason,\"A, B\",Reason",)], "h string")
    names = df.select(header_names(F.col("h")).alias("n")).first()["n"]
    assert names == ["Name", "Reason", "Reason.1", "A, B", "Reason.2"]


def test_marked_and_quoted_header_stays_whole(spark):
    df = spark.createDataFrame([('\ufeff"Name, full",Office',)], "h string")
    assert df.select(header_names(F.col("h")).alias("n")).first()["n"] == ["Name, full", "Office"]


def test_field_with_very_many_doubled_quotes(spark):
    # Made up: a note of nothing but quotes between two plain fields.
    note = '"' + '""' * 50_000 + '"'
    df = spark.createDataFrame([(f"a,{note},b",)], "r string")
    values = df.select(field_values(split_fields(F.col("r"))).alias("v")).first()["v"]
    assert values == ["a", '"' * 50_000, "b"]
