"""Profile and peer-table reports against pandas sorts of the same scored rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from spendscope.operators import reports
from spendscope.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scored(request, spark, data_root):
    return jobs.scored(spark, os.path.join(data_root, request.param)).cache()


def input_sorted(pdf: pd.DataFrame, first: list[tuple[str, bool]]) -> pd.DataFrame:
    """Sort by ``first`` (column, ascending; NULL last) and then the ingest tie order."""
    out = pdf.copy()
    keys, asc = [], []
    for c, a in first + [("source_url", False), ("record_no", True), ("file_id", True)]:
        out[f"_null_{c}"] = out[c].isna()
        keys += [f"_null_{c}", c]
        asc += [True, a]
    return out.sort_values(keys, ascending=asc, kind="mergesort")


def test_entity_profile_is_latest_row_per_name(scored):
    pdf = scored.toPandas()
    ordered = input_sorted(pdf[pdf["mp_name"].notna()], [("financial_year", False)])
    expected = ordered.drop_duplicates("mp_name", keep="first").set_index("mp_name").sort_index()
    got = reports.entity_profile(scored).toPandas().set_index("mp_name").sort_index()
    assert list(got.index) == list(expected.index)
    for c in ["financial_year", "constituency", "risk_priority", "peer_group", "total_spend", "risk_explanations"]:
        pd.testing.assert_series_equal(got[c], expected[c], check_names=False, check_dtype=False)


def test_peer_table_is_top_rows_per_group(scored):
    pdf = scored.toPandas()
    ordered = input_sorted(pdf, [("total_spend", False)])
    ordered["position"] = ordered.groupby("peer_group").cumcount() + 1
    expected = ordered[ordered["position"] <= 15]
    got = reports.peer_table(scored).toPandas()
    cols = ["peer_group", "position", "mp_name", "financial_year", "total_spend"]
    key = lambda df: sorted(tuple(str(v) for v in row) for row in df[cols].itertuples(index=False))
    assert key(got) == key(expected)


def test_an_empty_wanted_name_is_a_request(spark):
    window = spark.createDataFrame([("",), ("Ada",)], "mp_name string")
    assert tuple(reports.resolve_entity(window, "").first()) == ("", True)
    assert tuple(reports.resolve_entity(window, None).first()) == ("", False)
    assert tuple(reports.resolve_entity(window, "Bob").first()) == ("", False)
