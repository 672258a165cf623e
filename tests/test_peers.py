"""Peer features and ranks against brute-force computations on small made-up tables."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendscope.operators.approx import TOLERANCE, approx_peer_percentiles
from spendscope.operators.peers import peer_percentiles, peer_zscores
from spendscope.operators.ranking import ordered_positions

SCHEMA = (
    "file_id bigint, record_no bigint, peer_group string, total_spend double, travel_spend double, "
    "uncapped_spend_total double, overall_utilisation_pct double, accommodation_spend double"
)


def made_up_rows(n: int = 400, seed: int = 7) -> list[tuple]:
    rng = random.Random(seed)
    groups = ["a", "b", "c", "flat"]
    rows = []
    for i in range(n):
        g = groups[0] if rng.random() < 0.4 else rng.choice(groups)  # one hot group
        def amount():
            r = rng.random()
            if r < 0.1:
                return None
            if r < 0.3:
                return 100.0  # many ties
            return float(rng.randint(0, 50)) * 10.0
        flat = 5.0 if g == "flat" else amount()
        rows.append((1 + i % 3, i, g, flat, amount(), amount(), amount(), amount()))
    return rows


def brute_percentile(pdf: pd.DataFrame, metric: str) -> pd.Series:
    ranks = pdf.groupby("peer_group")[metric].rank(method="average")
    counts = pdf.groupby("peer_group")[metric].transform("count")
    return ranks / counts


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def test_exact_percentiles_match_average_rank(spark, table):
    got = peer_percentiles(table).toPandas().sort_values(["file_id", "record_no"]).reset_index(drop=True)
    pdf = pd.DataFrame(made_up_rows(), columns=[c.split()[0] for c in SCHEMA.split(", ")])
    pdf = pdf.sort_values(["file_id", "record_no"]).reset_index(drop=True)
    for metric, out in [
        ("total_spend", "total_spend_peer_percentile"),
        ("travel_spend", "travel_spend_peer_percentile"),
        ("uncapped_spend_total", "uncapped_spend_peer_percentile"),
    ]:
        expected = brute_percentile(pdf, metric)
        pd.testing.assert_series_equal(got[out], expected, check_names=False)
    assert len(got) == len(pdf)


def test_approx_percentiles_within_tolerance(spark, table):
    exact = peer_percentiles(table).toPandas().set_index(["file_id", "record_no"]).sort_index()
    approx = approx_peer_percentiles(table).toPandas().set_index(["file_id", "record_no"]).sort_index()
    for col in ["total_spend_peer_percentile", "travel_spend_peer_percentile", "uncapped_spend_peer_percentile"]:
        assert (exact[col].isna() == approx[col].isna()).all()
        diff = (exact[col] - approx[col]).abs().dropna()
        assert diff.max() <= TOLERANCE


def test_zscores_match_population_formula(spark, table):
    got = peer_zscores(table).toPandas().sort_values(["file_id", "record_no"]).reset_index(drop=True)
    pdf = pd.DataFrame(made_up_rows(), columns=[c.split()[0] for c in SCHEMA.split(", ")])
    pdf = pdf.sort_values(["file_id", "record_no"]).reset_index(drop=True)
    for m in ["total_spend", "overall_utilisation_pct", "travel_spend", "uncapped_spend_total", "accommodation_spend"]:
        g = pdf.groupby("peer_group")[m]
        mean, std = g.transform("mean"), g.transform(lambda s: s.std(ddof=0))
        flat = g.transform("min") == g.transform("max")
        expected = ((pdf[m] - mean) / std).where(~flat, 0.0)
        pd.testing.assert_series_equal(got[f"{m}_zscore"], expected, check_names=False)


def test_ordered_positions_are_a_total_order(spark, table):
    order = [F.col("peer_group").asc(), F.col("total_spend").desc_nulls_last(), F.col("file_id"), F.col("record_no")]
    got = ordered_positions(table, order, out="pos", partitions=5).select("file_id", "record_no", "pos").toPandas()
    pdf = pd.DataFrame(made_up_rows(), columns=[c.split()[0] for c in SCHEMA.split(", ")])
    pdf["_t"] = pdf["total_spend"].fillna(float("-inf"))
    pdf = pdf.sort_values(["peer_group", "_t", "file_id", "record_no"], ascending=[True, False, True, True])
    pdf["pos"] = range(1, len(pdf) + 1)
    merged = got.merge(pdf[["file_id", "record_no", "pos"]], on=["file_id", "record_no"], suffixes=("", "_exp"))
    assert len(merged) == len(pdf)
    assert (merged["pos"] == merged["pos_exp"]).all()
