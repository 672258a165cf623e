"""Priorities under other thresholds, compared with whole runs of the review rules under those settings."""

from __future__ import annotations

import random
from dataclasses import replace

from spendscope.operators import rules, tuning
from spendscope.settings import DEFAULT_SETTINGS

NUMBERS = [
    "overall_utilisation_pct", "staffing_utilisation_pct", "staffing_budget", "travel_spend_peer_percentile", "travel_spend_zscore",
    "uncapped_spend_peer_percentile", "uncapped_spend_total_zscore", "accommodation_spend_zscore", "total_spend_peer_percentile", "total_spend",
]


def features(spark, count: int):
    draw = random.Random(3)

    def number(name: str):
        if draw.random() < 0.1:
            return None
        if name.endswith("percentile"):
            return draw.choice([0.5, 0.9, 0.95, 0.97, 0.99, 1.0])
        if name.endswith("zscore"):
            return draw.choice([0.0, 1.5, 1.9, 2.0, 2.5, 3.0])
        return draw.choice([20.0, 90.0, 95.0, 99.0, 120.0, 20000.0])

    made = [(i, draw.random() < 0.5, *map(number, NUMBERS)) for i in range(count)]
    return spark.createDataFrame(made, "record_no long, has_accommodation_budget boolean" + "".join(f", {n} double" for n in NUMBERS))


def priorities(table, settings) -> dict:
    scored = rules.risk_priority(rules.risk_flags(table, settings), settings)
    return {r["record_no"]: r["risk_priority"] for r in scored.select("record_no", "risk_priority").collect()}


def test_counts_equal_runs_with_those_settings(spark):
    table = features(spark, 300)
    current = priorities(table, DEFAULT_SETTINGS)
    swept = tuning.threshold_sweep(table, [95, 99, 95], [0.9, 0.95], [2, 3]).collect()
    assert len(swept) == 8
    for r in swept:
        p = r["percentile"]
        settings = replace(
            DEFAULT_SETTINGS, high_utilisation_pct=r["utilisation"], z_score_cutoff=r["zscore"],
            high_travel_spend_percentile=p, high_uncapped_spend_percentile=p, high_total_spend_percentile=p,
        )
        expected = priorities(table, settings)
        found = list(expected.values())
        assert (r["high_count"], r["medium_count"], r["low_count"]) == tuple(map(found.count, ("High", "Medium", "Low")))
        assert r["changed_count"] == sum(expected[i] != current[i] for i in current)


def test_an_empty_ledger_gives_zeros(spark):
    swept = tuning.threshold_sweep(features(spark, 1).where("false")).collect()
    assert len(swept) == 27 and all(tuple(r)[3:] == (0, 0, 0, 0) for r in swept)
