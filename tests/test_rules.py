"""The six review rules at their thresholds, on made-up records with answers worked out by hand."""

from __future__ import annotations

import pytest

from spendscope.operators import rules

FIELDS = {
    "overall_utilisation_pct": "double",
    "staffing_utilisation_pct": "double",
    "staffing_budget": "double",
    "travel_spend_peer_percentile": "double",
    "travel_spend_zscore": "double",
    "uncapped_spend_peer_percentile": "double",
    "uncapped_spend_total_zscore": "double",
    "has_accommodation_budget": "boolean",
    "accommodation_spend_zscore": "double",
    "total_spend_peer_percentile": "double",
    "total_spend": "double",
}
UTILISATION, STAFFING, TRAVEL, UNCAPPED, ACCOMMODATION, TOTAL = range(6)
CASES = [
    ({}, set()),
    ({"overall_utilisation_pct": 95.0}, {UTILISATION}),
    ({"overall_utilisation_pct": 94.99}, set()),
    ({"staffing_utilisation_pct": 40.0, "staffing_budget": 1.0}, {STAFFING}),
    ({"staffing_utilisation_pct": 40.01, "staffing_budget": 1.0}, set()),
    ({"staffing_utilisation_pct": 10.0}, set()),
    ({"travel_spend_peer_percentile": 0.95}, {TRAVEL}),
    ({"travel_spend_peer_percentile": 0.1, "travel_spend_zscore": 2.0}, {TRAVEL}),
    ({"uncapped_spend_total_zscore": 2.0}, {UNCAPPED}),
    ({"uncapped_spend_peer_percentile": 0.94, "uncapped_spend_total_zscore": 1.99}, set()),
    ({"has_accommodation_budget": True, "accommodation_spend_zscore": 2.0}, {ACCOMMODATION}),
    ({"has_accommodation_budget": False, "accommodation_spend_zscore": 9.0}, set()),
    ({"total_spend_peer_percentile": 0.95, "total_spend": 10000.0}, {TOTAL}),
    ({"total_spend_peer_percentile": 1.0, "total_spend": 9999.99}, set()),
    ({"overall_utilisation_pct": 101.26, "travel_spend_zscore": 3.0}, {UTILISATION, TRAVEL}),
    ({"overall_utilisation_pct": 99.0, "travel_spend_zscore": 3.0, "uncapped_spend_total_zscore": 2.5}, {UTILISATION, TRAVEL, UNCAPPED}),
]


@pytest.fixture(scope="module")
def scored(spark):
    table = [(i, *(values.get(f) for f in FIELDS)) for i, (values, _) in enumerate(CASES)]
    features = spark.createDataFrame(table, "n int, " + ", ".join(f"{f} {t}" for f, t in FIELDS.items()))
    return {r["n"]: r for r in rules.score_records(features).collect()}


def test_each_rule_holds_from_its_threshold(scored):
    for n, (values, expected) in enumerate(CASES):
        assert {i for i, flag in enumerate(rules.FLAG_COLUMNS) if scored[n][flag]} == expected, values
        assert scored[n]["risk_flag_count"] == len(expected)


def test_priority_follows_the_number_of_flags(scored):
    levels = ["Low", "Low", "Medium", "High"]
    for n, (_, expected) in enumerate(CASES):
        assert scored[n]["risk_priority"] == levels[len(expected)]
        assert scored[n]["risk_priority_rank"] == max(1, len(expected))


def test_explanations_name_the_flags_in_rule_order(scored):
    assert scored[0]["risk_explanations"] == "No notable variance flags were triggered for this record."
    assert scored[14]["risk_explanations"] == (
        "Overall utilisation of 101.3% is above the audit threshold. "
        "Travel spend is in the highest peer-group range and may be worthy of further review."
    )
