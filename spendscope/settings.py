"""Settings of a review run: categories, header aliases, thresholds and fixed texts.

Everything a rule, check or report needs to agree on lives here, so a run can be
re-aimed at another entity-by-period budget table by passing a different
``ReviewSettings`` instead of editing operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five capped categories carry a budget, a spend and a published remaining budget.
CAPPED_CATEGORIES = ("office", "staffing", "winding_up", "accommodation", "startup")

# Spend columns summed into a record's total when no overall total is published.
SPEND_COLUMNS = (
    "office_spend",
    "staffing_spend",
    "winding_up_spend",
    "accommodation_spend",
    "travel_spend",
    "other_costs_spend",
    "startup_spend",
)

# Budget columns summed into total_budget.
BUDGET_COLUMNS = (
    "office_budget",
    "staffing_budget",
    "winding_up_budget",
    "accommodation_budget",
    "travel_budget",
    "other_costs_budget",
    "startup_budget",
)

REMAINING_COLUMNS = tuple(f"remaining_{c}_budget" for c in CAPPED_CATEGORIES)

UNCAPPED_SPEND_COLUMNS = ("travel_spend", "other_costs_spend")

# The 21 money columns, in the order cleaning parses them.
MONEY_COLUMNS = (
    "office_budget",
    "office_spend",
    "remaining_office_budget",
    "staffing_budget",
    "staffing_spend",
    "remaining_staffing_budget",
    "winding_up_budget",
    "winding_up_spend",
    "remaining_winding_up_budget",
    "accommodation_budget",
    "accommodation_spend",
    "remaining_accommodation_budget",
    "travel_budget",
    "travel_spend",
    "other_costs_budget",
    "other_costs_spend",
    "other_parliamentary_costs_spend",
    "overall_total_spend",
    "startup_budget",
    "startup_spend",
    "remaining_startup_budget",
)

# Text columns of the typed ledger, in ledger order (money columns follow source_file).
LEDGER_TEXT_COLUMNS = (
    "mp_id",
    "mp_name",
    "constituency",
    "previous_constituency",
    "financial_year",
    "record_id",
    "office_budget_reason",
    "reason_for_budget_set_1",
    "reason_for_budget_set_2",
    "party",
    "notes",
    "source_url",
    "source_file",
)

# Canonical header aliases: normalised (or spaced) raw header name -> canonical column.
# These are the published header spellings of the yearly total-spend files.
HEADER_ALIASES = {
    "mp's name": "mp_name",
    "mp_s_name": "mp_name",
    "previous constituency": "previous_constituency",
    "previous_constituency": "previous_constituency",
    "constituency since 5 july 2024": "constituency",
    "constituency_since_5_july_2024": "constituency",
    "constituency": "constituency",
    "office budget": "office_budget",
    "office_budget": "office_budget",
    "office maximum budget available": "office_budget",
    "office_maximum_budget_available": "office_budget",
    "reason for budget set": "office_budget_reason",
    "office spend": "office_spend",
    "office_spend": "office_spend",
    "subtotal of office running costs": "office_spend",
    "subtotal_of_office_running_costs": "office_spend",
    "remaining office budget": "remaining_office_budget",
    "remaining_office_budget": "remaining_office_budget",
    "staffing budget": "staffing_budget",
    "staffing_budget": "staffing_budget",
    "staffing maximum budget available": "staffing_budget",
    "staffing_maximum_budget_available": "staffing_budget",
    "reason for budget set_1": "staffing_budget_reason",
    "staffing spend": "staffing_spend",
    "staffing_spend": "staffing_spend",
    "remaining staffing budget": "remaining_staffing_budget",
    "remaining_staffing_budget": "remaining_staffing_budget",
    "winding_up budget": "winding_up_budget",
    "winding_up_budget": "winding_up_budget",
    "wind_up maximum budget available": "winding_up_budget",
    "wind_up_maximum_budget_available": "winding_up_budget",
    "reason for budget set_2": "winding_up_budget_reason",
    "winding_up spend": "winding_up_spend",
    "winding_up_spend": "winding_up_spend",
    "wind_up spend": "winding_up_spend",
    "wind_up_spend": "winding_up_spend",
    "remaining winding_up budget": "remaining_winding_up_budget",
    "remaining_winding_up_budget": "remaining_winding_up_budget",
    "remaining wind_up budget": "remaining_winding_up_budget",
    "remaining_wind_up_budget": "remaining_winding_up_budget",
    "accommodation budget": "accommodation_budget",
    "accommodation_budget": "accommodation_budget",
    "accommodation maximum budget available": "accommodation_budget",
    "accommodation_maximum_budget_available": "accommodation_budget",
    "reason for budget set_3": "accommodation_budget_reason",
    "accommodation spend": "accommodation_spend",
    "accommodation_spend": "accommodation_spend",
    "remaining accommodation budget": "remaining_accommodation_budget",
    "remaining_accommodation_budget": "remaining_accommodation_budget",
    "travel and subsistence (uncapped)": "travel_spend",
    "travel_and_subsistence_uncapped": "travel_spend",
    "travel and subsistence spend": "travel_spend",
    "travel_and_subsistence_spend": "travel_spend",
    "travel and subsistence maximum budget available": "travel_budget",
    "travel_and_subsistence_maximum_budget_available": "travel_budget",
    "other costs (uncapped)": "other_costs_spend",
    "other_costs_uncapped": "other_costs_spend",
    "other costs spend": "other_costs_spend",
    "other_costs_spend": "other_costs_spend",
    "other costs maximum budget available": "other_costs_budget",
    "other_costs_maximum_budget_available": "other_costs_budget",
    "subtotal of other parliamentary costs": "other_parliamentary_costs_spend",
    "subtotal_of_other_parliamentary_costs": "other_parliamentary_costs_spend",
    "overall total spend for this financial year": "overall_total_spend",
    "overall_total_spend_for_this_financial_year": "overall_total_spend",
    "start_up maximum budget available": "startup_budget",
    "start_up_maximum_budget_available": "startup_budget",
    "start_up spend": "startup_spend",
    "start_up_spend": "startup_spend",
    "remaining start_up budget": "remaining_startup_budget",
    "remaining_start_up_budget": "remaining_startup_budget",
    "reason for budget set_4": "startup_budget_reason",
    "pid": "mp_id",
    "source_url": "source_url",
    "source_file": "source_file",
}

# Field texts read as missing when a landed CSV is split (the usual CSV reader defaults).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Columns whose presence the data-quality report checks, in report order.
REQUIRED_COLUMNS = (
    "mp_name",
    "constituency",
    "financial_year",
    "source_url",
    "source_file",
    "total_spend",
)

# Review rule sentences, in rule order; {x} is the tested percentage to one decimal.
SENTENCE_HIGH_UTILISATION = "Overall utilisation of {x}% is above the audit threshold."
SENTENCE_LOW_STAFFING = "Staffing utilisation of {x}% is materially below the peer benchmark threshold."
SENTENCE_HIGH_TRAVEL = "Travel spend is in the highest peer-group range and may be worthy of further review."
SENTENCE_HIGH_UNCAPPED = "Uncapped spend is elevated relative to the peer group."
SENTENCE_ACCOMMODATION = "Accommodation spend is a notable variance within the peer group."
SENTENCE_HIGH_TOTAL = "Overall spend is at the upper end of the peer-group distribution."
SENTENCE_NO_FLAGS = "No notable variance flags were triggered for this record."

# Validation report texts: check_type -> details.
DETAILS_REQUIRED_PRESENT = "Required column present"
DETAILS_REQUIRED_MISSING = "Required column missing"
DETAILS_MISSING = "Missing value summary"
DETAILS_NEGATIVE = "Negative monetary values should be reviewed"
DETAILS_DUPLICATES = "Duplicate MP and financial year records"
DETAILS_RANGE = "Utilisation outside expected logical range 0-150%"


@dataclass(frozen=True)
class ReviewSettings:
    """Thresholds and switches of one review run.

    The defaults are the published review thresholds. All threshold tests are
    inclusive; a NULL operand makes a test false.
    """

    high_utilisation_pct: float = 95.0
    low_staffing_utilisation_pct: float = 40.0
    material_spend_threshold_gbp: float = 10000.0
    z_score_cutoff: float = 2.0
    high_travel_spend_percentile: float = 0.95
    high_uncapped_spend_percentile: float = 0.95
    high_total_spend_percentile: float = 0.95
    high_risk_flag_count: int = 3
    medium_risk_flag_count: int = 2
    utilisation_low_pct: float = 0.0
    utilisation_high_pct: float = 150.0
    link_marker: str = "type=totalSpend"
    london_keyword: str = "london"
    entity_column: str = "mp_name"
    derive_remaining: bool = False
    histogram_bins: int = 30
    top_n: int = 10
    queue_size: int = 25
    peer_table_size: int = 15
    qa_highlight_count: int = 3
    rank_buckets: int = 0
    extra_aliases: dict = field(default_factory=dict)

    def thresholds(self) -> dict:
        """The seven published thresholds by name."""
        return {
            "high_utilisation_pct": self.high_utilisation_pct,
            "low_staffing_utilisation_pct": self.low_staffing_utilisation_pct,
            "material_spend_threshold_gbp": self.material_spend_threshold_gbp,
            "z_score_cutoff": self.z_score_cutoff,
            "high_travel_spend_percentile": self.high_travel_spend_percentile,
            "high_uncapped_spend_percentile": self.high_uncapped_spend_percentile,
            "high_risk_flag_count": self.high_risk_flag_count,
        }

    def aliases(self) -> dict:
        merged = dict(HEADER_ALIASES)
        merged.update(self.extra_aliases)
        return merged


DEFAULT_SETTINGS = ReviewSettings()
