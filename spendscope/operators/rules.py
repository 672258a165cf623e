"""Explainable review rules: six flags, their count, sentences and a priority.

A rule is data (name, predicate, sentence), so the flags, the count and the
explanation all come from one list. Predicates are three-valued; a NULL
operand makes a test false, so every flag is a plain boolean.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.settings import (
    DEFAULT_SETTINGS,
    SENTENCE_ACCOMMODATION,
    SENTENCE_HIGH_TOTAL,
    SENTENCE_HIGH_TRAVEL,
    SENTENCE_HIGH_UNCAPPED,
    SENTENCE_HIGH_UTILISATION,
    SENTENCE_LOW_STAFFING,
    SENTENCE_NO_FLAGS,
    ReviewSettings,
)


@dataclass(frozen=True)
class Rule:
    flag: str
    predicate: Callable[[ReviewSettings], Column]
    sentence: str
    value_column: str | None = None


def one_decimal(x: Column) -> Column:
    """One decimal, rounded from the double's exact value (ties to even), no thousands separator."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


RULES = (
    Rule(
        "high_overall_utilisation_flag",
        lambda s: F.col("overall_utilisation_pct") >= s.high_utilisation_pct,
        SENTENCE_HIGH_UTILISATION,
        "overall_utilisation_pct",
    ),
    Rule(
        "low_staffing_utilisation_flag",
        lambda s: (F.col("staffing_utilisation_pct") <= s.low_staffing_utilisation_pct) & (F.col("staffing_budget") > 0),
        SENTENCE_LOW_STAFFING,
        "staffing_utilisation_pct",
    ),
    Rule(
        "high_travel_spend_flag",
        lambda s: (F.col("travel_spend_peer_percentile") >= s.high_travel_spend_percentile)
        | (F.col("travel_spend_zscore") >= s.z_score_cutoff),
        SENTENCE_HIGH_TRAVEL,
    ),
    Rule(
        "high_uncapped_spend_flag",
        lambda s: (F.col("uncapped_spend_peer_percentile") >= s.high_uncapped_spend_percentile)
        | (F.col("uncapped_spend_total_zscore") >= s.z_score_cutoff),
        SENTENCE_HIGH_UNCAPPED,
    ),
    Rule(
        "accommodation_outlier_flag",
        lambda s: F.col("has_accommodation_budget") & (F.col("accommodation_spend_zscore") >= s.z_score_cutoff),
        SENTENCE_ACCOMMODATION,
    ),
    Rule(
        "high_total_spend_flag",
        lambda s: (F.col("total_spend_peer_percentile") >= s.high_total_spend_percentile)
        & (F.col("total_spend") >= s.material_spend_threshold_gbp),
        SENTENCE_HIGH_TOTAL,
    ),
)

FLAG_COLUMNS = tuple(r.flag for r in RULES)


def risk_flags(features: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The six flags (never NULL) and ``risk_flag_count``."""
    flagged = features.withColumns({r.flag: F.coalesce(r.predicate(settings), F.lit(False)) for r in RULES})
    count = sum((F.col(f).cast("bigint") for f in FLAG_COLUMNS), F.lit(0).cast("bigint"))
    return flagged.withColumn("risk_flag_count", count)


def _sentence(rule: Rule) -> Column:
    if rule.value_column is None:
        return F.lit(rule.sentence)
    head, tail = rule.sentence.split("{x}")
    return F.concat(F.lit(head), one_decimal(F.col(rule.value_column)), F.lit(tail))


def risk_explanations(flagged: DataFrame) -> DataFrame:
    """One sentence per true flag in rule order, joined by spaces; a fixed sentence when none is true."""
    parts = [F.when(F.col(r.flag), _sentence(r)) for r in RULES]
    joined = F.nullif(F.concat_ws(" ", *parts), F.lit(""))
    return flagged.withColumn("risk_explanations", F.coalesce(joined, F.lit(SENTENCE_NO_FLAGS)))


def risk_priority(flagged: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``High`` at the high count or more, ``Medium`` at the medium count or more, else ``Low``; rank 3, 2, 1."""
    n = F.col("risk_flag_count")
    priority = (
        F.when(n >= settings.high_risk_flag_count, F.lit("High"))
        .when(n >= settings.medium_risk_flag_count, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    rank = F.when(priority == "High", 3).when(priority == "Medium", 2).otherwise(1).cast("bigint")
    return flagged.withColumn("risk_priority", priority).withColumn("risk_priority_rank", rank)


def score_records(features: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Flags, count, explanations and priority over engineered features."""
    return risk_priority(risk_explanations(risk_flags(features, settings)), settings)
