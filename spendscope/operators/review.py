"""The ranked review table.

``review_rank`` is a global 1..n position. A plain ``row_number`` over an
unpartitioned window would sort every scored row in one task; the position is
computed with range-partitioned exact positions instead (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.ranking import ordered_positions

# What the review order reads, besides the row key.
RANKED_BY = ("source_url", "risk_priority_rank", "risk_flag_count", "total_spend")

REVIEW_COLUMNS = (
    "review_rank",
    "mp_name",
    "constituency",
    "financial_year",
    "peer_group",
    "risk_priority",
    "risk_flag_count",
    "overall_utilisation_pct",
    "total_spend",
    "uncapped_spend_total",
    "travel_spend",
    "risk_explanations",
    "review_summary",
)


def input_order() -> list[Column]:
    """Tie order of ingested records: source_url descending, then record number (file id last)."""
    return [F.col("source_url").desc_nulls_last(), F.col("record_no").asc(), F.col("file_id").asc()]


def review_order() -> list[Column]:
    return [
        F.col("risk_priority_rank").desc(),
        F.col("risk_flag_count").desc(),
        F.col("total_spend").desc_nulls_last(),
        *input_order(),
    ]


def review_rank(scored: DataFrame) -> DataFrame:
    """Add ``review_rank``: position by priority, flag count and total spend, all descending; ties in input order.

    The rows are sorted and stored with their ranks, so that ranks and the values beside them
    come from the same computation. Pass no more columns than the ranks are needed with.
    """
    return ordered_positions(scored, review_order(), out="review_rank")


def review_summary() -> Column:
    return F.concat(F.col("risk_priority"), F.lit(" priority | "), F.col("risk_flag_count").cast("string"), F.lit(" flags"))


def review_dataset(ranked: DataFrame) -> DataFrame:
    """The review table: rank, identity, peer group, priority, key metrics, explanation and summary."""
    return ranked.withColumn("review_summary", review_summary()).select(
        *[c for c in REVIEW_COLUMNS if c in ranked.columns or c == "review_summary"]
    )
