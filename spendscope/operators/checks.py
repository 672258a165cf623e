"""Reports that show where published figures, or the bodies that publish them, need a second look."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.clean import financial_year, null_aware_sum
from spendscope.operators.members import with_publisher
from spendscope.settings import CAPPED_CATEGORIES, SPEND_COLUMNS


def reconcile_totals(ledger: DataFrame) -> DataFrame:
    """Published totals and remaining budgets that disagree with their own parts, one row per figure.

    A figure is compared only when it was published and its parts are known.
    """
    parts = {"overall_total_spend": null_aware_sum(list(SPEND_COLUMNS))}
    parts |= {f"remaining_{c}_budget": F.col(f"{c}_budget") - F.col(f"{c}_spend") for c in CAPPED_CATEGORIES}
    figures = [
        F.struct(F.lit(name).alias("figure"), F.col(name).alias("published"), F.round(expected, 2).alias("expected"))
        for name, expected in parts.items()
    ]
    rows = ledger.select("file_id", "record_no", F.inline(F.array(*figures)))
    return rows.withColumn("difference", F.round(F.col("published") - F.col("expected"), 2)).where("difference <> 0")


def publisher_summary(scored: DataFrame, landings: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per publishing body and year: records, spend, share of flagged records, and files with those quarantined.

    A record counts under its own year, a file under the year in its address or path. A
    body and year with files but no records has no share.
    """
    key = ["publisher", "financial_year"]
    records = with_publisher(scored, landings).groupBy(key).agg(
        F.count(F.lit(1)).alias("records"), F.sum("total_spend").alias("spend"), F.count_if(F.col("risk_flag_count") > 0).alias("flagged")
    )
    bad = quarantined.select("file_id", F.lit(True).alias("_bad"))
    files = financial_year(landings.select("file_id", "publisher", "source_url", "source_file")).join(bad, "file_id", "left")
    files = files.groupBy(key).agg(F.count(F.lit(1)).alias("files"), F.count("_bad").alias("quarantined_files"))

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0))

    # Stacked and summed rather than joined, so that a missing year meets a missing year.
    return records.unionByName(files, allowMissingColumns=True).groupBy(key).agg(
        total("records").alias("records"),
        total("spend").cast("double").alias("total_spend"),
        (F.sum("flagged") / F.sum("records")).alias("flagged_share"),
        total("files").alias("files"),
        total("quarantined_files").alias("quarantined_files"),
    )
