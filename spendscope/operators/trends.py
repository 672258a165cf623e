"""Reports over years that count each member once: the ledger by member, lasting flags and spend trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.years import first_year, next_year
from spendscope.operators.members import first_rows
from spendscope.operators.ranking import ordered_positions
from spendscope.operators.sizing import broadcast_if_small
from spendscope.session import ensure_checkpoint_dir
from spendscope.settings import SPEND_COLUMNS

MEMBER_YEAR = ["member_id", "financial_year"]
KEPT_COLUMNS = ["file_id", "record_no", "mp_name", "constituency", "total_budget", "total_spend", *SPEND_COLUMNS]
LAST_FIRST_YEAR = 98  # 99_00 would sort after the years that follow it


def member_year_ledger(resolved: DataFrame) -> DataFrame:
    """One row per member and year: the first in input order, unchanged, with how many ``records`` and ``files`` it stands for.

    Rows without a member id or a year are left out. Members are told apart by id alone.
    """
    keyed = resolved.where(F.col("member_id").isNotNull() & F.col("financial_year").isNotNull())
    # Counted by file first, so that a member repeated very often is added up in parts.
    by_file = keyed.groupBy(*MEMBER_YEAR, "file_id").agg(F.count(F.lit(1)).alias("n"))
    counts = by_file.groupBy(MEMBER_YEAR).agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("files"))
    return first_rows(resolved, KEPT_COLUMNS).join(counts, MEMBER_YEAR)


def flag_streaks(scored: DataFrame) -> DataFrame:
    """Members flagged in two or more consecutive years, one row per unbroken run of flagged years.

    ``scored`` holds scored ledger rows with their member ids. An unflagged year ends a streak,
    and so does a year without a row. Only labels from 00_01 to 98_99 take part.
    """
    rows = first_rows(scored, ["mp_name", "risk_flag_count", "risk_priority", "total_spend"])
    flagged = rows.withColumn("_begins", first_year(F.col("financial_year"))).where(
        (F.col("_begins") <= LAST_FIRST_YEAR) & (F.col("risk_flag_count") >= 1)
    )
    # A member has at most 99 such years, and their distance from their row number is constant within a run.
    run = F.col("_begins") - F.row_number().over(Window.partitionBy("member_id").orderBy("_begins"))
    streaks = flagged.withColumn("_run", run).groupBy("member_id", "_run").agg(
        F.min("financial_year").alias("first_year"),
        F.max("financial_year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
        F.max_by("mp_name", "_begins").alias("mp_name"),
        F.sum("risk_flag_count").alias("flag_total"),
        F.count_if(F.col("risk_priority") == "High").alias("high_years"),
        F.sum(F.coalesce("total_spend", F.lit(0.0))).alias("total_spend"),
    )
    return streaks.where("years >= 2").drop("_run")


def _by_category(column: str) -> Column:
    category = "total" if column == "total_spend" else column.removesuffix("_spend")
    before = F.col(f"_previous.{column}")
    return F.struct(F.lit(category).alias("category"), F.col(column).alias("amount"), before.alias("previous"))


def exact_medians(amounts: DataFrame, group: list[str], tie: str) -> DataFrame:
    """The exact median of ``amount`` per group, the mean of the middle two for an even number.

    Amounts are put in order over all tasks, so a group may be of any size. ``tie`` tells equal amounts apart.
    """
    ordered = ordered_positions(amounts.where("amount is not null"), [F.col(c) for c in (*group, "amount", tie)])
    ends = ordered.groupBy(group).agg((F.min("position") + F.max("position")).alias("_ends"))
    middle = F.abs(F.col("position") * 2 - F.col("_ends")) <= 1
    return ordered.join(broadcast_if_small(ends), group).where(middle).groupBy(group).agg(F.avg("amount").alias("median_spend"))


def spend_trends(ledger: DataFrame) -> DataFrame:
    """Per year and spend category: members, spend, median, and the change among members present in both years.

    ``ledger`` has one row per member and year, as ``member_year_ledger`` gives it. The change
    compares only members with an amount in this year and in the year before, so bodies that
    start or stop publishing don't show as growth or savings.
    """
    amounts = ["total_spend", *SPEND_COLUMNS]
    ensure_checkpoint_dir(ledger.sparkSession)
    rows = ledger.select(*MEMBER_YEAR, *amounts, first_year(F.col("financial_year")).alias("_begins")).checkpoint(eager=True)
    before = rows.where("_begins is not null").select("member_id", next_year(F.col("_begins")).alias("_begins"), F.struct(*amounts).alias("_previous"))
    paired = rows.join(before, ["member_id", "_begins"], "left")
    long = paired.select(*MEMBER_YEAR, F.inline(F.array(*[_by_category(c) for c in amounts])))
    both = F.col("amount").isNotNull() & F.col("previous").isNotNull()
    group = ["financial_year", "category"]
    totals = long.groupBy(group).agg(
        F.count("amount").alias("members"),
        F.sum("amount").alias("spend"),
        F.count_if(both).alias("compared_members"),
        F.sum(F.when(both, F.col("amount"))).alias("_now"),
        F.sum(F.when(both, F.col("previous"))).alias("_before"),
    )
    change = F.when(F.col("_before") > 0, (F.col("_now") - F.col("_before")) / F.col("_before") * 100)
    medians = exact_medians(long.select(*group, "amount", "member_id"), group, "member_id")
    return totals.join(medians, group, "left").select(*group, "members", "spend", "median_spend", "compared_members", change.alias("change_pct"))
