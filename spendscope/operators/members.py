"""Reports keyed on members instead of names, with ids from the publishing bodies' registers.

Names change and are shared, so a name alone merges different members or splits
one. ``resolve_members`` gives every ledger row an id; the other reports build on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import strip_unicode
from spendscope.functions.years import first_year, next_year
from spendscope.operators.sizing import broadcast_if_small
from spendscope.settings import SPEND_COLUMNS

EMPTY_SEAT = "vacant"
NAME_KEY = ["publisher", "financial_year", "mp_name"]


def with_publisher(rows: DataFrame, landings: DataFrame) -> DataFrame:
    """Each row with the publisher of the landing that it came from."""
    return rows.drop("publisher").join(broadcast_if_small(landings.select("file_id", "publisher")), "file_id", "left")


def resolve_members(ledger: DataFrame, landings: DataFrame, register: DataFrame) -> DataFrame:
    """Every ledger row with ``publisher``, ``member_id`` and how it was found, ``matched_by``.

    ``published``: the row's own id, when it is a whole number. ``name``: the only member whom
    the publisher registers under that name and year. ``seat``: of several such members, the
    only one with the row's constituency. ``none``: no id. Register entries made twice change nothing.
    """
    entries = register.select(
        "publisher",
        "financial_year",
        strip_unicode(F.col("member_name")).alias("mp_name"),
        strip_unicode(F.col("constituency")).alias("constituency"),
        "member_id",
    )
    least, most = F.min("member_id"), F.max("member_id")
    by_name = entries.groupBy(NAME_KEY).agg(least.alias("_named"), (least == most).alias("_one_named"))
    by_seat = entries.where(F.col("constituency").isNotNull()).groupBy(*NAME_KEY, "constituency")
    by_seat = by_seat.agg(F.when(least == most, least).alias("_seated"))
    own_text = strip_unicode(F.col("mp_id"))
    own = F.when(own_text.rlike(r"^[0-9]+\z"), own_text.try_cast("bigint"))
    named = F.when(F.col("_one_named"), F.col("_named"))
    seated = F.when(~F.col("_one_named"), F.col("_seated"))
    rows = with_publisher(ledger, landings).join(by_name, NAME_KEY, "left").join(by_seat, [*NAME_KEY, "constituency"], "left")
    how = F.when(own.isNotNull(), "published").when(named.isNotNull(), "name").when(seated.isNotNull(), "seat").otherwise("none")
    return rows.select(*ledger.columns, "publisher", F.coalesce(own, named, seated).alias("member_id"), how.alias("matched_by"))


def missing_returns(resolved: DataFrame, register: DataFrame) -> DataFrame:
    """Registered members without a ledger row for a year, as their earliest register entry names them.

    ``publisher_rows`` counts the year's ledger rows from that publisher: 0 means that its whole return is missing.
    """
    first = F.min(F.struct("entry_id", "publisher", "member_name", "constituency")).alias("entry")
    registered = register.groupBy("member_id", "financial_year").agg(first)
    present = resolved.select("member_id", "financial_year").distinct()
    rows = resolved.groupBy("publisher", "financial_year").agg(F.count(F.lit(1)).alias("publisher_rows"))
    absent = registered.join(present, ["member_id", "financial_year"], "left_anti")
    return absent.select("member_id", "financial_year", "entry.publisher", "entry.member_name", "entry.constituency").join(
        rows, ["publisher", "financial_year"], "left"
    ).select(
        "member_id", "financial_year", "publisher", "member_name", "constituency", F.coalesce("publisher_rows", F.lit(0)).cast("bigint").alias("publisher_rows")
    )


def shared_name_members(resolved: DataFrame) -> DataFrame:
    """Names that several members share in a year, with the members' ids; empty seats are no members."""
    people = resolved.where(
        F.col("financial_year").isNotNull() & F.col("member_id").isNotNull() & (F.col("mp_name") != "") & (F.lower("mp_name") != EMPTY_SEAT)
    )
    ids = people.groupBy("financial_year", "mp_name").agg(F.sort_array(F.collect_set("member_id")).alias("member_ids"))
    return ids.where(F.size("member_ids") > 1).select("financial_year", "mp_name", F.size("member_ids").cast("bigint").alias("member_count"), "member_ids")


def first_rows(resolved: DataFrame, columns: list[str]) -> DataFrame:
    """The first row, in input order, of each member and year, so that repeated records count once."""
    order = F.struct("source_url", -F.col("record_no"), -F.col("file_id"))
    keyed = resolved.where(F.col("member_id").isNotNull() & F.col("financial_year").isNotNull())
    first = F.max_by(F.struct(*columns), order).alias("row")
    return keyed.groupBy("member_id", "financial_year").agg(first).select("member_id", "financial_year", "row.*")


def year_on_year_change(resolved: DataFrame) -> DataFrame:
    """Each member's change in total and category spends against the financial year before.

    Only labels of two consecutive years take part, and gaps between years are not bridged.
    """
    amounts = ["total_spend", *SPEND_COLUMNS]
    rows = first_rows(resolved, ["mp_name", *amounts]).withColumn("_begins", first_year(F.col("financial_year")))
    rows = rows.where("_begins is not null")
    before = rows.select("member_id", next_year(F.col("_begins")).alias("_begins"), *[F.col(c).alias(f"previous_{c}") for c in amounts])

    def change(name: str) -> Column:
        return F.round(F.col(name) - F.col(f"previous_{name}"), 2)

    share = F.when(F.col("previous_total_spend") > 0, change("total_spend") / F.col("previous_total_spend") * 100)
    return rows.join(before, ["member_id", "_begins"]).select(
        "member_id",
        "financial_year",
        "mp_name",
        "total_spend",
        "previous_total_spend",
        change("total_spend").alias("total_spend_change"),
        share.alias("total_spend_change_pct"),
        *[change(c).alias(f"{c}_change") for c in SPEND_COLUMNS],
    )


def priority_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Members and years whose review priority differs between two scored runs, or that only one of them has."""

    def run(resolved: DataFrame, name: str) -> DataFrame:
        rows = first_rows(resolved, ["risk_priority", "risk_flag_count"])
        return rows.withColumnsRenamed({"risk_priority": f"{name}_priority", "risk_flag_count": f"{name}_flag_count"})

    both = run(before, "old").join(run(after, "new"), ["member_id", "financial_year"], "full_outer")
    return both.where(~F.col("old_priority").eqNullSafe(F.col("new_priority"))).select(
        "member_id", "financial_year", "old_priority", "new_priority", "old_flag_count", "new_flag_count"
    )
