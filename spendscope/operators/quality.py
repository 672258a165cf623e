"""The ledger's data-quality report.

All per-column counts come from one wide aggregate (a single scan with a
map-side partial aggregate and a one-row merge). The duplicate count is a
separate grouped count on (name, year): grouping rather than a distinct
aggregate keeps the wide scan free of Catalyst's row-doubling ``Expand``, and
the partial aggregate collapses a hot key before the shuffle. The report is
advisory: nothing downstream reads its status.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import col
from spendscope.settings import (
    CAPPED_CATEGORIES,
    DEFAULT_SETTINGS,
    DETAILS_DUPLICATES,
    DETAILS_MISSING,
    DETAILS_NEGATIVE,
    DETAILS_RANGE,
    DETAILS_REQUIRED_MISSING,
    DETAILS_REQUIRED_PRESENT,
    REQUIRED_COLUMNS,
    ReviewSettings,
)

REPORT_SCHEMA = (
    "check_type string, check_name string, column_name string, issue_count bigint, "
    "issue_pct double, status string, details string"
)
KEY_COLUMNS = ("file_id", "record_no")
NEGATIVE_EXTRA = ("total_spend", "total_budget", "total_remaining_budget", "uncapped_spend_total")


def round_half_even_exact(x: Column, places: int) -> Column:
    """Round to ``places`` decimals from the double's exact binary value (ties to even)."""
    return F.regexp_replace(F.format_number(x, places), ",", "").cast("double")


def percent_of(count: Column, rows: Column) -> Column:
    return F.when(rows > 0, round_half_even_exact(F.try_divide(count, rows) * 100, 2)).otherwise(F.lit(0.0))


def missing_columns(ledger: DataFrame) -> list[str]:
    return [c for c in ledger.columns if c not in KEY_COLUMNS]


def negative_columns(ledger: DataFrame) -> list[str]:
    return [
        c
        for c in ledger.columns
        if c.endswith("_budget") or c.endswith("_spend") or c.endswith("_remaining_budget") or c in NEGATIVE_EXTRA
    ]


def _as_number(c: str, kind: str) -> Column:
    if kind == "boolean":
        return col(c).cast("int")
    if kind in ("double", "float", "int", "bigint", "smallint", "tinyint") or kind.startswith("decimal"):
        return col(c)
    return col(c).try_cast("double")


def _utilisation_out_of_range(c: str, settings: ReviewSettings) -> Column:
    budget, spend = F.col(f"{c}_budget"), F.col(f"{c}_spend")
    ratio = F.try_divide(spend, budget) * 100
    return (budget > 0) & spend.isNotNull() & (
        (ratio < settings.utilisation_low_pct) | (ratio > settings.utilisation_high_pct)
    )


class Check(NamedTuple):
    """One count of the report over ledger rows, and the text shown with it."""

    check_type: str
    check_name: str
    column_name: str
    count: Column
    details: str


def ledger_checks(ledger: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> list[Check]:
    """The missing-value, negative and range checks for the columns of this ledger, in report order."""
    kinds = dict(ledger.dtypes)
    checks = [Check("missing_values", f"missing_{c}", c, F.count_if(col(c).isNull()), DETAILS_MISSING) for c in missing_columns(ledger)]
    for c in negative_columns(ledger):
        checks.append(Check("negative_values", f"negative_{c}", c, F.count_if(_as_number(c, kinds[c]) < 0), DETAILS_NEGATIVE))
    for c in CAPPED_CATEGORIES:
        if f"{c}_budget" in ledger.columns and f"{c}_spend" in ledger.columns:
            count = F.count_if(_utilisation_out_of_range(c, settings))
            checks.append(Check("range_logic", f"utilisation_bounds_{c}", c, count, DETAILS_RANGE))
    return checks


def named_counts(checks: list[Check], count_of: Callable[[int, Check], Column]) -> Column:
    """The checks as an array of structs, with the issue count that ``count_of`` gives."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(c.check_type).alias("check_type"),
                F.lit(c.check_name).alias("check_name"),
                F.lit(c.column_name).alias("column_name"),
                count_of(i, c).cast("bigint").alias("issue_count"),
                F.lit(c.details).alias("details"),
            )
            for i, c in enumerate(checks)
        ]
    )


def check_counts(ledger: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One long table of (check_type, check_name, column_name, issue_count, rows) from one scan."""
    checks = ledger_checks(ledger, settings)
    wide = ledger.agg(F.count(F.lit(1)).alias("_rows"), *[c.count.alias(f"_c{i}") for i, c in enumerate(checks)])
    return wide.select("_rows", F.inline(named_counts(checks, lambda i, _: F.col(f"_c{i}"))))


def duplicate_count(ledger: DataFrame, keys: tuple = ("mp_name", "financial_year")) -> DataFrame:
    """One row: ``_rows`` and ``issue_count`` = rows beyond the first per key (NULL keys match each other)."""
    if not all(k in ledger.columns for k in keys):
        return ledger.agg(F.count(F.lit(1)).alias("_rows"), F.lit(0).cast("bigint").alias("issue_count"))
    return repeats_beyond_first(ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))


def repeats_beyond_first(groups: DataFrame) -> DataFrame:
    """One row for groups of ``n`` rows each: ``_rows`` in all, and as ``issue_count`` those beyond the first."""
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("issue_count"),
    )


def _finish(df: DataFrame, keep: tuple = ()) -> DataFrame:
    return df.select(
        *keep,
        "check_type",
        "check_name",
        "column_name",
        "issue_count",
        percent_of(F.col("issue_count"), F.col("_rows")).alias("issue_pct"),
        F.when(F.col("issue_count") == 0, F.lit("pass")).otherwise(F.lit("review")).alias("status"),
        "details",
    )


def required_rows(ledger: DataFrame) -> DataFrame:
    spark = ledger.sparkSession
    rows = []
    for c in REQUIRED_COLUMNS:
        present = c in ledger.columns
        rows.append(
            (
                len(rows),
                "required_column",
                f"required_{c}",
                c,
                0 if present else 1,
                0.0 if present else 100.0,
                "pass" if present else "fail",
                DETAILS_REQUIRED_PRESENT if present else DETAILS_REQUIRED_MISSING,
            )
        )
    return spark.createDataFrame(rows, "_ord int, " + REPORT_SCHEMA)


def check_required(ledger: DataFrame) -> DataFrame:
    """One row per required column: present (pass) or absent (fail). Decided by the schema alone."""
    return required_rows(ledger).drop("_ord")


def _checks_of(ledger: DataFrame, check_type: str, settings: ReviewSettings) -> DataFrame:
    counts = check_counts(ledger, settings)
    return _finish(counts.where(F.col("check_type") == check_type))


def check_missing(ledger: DataFrame) -> DataFrame:
    return _checks_of(ledger, "missing_values", DEFAULT_SETTINGS)


def check_negative(ledger: DataFrame) -> DataFrame:
    return _checks_of(ledger, "negative_values", DEFAULT_SETTINGS)


def check_utilisation(ledger: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _checks_of(ledger, "range_logic", settings)


def check_duplicates(ledger: DataFrame) -> DataFrame:
    return duplicate_row(duplicate_count(ledger))


def duplicate_row(counted: DataFrame) -> DataFrame:
    dup = counted.select(
        F.lit("duplicates").alias("check_type"),
        F.lit("duplicate_mp_year_records").alias("check_name"),
        F.lit("mp_name,financial_year").alias("column_name"),
        "issue_count",
        "_rows",
        F.lit(DETAILS_DUPLICATES).alias("details"),
    )
    return _finish(dup)


def validation_report(ledger: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Required, missing, negative, duplicate and range checks stacked in that order."""
    return stacked_report(required_rows(ledger), check_counts(ledger, settings), check_duplicates(ledger))


def stacked_report(required: DataFrame, counts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The report from the required columns, the table of ``check_counts`` and the row of ``duplicate_row``.

    The report has a few dozen rows (a size fixed by the ledger's schema), so the
    final sort that lays out the stacking order is cheap.
    """
    report_cols = ["check_type", "check_name", "column_name", "issue_count", "issue_pct", "status", "details"]
    group = F.when(F.col("check_type") == "missing_values", 1).when(F.col("check_type") == "negative_values", 2).otherwise(4)
    measured = _finish(counts.withColumn("_group", group).withColumn("_ord", F.col("ord")), keep=("_group", "_ord"))
    required = required.withColumn("_group", F.lit(0))
    duplicates = duplicates.withColumns({"_group": F.lit(3), "_ord": F.lit(0)})
    stacked = required.select("_group", "_ord", *report_cols)
    for part in (measured, duplicates):
        stacked = stacked.unionByName(part.select("_group", "_ord", *report_cols))
    return stacked.orderBy("_group", "_ord").select(*report_cols)
