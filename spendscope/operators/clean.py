"""Cleaning: from raw text records to the typed ledger, as narrow projections only.

Every step is a column expression over the same rows, so Catalyst collapses
the whole chain into one projection inside one whole-stage-codegen span: no
shuffle, no Python, every row kept. Header names are schema, resolved on the
driver from ``df.columns``; values never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.money import parse_money
from spendscope.functions.text import canonical_header, col, strip_unicode
from spendscope.settings import (
    BUDGET_COLUMNS,
    CAPPED_CATEGORIES,
    DEFAULT_SETTINGS,
    LEDGER_TEXT_COLUMNS,
    MONEY_COLUMNS,
    REMAINING_COLUMNS,
    SPEND_COLUMNS,
    UNCAPPED_SPEND_COLUMNS,
    ReviewSettings,
)

KEY_COLUMNS = ("file_id", "record_no")
DERIVED_COLUMNS = (
    "total_spend",
    "total_budget",
    "total_remaining_budget",
    "uncapped_spend_total",
    "has_accommodation_budget",
    "has_startup_budget",
    "is_london_group",
)


def canonical_columns(raw_names: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``raw_name -> canonical_name`` for a table of distinct raw header names (column ``raw_name``)."""
    return raw_names.select("raw_name", canonical_header(F.col("raw_name"), settings.aliases()).alias("canonical_name"))


def canonical_name_map(spark: SparkSession, names: list[str], settings: ReviewSettings = DEFAULT_SETTINGS) -> dict:
    """Canonical name of each given header name, computed with the same expression as ``canonical_columns``."""
    if not names:
        return {}
    frame = spark.createDataFrame([(n,) for n in names], "raw_name string")
    return {r["raw_name"]: r["canonical_name"] for r in canonical_columns(frame, settings).collect()}


def _typed_null(kind: str = "string") -> Column:
    return F.lit(None).cast(kind)


def coalesce_aliases(ingested: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One text column per canonical name: the first non-NULL of its raw columns, in column order."""
    raw = [c for c in ingested.columns if c not in KEY_COLUMNS]
    mapping = canonical_name_map(ingested.sparkSession, raw, settings)
    groups: dict[str, list[str]] = {}
    for name in raw:
        groups.setdefault(mapping[name], []).append(name)
    known = [c for c in (*LEDGER_TEXT_COLUMNS, *MONEY_COLUMNS) if c in groups]
    others = [c for c in groups if c not in known]
    merged = []
    for canonical in [*known, *others]:
        members = [col(m) for m in groups[canonical]]
        merged.append((members[0] if len(members) == 1 else F.coalesce(*members)).alias(canonical))
    return ingested.select(*KEY_COLUMNS, *merged)


def constituency_fallback(df: DataFrame) -> DataFrame:
    """A NULL constituency takes the previous constituency, when both columns exist."""
    if "constituency" in df.columns and "previous_constituency" in df.columns:
        return df.withColumn("constituency", F.coalesce("constituency", "previous_constituency"))
    return df


def parse_money_columns(df: DataFrame) -> DataFrame:
    """All 21 money columns as doubles; a column no file carries is a typed NULL."""
    return df.withColumns(
        {c: (parse_money(F.col(c)) if c in df.columns else _typed_null("double")) for c in MONEY_COLUMNS}
    )


def trim_identity(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode white space from mp_name and constituency (created as NULL if absent)."""
    return df.withColumns(
        {c: (strip_unicode(F.col(c)) if c in df.columns else _typed_null()) for c in ("mp_name", "constituency")}
    )


def _first_match(text: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def financial_year(df: DataFrame) -> DataFrame:
    """The record's own year, else ``year=YY_YY`` in its URL, else the first ``YY_YY`` in its file path."""
    own = F.col("financial_year") if "financial_year" in df.columns else _typed_null()
    url = _first_match(F.col("source_url"), r"year=([0-9]{2}_[0-9]{2})", 1) if "source_url" in df.columns else _typed_null()
    path = _first_match(F.col("source_file"), r"([0-9]{2}_[0-9]{2})", 1) if "source_file" in df.columns else _typed_null()
    return df.withColumn("financial_year", F.coalesce(own, url, path))


def record_id(df: DataFrame) -> DataFrame:
    """``financial_year::mp_name``, each ``unknown`` when NULL. Not unique."""
    return df.withColumn(
        "record_id",
        F.concat(F.coalesce("financial_year", F.lit("unknown")), F.lit("::"), F.coalesce("mp_name", F.lit("unknown"))),
    )


def null_aware_sum(columns: list[str]) -> Column:
    """Sum of the non-NULL values; NULL when every input is NULL (or there are none)."""
    if not columns:
        return _typed_null("double")
    total = F.coalesce(F.col(columns[0]), F.lit(0.0))
    for c in columns[1:]:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return F.when(F.coalesce(*[F.col(c) for c in columns]).isNotNull(), total) if len(columns) > 1 else F.col(columns[0])


def remaining_budget(df: DataFrame, derive: bool = False) -> DataFrame:
    """The five remaining-budget columns as published; with ``derive``, a missing one is budget minus spend."""
    out = {}
    for c in CAPPED_CATEGORIES:
        name = f"remaining_{c}_budget"
        published = F.col(name) if name in df.columns else _typed_null("double")
        if derive:
            published = F.coalesce(published, F.col(f"{c}_budget") - F.col(f"{c}_spend"))
        out[name] = published
    return df.withColumns(out)


def total_spend(df: DataFrame) -> DataFrame:
    """The published overall total when present, else the NULL-aware sum of the seven category spends."""
    return df.withColumn("total_spend", F.coalesce(F.col("overall_total_spend"), null_aware_sum(list(SPEND_COLUMNS))))


def budget_totals(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "total_budget": null_aware_sum(list(BUDGET_COLUMNS)),
            "total_remaining_budget": null_aware_sum(list(REMAINING_COLUMNS)),
            "uncapped_spend_total": null_aware_sum(list(UNCAPPED_SPEND_COLUMNS)),
        }
    )


def budget_indicators(df: DataFrame) -> DataFrame:
    """Accommodation budget above 0; start-up budget or spend above 0. NULL counts as 0."""
    def positive(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) > 0

    return df.withColumns(
        {
            "has_accommodation_budget": positive("accommodation_budget"),
            "has_startup_budget": positive("startup_budget") | positive("startup_spend"),
        }
    )


def keyword_group(df: DataFrame, keyword: str = DEFAULT_SETTINGS.london_keyword) -> DataFrame:
    """True when the joined, lowercased ``*_budget_reason`` texts contain the keyword (a substring test)."""
    reasons = [c for c in df.columns if c.endswith("_budget_reason")]
    if not reasons:
        return df.withColumn("is_london_group", F.lit(False))
    text = F.lower(F.concat_ws(" ", *[F.coalesce(col(c), F.lit("")) for c in reasons]))
    return df.withColumn("is_london_group", F.coalesce(text.contains(keyword.lower()), F.lit(False)))


def ledger_columns(df: DataFrame) -> list[str]:
    """Ledger column order: key, text columns, other pass-through text, money, derived."""
    fixed = set(KEY_COLUMNS) | set(LEDGER_TEXT_COLUMNS) | set(MONEY_COLUMNS) | set(DERIVED_COLUMNS)
    passthrough = [c for c in df.columns if c not in fixed]
    text = [c for c in LEDGER_TEXT_COLUMNS if c in df.columns]
    split = text.index("source_url")
    return [*KEY_COLUMNS, *text[:split], *passthrough, *text[split:], *MONEY_COLUMNS, *DERIVED_COLUMNS]


def clean_ledger(ingested: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The typed ledger: every ingested record, with canonical columns, amounts, year, label, totals and indicators."""
    df = coalesce_aliases(ingested, settings)
    for column in LEDGER_TEXT_COLUMNS:
        if column not in df.columns:
            df = df.withColumn(column, _typed_null())
    df = constituency_fallback(df)
    df = parse_money_columns(df)
    df = trim_identity(df)
    df = financial_year(df)
    df = record_id(df)
    df = remaining_budget(df, settings.derive_remaining)
    df = total_spend(df)
    df = budget_totals(df)
    df = budget_indicators(df)
    df = keyword_group(df, settings.london_keyword)
    return df.select(*[col(c) for c in ledger_columns(df)])
