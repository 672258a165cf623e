"""Columns that a publishing body's files gained or lost from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.csv_fields import field_values
from spendscope.functions.text import canonical_header
from spendscope.functions.years import first_year, next_year, year_label
from spendscope.operators.clean import financial_year
from spendscope.settings import DEFAULT_SETTINGS, MONEY_COLUMNS, ReviewSettings
from spendscope.sources.ingest import checkpointed
from spendscope.sources.landings import record_fields

RECOGNISED = (*MONEY_COLUMNS, "mp_id", "mp_name", "constituency", "previous_constituency", "financial_year")
HOLDER = ["publisher", "begins", "column_name"]


def filled_records(holders: DataFrame, wanted: DataFrame, records: DataFrame) -> DataFrame:
    """Per body, year and wanted column: the records with a value in it.

    Only files that have such a column are read. Several headers of one canonical column count a record once.
    """
    marked = holders.join(wanted.withColumn("_wanted", F.lit(True)), HOLDER, "left")
    place = F.struct("pos", F.when(F.col("_wanted"), F.col("column_name")).alias("name"))
    files = marked.groupBy("file_id", "publisher", "begins").agg(F.sort_array(F.collect_list(place)).alias("places"), F.count("_wanted").alias("n"))
    files = checkpointed(files.where("n > 0").select("file_id", "publisher", "begins", F.col("places.name").alias("names")))
    fields = record_fields(records, files, carry=("publisher", "begins", "names")).withColumn("values", field_values(F.col("fields")))
    held = F.filter(F.arrays_zip("names", "values"), lambda f: f["names"].isNotNull() & f["values"].isNotNull())
    filled = fields.select("publisher", "begins", F.explode(F.array_distinct(F.transform(held, lambda f: f["names"]))).alias("column_name"))
    return filled.groupBy(HOLDER).agg(F.count(F.lit(1)).alias("filled_records"))


def header_drift(readable: DataFrame, records: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per body, year and column that only this year's files (``added``) or only the last year's (``lost``) have.

    ``readable`` holds the landings that a run reads, with their parsed headers. A file's year is
    the one in its address, else in its path; files without one are left out, and so are years
    whose year before has no files. ``filled_records`` tells how much data the column holds, and
    ``recognised`` whether the ledger reads it: a lost recognised column beside an added
    unrecognised one is a renamed header that loses amounts.
    """
    labelled = financial_year(readable.select("file_id", "publisher", "source_url", "source_file", "header"))
    dated = labelled.withColumn("begins", first_year(F.col("financial_year"))).where("begins is not null")
    fields = dated.select("file_id", "publisher", "begins", F.posexplode("header").alias("pos", "raw_name"))
    holders = checkpointed(fields.withColumn("column_name", canonical_header(F.col("raw_name"), settings.aliases())).drop("raw_name"))

    def seen(columns: list[str]) -> DataFrame:
        """Which of ``columns`` each year and the year before it have."""
        now = holders.select(*columns, "begins", F.lit(True).alias("now"), F.lit(False).alias("before"))
        before = holders.select(*columns, next_year(F.col("begins")).alias("begins"), F.lit(False).alias("now"), F.lit(True).alias("before"))
        return now.union(before).groupBy(*columns, "begins").agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))

    comparable = seen(["publisher"]).where("now and before").select("publisher", "begins")
    changed = seen(["publisher", "column_name"]).where("now <> before").join(comparable, ["publisher", "begins"])
    drift = checkpointed(
        changed.select(
            "publisher",
            year_label(F.col("begins")).alias("financial_year"),
            "column_name",
            F.when(F.col("now"), "added").otherwise("lost").alias("change"),
            F.when(F.col("now"), F.col("begins")).otherwise((F.col("begins") + 99) % 100).alias("begins"),
        )
    )
    filled = filled_records(holders, drift.select(HOLDER).distinct(), records)
    known = F.col("column_name").isin(*RECOGNISED) | F.col("column_name").endswith("_budget_reason")
    return drift.join(filled, HOLDER, "left").select(
        "publisher", "financial_year", "column_name", "change", F.coalesce("filled_records", F.lit(0)).cast("bigint").alias("filled_records"), known.alias("recognised")
    )
