"""What a re-published file changed against its previous version.

Both versions of a return meet in one grouped aggregate on member and constituency,
where NULL is a value like any other; no join of the two is needed, and a member missing
from one version simply has no amounts there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.csv_fields import field_values
from spendscope.functions.money import parse_money
from spendscope.functions.text import strip_unicode
from spendscope.operators.clean import canonical_name_map
from spendscope.settings import DEFAULT_SETTINGS, MONEY_COLUMNS, ReviewSettings
from spendscope.sources.ingest import checkpointed
from spendscope.sources.landings import landing_status, latest_landing, record_fields

IDENTITY = ("mp_name", "constituency", "previous_constituency")


def version_pairs(links: DataFrame, landings: DataFrame, records: DataFrame) -> DataFrame:
    """The chosen landing of each link and the last readable one before it, as one headed row per landing.

    ``version`` is ``new`` or ``old``. Links with a single landing, an unreadable chosen one or no
    readable earlier one have no rows; only records of links landed again are read.
    """
    again = latest_landing(links, landings).where("landings > 1").select(F.col("link").alias("source_url"), F.col("file_id").alias("new_file_id"))
    candidates = checkpointed(landings.join(again, "source_url", "left_semi"))
    readable = landing_status(candidates, records.join(candidates.select("file_id"), "file_id", "left_semi")).where("reason is null")
    headed = checkpointed(readable.join(again, "source_url"))
    is_new = F.col("file_id") == F.col("new_file_id")
    # The chosen landing is the latest, so every other readable one is earlier.
    previous = headed.where(~is_new).groupBy("source_url").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("old_file_id"))
    pairs = headed.where(is_new).select("source_url").join(previous, "source_url")
    both = headed.join(pairs, "source_url").where(is_new | (F.col("file_id") == F.col("old_file_id")))
    return both.select("source_url", "file_id", "header", "old_file_id", "new_file_id", F.when(is_new, "new").otherwise("old").alias("version"))


def _first_value(names: list[str]) -> Column:
    """The first non-NULL field of a record whose header name is among ``names``, in header order."""
    if not names:
        return F.lit(None).cast("string")
    mine = F.filter(F.arrays_zip("header", "values"), lambda f: f["header"].isin(names) & f["values"].isNotNull())
    return F.get(mine, 0)["values"]


def restated_amounts(links: DataFrame, landings: DataFrame, records: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per re-published link, member, constituency and money column whose amount changed.

    Records of both versions are named and parsed like the ledger, each file by its own
    header. Of several records of one member and constituency in a file the first counts.
    Members added or removed show as amounts that were or became NULL. A file landed again
    without changes gives no rows.
    """
    versions = checkpointed(version_pairs(links, landings, records))
    raw = [r["name"] for r in versions.select(F.explode("header").alias("name")).distinct().collect()]  # header names, not records
    canonical = canonical_name_map(versions.sparkSession, raw, settings)
    carried = ("source_url", "header", "version", "old_file_id", "new_file_id")
    fields = record_fields(records, versions, carry=carried).withColumn("values", field_values(F.col("fields")))
    text = {c: _first_value([n for n in raw if canonical[n] == c]) for c in (*IDENTITY, *MONEY_COLUMNS)}
    rows = fields.select("record_no", *[c for c in carried if c != "header"], F.struct(*[v.alias(c) for c, v in text.items()]).alias("row"))
    rows = rows.select(
        "record_no", *[c for c in carried if c != "header"],
        strip_unicode(F.col("row.mp_name")).alias("mp_name"),
        strip_unicode(F.coalesce("row.constituency", "row.previous_constituency")).alias("constituency"),
        F.struct(*[parse_money(F.col(f"row.{c}")).alias(c) for c in MONEY_COLUMNS]).alias("amounts"),
    )

    def first_of(version: str) -> Column:
        return F.min_by(F.when(F.col("version") == version, F.col("amounts")), F.when(F.col("version") == version, F.col("record_no"))).alias(version)

    both = rows.groupBy("source_url", "mp_name", "constituency", "old_file_id", "new_file_id").agg(first_of("old"), first_of("new"))
    amounts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_amount"), F.col(f"new.{c}").alias("new_amount")) for c in MONEY_COLUMNS])
    changes = both.select("source_url", "mp_name", "constituency", "old_file_id", "new_file_id", F.inline(amounts))
    return changes.where(~F.col("old_amount").eqNullSafe(F.col("new_amount"))).select(
        "source_url", "mp_name", "constituency", "column_name", "old_file_id", "new_file_id", "old_amount", "new_amount"
    )
