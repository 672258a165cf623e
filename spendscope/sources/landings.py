"""Landed files: which landing a link reads, which landings are unreadable, and their fields.

Landings are small (one row per downloaded file) and records are large, so
records are counted per file and number of fields before those counts meet the
landings. Joins of the records themselves leave their strategy to adaptive execution: a side is broadcast only once its
measured size is under the broadcast threshold, and a hot file (the
consolidated one holds a tenth of all records) is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.csv_fields import field_value, header_names, split_fields
from spendscope.operators.sizing import broadcast_if_small
from spendscope.session import ensure_checkpoint_dir


def landing_headers(landings: DataFrame) -> DataFrame:
    """Landings with their parsed header: ``header`` (names, repeats numbered) and ``width``."""
    names = header_names(F.col("header_line"))
    return landings.select(
        "file_id",
        "publisher",
        "source_url",
        "source_file",
        "landed_at",
        "header_line",
        names.alias("header"),
        F.size(names).alias("width"),
    ).withColumn("width", F.when(F.col("header").isNull(), F.lit(None)).otherwise(F.col("width")))


def latest_landing(links: DataFrame, landings: DataFrame) -> DataFrame:
    """Per link with a landing: the latest landing (ties to the larger file_id) and the landing count."""
    per_url = landings.groupBy("source_url").agg(
        F.max_by(F.struct("file_id", "landed_at"), F.struct("landed_at", "file_id")).alias("latest"),
        F.count(F.lit(1)).alias("landings"),
    )
    return links.join(per_url, links["link"] == per_url["source_url"]).select(
        "link",
        F.col("latest.file_id").alias("file_id"),
        F.col("latest.landed_at").alias("landed_at"),
        F.col("landings").cast("bigint").alias("landings"),
    )


def record_widths(records: DataFrame) -> DataFrame:
    """Records per file and number of fields: ``n`` in all and ``n_filled`` that are not empty."""
    return (
        records.select("file_id", (F.col("record") != "").alias("filled"), F.size(split_fields(F.col("record"))).alias("n_fields"))
        .groupBy("file_id", "n_fields")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("filled").alias("n_filled"))
    )


def landing_status(landings: DataFrame, records: DataFrame) -> DataFrame:
    """Every landing with ``record_count``, ``bad_records`` and ``reason`` (NULL when readable).

    A landing is unreadable when its header is NULL (``empty``) or when a record
    has more fields than the header (``too_many_fields``). Fewer fields is fine.
    """
    return status_by_width(landings, record_widths(records))


def status_by_width(landings: DataFrame, per_width: DataFrame) -> DataFrame:
    """``landing_status`` from the counts of ``record_widths``, which may come in parts."""
    headed = landing_headers(landings)
    widths = headed.select("file_id", "width")
    per_file = per_width.join(widths, "file_id").groupBy("file_id").agg(
        F.sum("n").alias("record_count"),
        F.sum("n_filled").alias("filled_count"),
        F.sum(F.when(F.col("n_fields") > F.col("width"), F.col("n")).otherwise(0)).alias("too_wide"),
    )
    status = headed.join(per_file, "file_id", "left").select(
        "file_id",
        "publisher",
        "source_url",
        "source_file",
        "landed_at",
        "header",
        "width",
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("filled_count", F.lit(0)).cast("bigint").alias("filled_count"),
        F.coalesce("too_wide", F.lit(0)).cast("bigint").alias("bad_records"),
    )
    reason = F.when(F.col("header").isNull(), F.lit("empty")).when(F.col("bad_records") > 0, F.lit("too_many_fields"))
    return status.withColumn("reason", reason).withColumn(
        "bad_records", F.when(F.col("header").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("bad_records"))
    )


def skip_bad_files(landings: DataFrame, records: DataFrame) -> DataFrame:
    """The quarantine list: one row per unreadable landing with its reason and counts."""
    return (
        landing_status(landings, records)
        .where(F.col("reason").isNotNull())
        .select("file_id", "source_url", "reason", "bad_records", "record_count")
    )


def readable_landings(landings: DataFrame, records: DataFrame) -> DataFrame:
    return landing_status(landings, records).where(F.col("reason").isNull())


def record_fields(records: DataFrame, headed: DataFrame, carry: tuple = ("header",)) -> DataFrame:
    """Non-empty records of the given headed landings with ``fields``, their raw field texts.

    ``carry`` names landing columns to bring along with each record. Fields are
    still quoted; ``field_value`` reads one after it is picked out. A record
    shorter than its header simply has fewer fields: lookups past the end give
    NULL.
    """
    landing_cols = ["file_id", *[c for c in carry if c != "file_id"]]
    side = broadcast_if_small(headed.select(*landing_cols))
    joined = records.where(F.col("record") != "").join(side, "file_id")
    return joined.select("file_id", "record_no", *carry, split_fields(F.col("record")).alias("fields"))


def scan_csv(landings: DataFrame, records: DataFrame) -> DataFrame:
    """One row per readable landing, non-empty record and header position."""
    ensure_checkpoint_dir(records.sparkSession)
    readable = readable_landings(landings, records).checkpoint(eager=True)
    rows = record_fields(records, readable)
    # zip_with pads the shorter array with NULLs, so every header position gets a row.
    return rows.select(
        "file_id",
        "record_no",
        F.posexplode(
            F.zip_with("header", "fields", lambda n, v: F.struct(n.alias("column_name"), v.alias("raw")))
        ),
    ).select(
        "file_id",
        "record_no",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.col("col.column_name").alias("column_name"),
        field_value(F.col("col.raw")).alias("value"),
    )


def file_load_report(links: DataFrame, landings: DataFrame, records: DataFrame) -> DataFrame:
    """Every landing as ``unlinked``, ``superseded``, ``rejected`` or ``loaded``, with record counts.

    ``loaded_rows`` (non-empty records of a loaded landing, else 0) sums to the
    ingested row count, so no landing drops out of a run unaccounted for.
    """
    chosen = latest_landing(links, landings).select("file_id", F.lit(True).alias("_chosen"))
    linked = links.select(F.col("link").alias("source_url"), F.lit(True).alias("_linked"))
    status = landing_status(landings, records).select("file_id", "record_count", "filled_count", "reason")
    report = (
        landings.select("file_id", "publisher", "source_url")
        .join(linked, "source_url", "left")
        .join(chosen, "file_id", "left")
        .join(status, "file_id", "left")
    )
    state = (
        F.when(F.col("_linked").isNull(), F.lit("unlinked"))
        .when(F.col("_chosen").isNull(), F.lit("superseded"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return report.select(
        "file_id",
        "publisher",
        "source_url",
        state.alias("status"),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("records"),
        F.when(state == "loaded", F.coalesce("filled_count", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
    )


def download_worklist(seen: DataFrame, landings: DataFrame, records: DataFrame) -> DataFrame:
    """Published links that still need a download: never landed (``missing``), or last landed as an unreadable file.

    ``seen`` has one row per link with the times ``first_seen`` and ``last_seen``. An earlier
    readable landing doesn't excuse an unreadable latest one. Only the latest landings are read.
    """
    latest = latest_landing(seen.select("link"), landings).drop("landed_at")
    status = landing_status(landings.join(latest.select("file_id"), "file_id", "left_semi"), records)
    known = seen.join(latest, "link", "left").join(status.select("file_id", F.col("reason").alias("_unreadable")), "file_id", "left")
    reason = F.when(F.col("file_id").isNull(), F.lit("missing")).otherwise(F.col("_unreadable"))
    listed = known.select("link", reason.alias("reason"), F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"), "first_seen", "last_seen")
    return listed.where("reason is not null")
