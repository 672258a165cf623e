"""Ingestion: the records of the landings a run reads, as one raw text table with lineage.

The raw table has one string column per distinct header name over the files
read. That column list is schema, not data: it is resolved on the driver from
the (small, checkpointed) per-landing header table, the same way a CSV reader
resolves a header, and never from record rows. Each landing then carries the
position of every output column in its own header, so a record is laid out
with one array lookup per column, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.session import ensure_checkpoint_dir, keep_code_compiled, require_exact_names, stored
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings
from spendscope.functions.csv_fields import field_values
from spendscope.sources.landings import landing_status, latest_landing, record_fields
from spendscope.sources.links import discover_links
from spendscope.sources.tables import LandedInputs

LINEAGE_COLUMNS = ("source_url", "source_file")


def header_column_order(readable: DataFrame) -> list[str]:
    """Distinct header names of the readable landings, in order of first appearance.

    Files are taken by source_url descending (then file_id), fields left to right.
    Only distinct names reach the driver.
    """
    names = readable.select("source_url", "file_id", F.posexplode("header").alias("pos", "name"))
    first = names.groupBy("name").agg(
        F.max("source_url").alias("url"),
        F.max_by(F.struct("file_id", "pos"), F.struct(F.col("source_url"), -F.col("file_id"))).alias("first"),
    )
    rows = first.select("name", "url", F.col("first.file_id").alias("file_id"), F.col("first.pos").alias("pos")).collect()
    ordered = sorted(rows, key=lambda r: (r["file_id"], r["pos"]))
    ordered.sort(key=lambda r: r["url"], reverse=True)
    return [r["name"] for r in ordered]


def columns_only(headed: DataFrame) -> DataFrame:
    """An ingested table without rows, with the columns that these landings' headers give it."""
    spark = headed.sparkSession
    require_exact_names(spark)
    names = [c for c in header_column_order(headed) if c not in LINEAGE_COLUMNS]
    fixed = [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.LongType())]
    return spark.createDataFrame([], T.StructType([*fixed, *[T.StructField(c, T.StringType()) for c in (*LINEAGE_COLUMNS, *names)]]))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate once in the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def column_positions(readable: DataFrame, columns: list[str]) -> DataFrame:
    """Where each output column lies in each landing's own header (``positions``, 0 where it lacks it)."""
    targets = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    return readable.select(
        "file_id",
        "source_url",
        "source_file",
        F.transform(targets, lambda c: F.array_position(F.col("header"), c)).alias("positions"),
    )


def assemble_records(records: DataFrame, readable: DataFrame, columns: list[str], lineage: bool) -> DataFrame:
    """Lay out the non-empty records of ``readable`` landings under ``columns``."""
    positions = column_positions(readable, columns)
    fields = record_fields(records, positions, carry=("source_url", "source_file", "positions"))
    keep_code_compiled(records.sparkSession)
    # Values are read for the whole record at once: one array function per
    # record keeps the generated code small whatever the column count, where a
    # scalar reader per output column would outgrow the JVM's method size.
    return lay_out(fields.withColumn("values", field_values(F.col("fields"))).drop("fields"), columns, lineage)


def lay_out(rows: DataFrame, columns: list[str], lineage: bool) -> DataFrame:
    """One column per header name from the ``values`` of each record and the ``positions`` of its file."""
    # One lookup per output column. The parsed values are referenced once per
    # column, outside any lambda, so the optimizer keeps the split in its own
    # projection instead of re-running it inside a per-element function.
    keep = [(i, c) for i, c in enumerate(columns) if not (lineage and c in LINEAGE_COLUMNS)]
    laid_out = []
    for i, c in keep:
        position = F.col("positions")[i]
        laid_out.append(F.when(position > 0, F.get(F.col("values"), (position - 1).cast("int"))).alias(c))
    head = [F.col("file_id"), F.col("record_no")]
    if lineage:
        head += [F.col("source_url"), F.col("source_file")]
    return rows.select(*head, *laid_out)


def readable_chosen_landings(inputs: LandedInputs, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The latest landing of every linked URL, when readable, with its parsed header (checkpointed)."""
    links = discover_links(inputs.pages, settings)
    chosen = latest_landing(links, inputs.landings).select("file_id")
    chosen_landings = inputs.landings.join(chosen, "file_id", "left_semi")
    status = landing_status(chosen_landings, inputs.records)
    return checkpointed(status.where(F.col("reason").isNull()))


def ingest_returns(
    inputs: LandedInputs, settings: ReviewSettings = DEFAULT_SETTINGS, materialize: bool = False
) -> DataFrame:
    """Raw text records of the latest readable landing of every linked URL, stamped with lineage.

    With ``materialize`` the table is stored, so later stages read stored
    text instead of splitting records again and recovery after a lost executor
    restarts from the stored table.
    """
    require_exact_names(inputs.records.sparkSession)
    readable = readable_chosen_landings(inputs, settings)
    columns = header_column_order(readable)
    raw = assemble_records(inputs.records, readable, columns, lineage=True)
    return stored(raw) if materialize else raw


def union_by_name(inputs: LandedInputs) -> DataFrame:
    """Records of every readable landing (linked or not), columns matched by exact name."""
    require_exact_names(inputs.records.sparkSession)
    readable = checkpointed(landing_status(inputs.landings, inputs.records).where(F.col("reason").isNull()))
    columns = header_column_order(readable)
    return assemble_records(inputs.records, readable, columns, lineage=False)


def source_lineage(ingested: DataFrame) -> DataFrame:
    return ingested.select("file_id", "record_no", "source_url", "source_file")


def raw_columns(ingested: DataFrame) -> list[str]:
    """Header-derived columns of an ingested table (everything after the key and lineage)."""
    fixed = {"file_id", "record_no", *LINEAGE_COLUMNS}
    return [c for c in ingested.columns if c not in fixed]

