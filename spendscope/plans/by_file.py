"""Quality counts and peer statistics kept per landed file, so that a new landing is read alone.

``refresh`` looks for landings that a run would read and that have no statistics yet, cleans
their records and adds their statistics to the store. Nothing stored is rewritten: a
superseded landing stops being counted because its link now chooses another one. All
statistics can be combined - counts are added, means and squared deviations merged,
quantile sketches united - so reports over the whole ledger come from a few rows a file.

A file's rows depend on the other files in one way: if its header holds several columns
with the same meaning, the order of all headers decides which comes first. That order is
part of the key (``layout``), and a file is counted again should it ever change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators import quality
from spendscope.operators.clean import canonical_name_map, clean_ledger
from spendscope.operators.peers import GROUP, ZSCORE_METRICS, overall_ratios, peer_groups
from spendscope.plans.storage import publish_outputs, read_all_outputs
from spendscope.session import require_exact_names, stored
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings
from spendscope.sources.ingest import assemble_records, checkpointed, columns_only, header_column_order
from spendscope.sources.landings import landing_headers, landing_status, latest_landing
from spendscope.sources.links import discover_links
from spendscope.sources.tables import LandedInputs

# Items a quantile sketch keeps: ranks are within 0.0005 of the truth, well inside the 0.001 that reports promise.
SKETCH_SIZE = 8192

TABLES = {
    "files": "file_id long, readable boolean",
    "quality": "file_id long, _layout string, record_count long, issues map<string, bigint>",
    "repeats": "file_id long, _layout string, mp_name string, financial_year string, n long",
    "peers": f"file_id long, _layout string, {GROUP} string, metric string, n long, mean double, squares double, minimum double, maximum double, sketch binary",
}


@dataclass(frozen=True)
class FileStatistics:
    """The stored statistics of the files that make up the current ledger."""

    path: str
    files: DataFrame  # file_id, publisher and layout of every file in the ledger
    ledger: DataFrame  # the ledger's columns, without rows
    settings: ReviewSettings

    def table(self, name: str) -> DataFrame:
        parts = read_all_outputs(self.files.sparkSession, self.path, name, TABLES[name])
        return parts.join(self.files, ["file_id", "_layout"])


def records_between(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records whose ``file_id`` lies between those of ``files``: a range that the Parquet reader can skip by."""
    low, high = files.agg(F.min("file_id"), F.max("file_id")).first()
    return records.where(F.lit(False) if low is None else F.col("file_id").between(low, high))


def refresh(inputs: LandedInputs, path: str, settings: ReviewSettings = DEFAULT_SETTINGS) -> FileStatistics:
    """Bring the statistics under ``path`` up to date; only records of new or newly chosen landings are read."""
    spark = inputs.records.sparkSession
    require_exact_names(spark)
    chosen = latest_landing(discover_links(inputs.pages, settings), inputs.landings).select("file_id")
    headed = checkpointed(landing_headers(inputs.landings.join(chosen, "file_id", "left_semi")))
    judged = read_all_outputs(spark, path, "files", TABLES["files"])
    new = checkpointed(inputs.landings.join(headed.join(judged, "file_id", "left_anti"), "file_id", "left_semi"))
    status = landing_status(new, records_between(inputs.records, new).join(new.select("file_id"), "file_id", "left_semi"))
    status = checkpointed(status.select("file_id", F.col("reason").isNull().alias("readable")))

    readable = headed.join(judged.unionByName(status).where("readable").select("file_id").distinct(), "file_id", "left_semi")
    columns = header_column_order(readable)
    meaning = canonical_name_map(spark, columns, settings)
    shared = sorted((c for c in columns if sum(m == meaning[c] for m in meaning.values()) > 1), key=lambda c: meaning[c])
    order = F.array(*map(F.lit, shared)).cast("array<string>")
    files = checkpointed(readable.withColumn("_layout", F.array_join(F.filter(order, lambda c: F.array_contains("header", c)), "\n")))

    counted = read_all_outputs(spark, path, "quality", TABLES["quality"]).select("file_id", "_layout")
    uncounted = checkpointed(files.join(counted, ["file_id", "_layout"], "left_anti"))
    rows = assemble_records(records_between(inputs.records, uncounted), uncounted, columns, lineage=True)
    # Three tables are built from it, each from other columns.
    ledger = stored(clean_ledger(rows, settings).join(uncounted.select("file_id", "_layout"), "file_id"))
    tables = {"files": status, "quality": _issues(ledger, settings), "repeats": _repeats(ledger), "peers": _peers(ledger)}
    publish_outputs(tables, path, csv=False)
    return FileStatistics(path, files.select("file_id", "publisher", "_layout"), clean_ledger(columns_only(readable), settings), settings)


def _issues(ledger: DataFrame, settings: ReviewSettings) -> DataFrame:
    checks = quality.ledger_checks(ledger.drop("_layout"), settings)
    wide = ledger.groupBy("file_id", "_layout").agg(F.count(F.lit(1)).alias("record_count"), *[c.count.alias(f"_c{i}") for i, c in enumerate(checks)])
    names, counts = F.array(*[F.lit(c.check_name) for c in checks]), F.array(*[F.col(f"_c{i}") for i in range(len(checks))])
    return wide.select("file_id", "_layout", "record_count", F.map_from_arrays(names, counts).alias("issues"))


def _repeats(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("file_id", "_layout", "mp_name", "financial_year").agg(F.count(F.lit(1)).alias("n"))


def _peers(ledger: DataFrame) -> DataFrame:
    rows = overall_ratios(peer_groups(ledger))
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ZSCORE_METRICS])
    return (
        rows.select("file_id", "_layout", GROUP, F.inline(values))
        .groupBy("file_id", "_layout", GROUP, "metric")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count("value")).alias("squares"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
        )
    )


def _counted(statistics: FileStatistics) -> DataFrame:
    """Every check of the current ledger for every file; a column that a file lacks is missing in all its rows."""
    checks = quality.ledger_checks(statistics.ledger, statistics.settings)

    def count(_: int, check: quality.Check):
        known = F.try_element_at("issues", F.lit(check.check_name))
        return F.coalesce(known, F.col("record_count") if check.check_type == "missing_values" else F.lit(0))

    rows = statistics.table("quality")
    return rows.select("file_id", "publisher", "record_count", F.inline(quality.named_counts(checks, count)))


def quality_by_file(statistics: FileStatistics) -> DataFrame:
    """Which files cause which issues: one row per file and check with at least one issue."""
    found = _counted(statistics).where("issue_count > 0")
    share = quality.percent_of(F.col("issue_count"), F.col("record_count"))
    return found.select("file_id", "publisher", "check_name", "issue_count", "record_count", share.alias("issue_pct"))


def validation_report(statistics: FileStatistics) -> DataFrame:
    """The ledger's whole data-quality report, without reading a record."""
    shown = ["ord", "check_type", "check_name", "column_name", "details"]
    counts = _counted(statistics).groupBy(*shown).agg(F.sum("issue_count").alias("issue_count"), F.sum("record_count").alias("_rows"))
    empty = quality.check_counts(statistics.ledger, statistics.settings)  # every check, for a ledger without files
    counts = counts.unionByName(empty).groupBy(*shown).agg(F.sum("issue_count").alias("issue_count"), F.sum("_rows").alias("_rows"))
    groups = statistics.table("repeats").groupBy("mp_name", "financial_year").agg(F.sum("n").alias("n"))
    return quality.stacked_report(quality.required_rows(statistics.ledger), counts, quality.duplicate_row(quality.repeats_beyond_first(groups)))


def peer_statistics(statistics: FileStatistics) -> DataFrame:
    """Count, mean, population deviation, range, median and 95th percentile of each peer group and metric.

    Quantiles come from the united sketches; everything else is exact up to rounding.
    """
    parts = statistics.table("peers")
    keys = [GROUP, "metric"]
    whole = parts.groupBy(*keys).agg(
        F.sum("n").alias("record_count"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("mean"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"),
    )
    # Deviations around the common mean: those within each file, and those of the files' means.
    centres = F.broadcast(whole.select(*keys, F.col("mean").alias("_centre")))
    squares = parts.join(centres, keys).groupBy(*keys).agg(F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("_centre"), 2)).alias("_squares"))
    flat = F.col("minimum") == F.col("maximum")
    some = F.col("record_count") > 0
    return whole.join(squares, keys).select(
        *keys,
        "record_count",
        "mean",
        F.when(flat, 0.0).when(some, F.sqrt(F.col("_squares") / F.col("record_count"))).alias("deviation"),
        "minimum",
        "maximum",
        F.when(some, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5))).alias("median"),
        F.when(some, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.95))).alias("percentile_95"),
    )
