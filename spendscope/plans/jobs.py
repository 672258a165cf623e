"""Named jobs over a folder of landed tables, each returning one DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds
``publication_pages.parquet``, ``landed_files.parquet`` and
``return_records.parquet``, and runs its stage over the whole input. Year
reports use the ``ALL`` window unless a year is given; jobs that publish write
under the session's checkpoint folder, which on a cluster is the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import checks, clean, headers, members, peers, quality, reports, restatements, review, rules, trends, tuning
from spendscope.operators.approx import approx_peer_percentiles as approx_percentiles
from spendscope.plans import pack, pipeline, storage
from spendscope.session import ensure_checkpoint_dir, stored
from spendscope.settings import MONEY_COLUMNS, REMAINING_COLUMNS, SPEND_COLUMNS
from spendscope.sources import ingest, landings, links
from spendscope.sources.tables import LandedInputs, read_inputs, read_table

KEY = ["file_id", "record_no"]
# The ledger columns that member ids and the reports by member read.
MEMBER_COLUMNS = (*KEY, "source_url", "mp_id", "mp_name", "constituency", "financial_year", "total_budget", "total_spend", *SPEND_COLUMNS)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs, inside the session's checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "work", f"{name}-{uuid.uuid4().hex}")


# Sources --------------------------------------------------------------------


def discover_links(spark: SparkSession, folder: str) -> DataFrame:
    return links.discover_links(read_inputs(spark, folder).pages)


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return links.source_manifest(links.discover_links(read_inputs(spark, folder).pages))


def latest_landing(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return landings.latest_landing(links.discover_links(inputs.pages), inputs.landings)


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return landings.scan_csv(inputs.landings, inputs.records)


def skip_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return landings.skip_bad_files(inputs.landings, inputs.records)


def file_load_report(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return landings.file_load_report(links.discover_links(inputs.pages), inputs.landings, inputs.records)


def restated_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """What each re-published file changed against its previous readable version."""
    inputs = read_inputs(spark, folder)
    return restatements.restated_amounts(links.discover_links(inputs.pages), inputs.landings, inputs.records)


def download_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Published links whose file never arrived or last arrived unreadable."""
    inputs = read_inputs(spark, folder)
    shown = links.page_links(inputs.pages, carry=("fetched_at",)).groupBy("link")
    seen = ingest.checkpointed(shown.agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))
    return landings.download_worklist(seen, inputs.landings, inputs.records)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that each body's files gained or lost against the year before."""
    inputs = read_inputs(spark, folder)
    return headers.header_drift(ingest.readable_chosen_landings(inputs), inputs.records)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.union_by_name(read_inputs(spark, folder))


def ingest_returns(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_returns(read_inputs(spark, folder), materialize=True)


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.source_lineage(ingest.ingest_returns(read_inputs(spark, folder)))


# Cleaning -------------------------------------------------------------------


def canonical_columns(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    readable = landings.readable_landings(inputs.landings, inputs.records)
    names = readable.select(F.explode("header").alias("raw_name")).distinct()
    return clean.canonical_columns(names)


def coalesce_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return clean.coalesce_aliases(ingest_returns(spark, folder))


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    """Not stored: each cleaning job reads the few columns that it needs."""
    return clean.coalesce_aliases(ingest.ingest_returns(read_inputs(spark, folder)))


def constituency_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return clean.constituency_fallback(_merged(spark, folder)).select(*KEY, "constituency")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_money_columns(clean.constituency_fallback(_merged(spark, folder)))


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).select(*KEY, *MONEY_COLUMNS)


def trim_identity(spark: SparkSession, folder: str) -> DataFrame:
    return clean.trim_identity(clean.constituency_fallback(_merged(spark, folder))).select(*KEY, "mp_name", "constituency")


def financial_year(spark: SparkSession, folder: str) -> DataFrame:
    return clean.financial_year(_merged(spark, folder)).select(*KEY, "financial_year")


def record_id(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ledger(spark, folder).select(*KEY, "record_id")


def remaining_budget(spark: SparkSession, folder: str) -> DataFrame:
    return clean.remaining_budget(_parsed(spark, folder)).select(*KEY, *REMAINING_COLUMNS)


def remaining_budget_derived(spark: SparkSession, folder: str) -> DataFrame:
    derived = clean.budget_totals(clean.remaining_budget(_parsed(spark, folder), derive=True))
    return derived.select(*KEY, *REMAINING_COLUMNS, "total_remaining_budget")


def total_spend(spark: SparkSession, folder: str) -> DataFrame:
    return clean.total_spend(_parsed(spark, folder)).select(*KEY, "total_spend")


def budget_totals(spark: SparkSession, folder: str) -> DataFrame:
    totals = clean.budget_totals(clean.remaining_budget(_parsed(spark, folder)))
    return totals.select(*KEY, "total_budget", "total_remaining_budget", "uncapped_spend_total")


def budget_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return clean.budget_indicators(_parsed(spark, folder)).select(*KEY, "has_accommodation_budget", "has_startup_budget")


def keyword_group(spark: SparkSession, folder: str) -> DataFrame:
    return clean.keyword_group(_merged(spark, folder)).select(*KEY, "is_london_group")


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ledger, stored: later stages read it instead of re-parsing records, which are not stored before."""
    return stored(clean.clean_ledger(ingest.ingest_returns(read_inputs(spark, folder))))


def ledger_columns(inputs: LandedInputs, columns: Sequence[str]) -> DataFrame:
    """Some columns of the ledger, stored; no others are parsed."""
    return stored(clean.clean_ledger(ingest.ingest_returns(inputs)).select(*columns))


# Validation -----------------------------------------------------------------


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Answered from the column names that the headers of the landed files lead to: no record is read."""
    inputs = read_inputs(spark, folder)
    chosen = landings.latest_landing(links.discover_links(inputs.pages), inputs.landings).select("file_id")
    headed = landings.landing_headers(inputs.landings.join(chosen, "file_id", "left_semi")).where("header is not null")
    return quality.check_required(clean.clean_ledger(ingest.columns_only(headed)))


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing(clean_ledger(spark, folder))


def check_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_negative(clean_ledger(spark, folder))


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicates(clean_ledger(spark, folder))


def check_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_utilisation(clean_ledger(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_report(clean_ledger(spark, folder))


# Features and rules -----------------------------------------------------------


def peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    grouped = peers.peer_groups(clean_ledger(spark, folder))
    return grouped.select(*KEY, "mp_status_group", "location_group", "accommodation_group", "peer_group")


def category_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    ratios = peers.category_utilisation(clean_ledger(spark, folder))
    return ratios.select(*KEY, *[f"{c}_utilisation_pct" for c in ("office", "staffing", "winding_up", "accommodation", "startup")])


def overall_ratios(spark: SparkSession, folder: str) -> DataFrame:
    ratios = peers.overall_ratios(clean_ledger(spark, folder))
    return ratios.select(*KEY, "overall_utilisation_pct", "travel_spend_share_pct", "uncapped_spend_share_pct")


def peer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    grouped = peers.peer_groups(clean_ledger(spark, folder))
    return peers.peer_percentiles(grouped).select(*KEY, *peers.PERCENTILE_COLUMNS.values())


def approx_peer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    grouped = peers.peer_groups(clean_ledger(spark, folder))
    return approx_percentiles(grouped).select(*KEY, *peers.PERCENTILE_COLUMNS.values())


def peer_zscores(spark: SparkSession, folder: str) -> DataFrame:
    base = peers.overall_ratios(peers.peer_groups(clean_ledger(spark, folder)))
    return peers.peer_zscores(base).select(*KEY, *[f"{m}_zscore" for m in peers.ZSCORE_METRICS])


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    return peers.engineer_features(clean_ledger(spark, folder))


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    return rules.risk_flags(engineer_features(spark, folder))


def flag_high_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(*KEY, "high_overall_utilisation_flag")


def flag_low_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(*KEY, "low_staffing_utilisation_flag")


def flag_high_travel(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(*KEY, "high_travel_spend_flag")


def flag_high_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(*KEY, "high_uncapped_spend_flag")


def flag_accommodation(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(*KEY, "accommodation_outlier_flag")


def flag_high_total(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(*KEY, "high_total_spend_flag")


def risk_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(*KEY, *rules.FLAG_COLUMNS, "risk_flag_count")


def risk_explanations(spark: SparkSession, folder: str) -> DataFrame:
    return rules.risk_explanations(_flagged(spark, folder)).select(*KEY, "risk_explanations")


def risk_priority(spark: SparkSession, folder: str) -> DataFrame:
    return rules.risk_priority(_flagged(spark, folder)).select(*KEY, "risk_priority", "risk_priority_rank")


def score_records(spark: SparkSession, folder: str) -> DataFrame:
    return rules.score_records(engineer_features(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many records other review thresholds would mark High, Medium or Low."""
    return tuning.threshold_sweep(engineer_features(spark, folder))


# Review and reports -------------------------------------------------------------


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows with their global review rank."""
    return pipeline.scored_rows(clean_ledger(spark, folder))


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows with the columns that reports read; only these are parsed as amounts and stored."""
    return pipeline.scored_rows(ledger_columns(read_inputs(spark, folder), reports.LEDGER_COLUMNS))


def review_rank(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(spark, folder).select(*KEY, "review_rank")


def review_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return review.review_dataset(report_rows(spark, folder))


def window(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.filter_year(report_rows(spark, folder), year)


def filter_year(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    rows = reports.filter_year(scored(spark, folder), year)
    rest = [c for c in rows.columns if c not in (*KEY, "financial_year", "review_rank")]
    return rows.select(*KEY, "financial_year", "review_rank", *rest)


def distinct_options(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    rows = report_rows(spark, folder)
    return reports.distinct_options(rows, reports.filter_year(rows, year))


def overview_kpis(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.overview_kpis(window(spark, folder, year))


def top_peer_group(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.top_peer_group(window(spark, folder, year))


def spend_histogram(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.spend_histogram(window(spark, folder, year))


def priority_distribution(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.priority_distribution(window(spark, folder, year))


def top_n_metrics(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.top_n_metrics(window(spark, folder, year))


def review_queue(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.review_queue(window(spark, folder, year))


def resolve_entity(spark: SparkSession, folder: str, year: str = "ALL", wanted: str | None = None) -> DataFrame:
    return reports.resolve_entity(window(spark, folder, year), wanted)


def entity_profile(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.entity_profile(window(spark, folder, year))


def peer_comparison(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.peer_comparison(window(spark, folder, year))


def peer_rank(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.peer_rank(window(spark, folder, year))


def peer_table(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.peer_table(window(spark, folder, year))


def entity_profiles_all(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    return reports.entity_profiles_all(window(spark, folder, year))


def qa_highlights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.qa_highlights(validation_report(spark, folder))


def qa_exceptions(spark: SparkSession, folder: str, year: str = "ALL") -> DataFrame:
    ledger = clean_ledger(spark, folder)
    rows = reports.filter_year(pipeline.scored_rows(ledger), year)
    return reports.qa_exceptions(quality.validation_report(ledger), rows)


def year_review_pack(spark: SparkSession, folder: str, year: str | None = None) -> DataFrame:
    """Every review-page report for one year (the latest year when none is given), one row per report row."""
    ledger = clean_ledger(spark, folder)
    return pack.year_review_pack(stored(pipeline.scored_rows(ledger.select(*reports.LEDGER_COLUMNS))), quality.validation_report(ledger), year).rows()


def publish_review_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every report of the review pages for all years and each year, stored under the checkpoint folder; one row per window."""
    ledger = clean_ledger(spark, folder)
    scored_rows, validation = stored(pipeline.scored_rows(ledger.select(*reports.LEDGER_COLUMNS))), ingest.checkpointed(quality.validation_report(ledger))
    return pack.publish_review_pages(scored_rows, validation, work_folder(spark, "review-pages"))


# Members and publishers ---------------------------------------------------------


def _register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_register")


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return members.resolve_members(ledger_columns(inputs, MEMBER_COLUMNS), inputs.landings, _register(spark, folder))


def resolve_members(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved(spark, folder).select(*KEY, "member_id", "matched_by")


def missing_returns(spark: SparkSession, folder: str) -> DataFrame:
    return members.missing_returns(_resolved(spark, folder), _register(spark, folder))


def shared_name_members(spark: SparkSession, folder: str) -> DataFrame:
    return members.shared_name_members(_resolved(spark, folder))


def year_on_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return members.year_on_year_change(_resolved(spark, folder))


def member_year_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return trends.member_year_ledger(_resolved(spark, folder))


def flag_streaks(spark: SparkSession, folder: str) -> DataFrame:
    scored_rows = score_records(spark, folder)
    return trends.flag_streaks(members.resolve_members(scored_rows, read_inputs(spark, folder).landings, _register(spark, folder)))


def spend_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends.spend_trends(member_year_ledger(spark, folder))


def priority_changes(spark: SparkSession, folder: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Whose priority the files landed after ``as_of`` changed: the whole review, run without and with them."""
    inputs, register = read_inputs(spark, folder), _register(spark, folder)
    landed_at = inputs.landings.schema["landed_at"].dataType
    earlier = inputs.landings.where(F.col("landed_at") <= F.lit(as_of).cast(landed_at))

    def run(landed: DataFrame) -> DataFrame:
        ledger = ledger_columns(LandedInputs(inputs.pages, landed, inputs.records), (*reports.LEDGER_COLUMNS, "mp_id"))
        return members.resolve_members(rules.score_records(peers.engineer_features(ledger)), landed, register)

    return members.priority_changes(run(earlier), run(inputs.landings))


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    return checks.reconcile_totals(clean_ledger(spark, folder))


def publisher_summary(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return checks.publisher_summary(score_records(spark, folder), inputs.landings, landings.skip_bad_files(inputs.landings, inputs.records))


# Whole runs and storage -------------------------------------------------------


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.audit_run(read_inputs(spark, folder), work_folder(spark, "audit-run"))


def publish_outputs(spark: SparkSession, folder: str) -> DataFrame:
    tables = pipeline.build_run(read_inputs(spark, folder)).as_dict()
    return storage.publish_outputs(tables, work_folder(spark, "publish"))


def read_outputs(spark: SparkSession, folder: str, name: str = "review") -> DataFrame:
    out = work_folder(spark, "published")
    pipeline.audit_run(read_inputs(spark, folder), out)
    return pipeline.read_published(spark, out, name)

