"""Every report of the review pages for one financial year, built together.

The scored rows are all-year (percentiles and ranks pool every year); the
pack filters them to the requested year once and derives each page's
reports from that window. ``reports`` holds one DataFrame per report;
``rows()`` is all of them in one table, each report row as JSON.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators import reports, windows
from spendscope.plans.storage import publish_outputs, read_outputs


@dataclass(frozen=True)
class YearReviewPack:
    year: str | None
    reports: dict

    def rows(self) -> DataFrame:
        """One row per row of every report: ``report``, ``financial_year`` and ``row`` (JSON, NULL fields kept)."""
        parts = [
            df.select(
                F.lit(name).alias("report"),
                F.lit(self.year).cast("string").alias("financial_year"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"),
            )
            for name, df in self.reports.items()
        ]
        return reduce(DataFrame.unionByName, parts)


def latest_year(scored: DataFrame) -> str | None:
    """The greatest financial year label as text (one aggregate row)."""
    row = scored.agg(F.max("financial_year").alias("y")).first()
    return row["y"] if row else None


def year_review_pack(scored: DataFrame, validation: DataFrame, year: str | None = None) -> YearReviewPack:
    """All review-page reports for ``year`` (the latest year when not given)."""
    chosen = year if year is not None else latest_year(scored)
    window = reports.filter_year(scored, chosen)
    built = {
        "overview_kpis": reports.overview_kpis(window),
        "top_peer_group": reports.top_peer_group(window),
        "spend_histogram": reports.spend_histogram(window),
        "priority_distribution": reports.priority_distribution(window),
        "top_n_metrics": reports.top_n_metrics(window),
        "review_queue": reports.review_queue(window),
        "distinct_options": reports.distinct_options(scored, window),
        "qa_highlights": reports.qa_highlights(validation),
        "qa_exceptions": reports.qa_exceptions(validation, window),
        "entity_profiles": reports.entity_profiles_all(window),
        "peer_comparison": reports.peer_comparison(window),
        "peer_table": reports.peer_table(window),
    }
    return YearReviewPack(chosen, built)


def publish_review_pages(scored: DataFrame, validation: DataFrame, out_dir: str) -> DataFrame:
    """Store every page report for all years and each single year, and return one summary row per window.

    The reports are tables of ``out_dir`` with the column ``year_window``, which readers filter
    on (``storage.read_outputs``). They appear together and take the place of an earlier run's.
    """
    spark = scored.sparkSession
    publish_outputs(windows.page_reports(scored, validation), out_dir, csv=False)
    kpis, top, exceptions = (read_outputs(spark, out_dir, name) for name in ("overview_kpis", "top_peer_group", "qa_exceptions"))
    rows = kpis.join(top, windows.WINDOW, "left").join(exceptions, windows.WINDOW, "left")
    return rows.select(*kpis.columns, F.col("peer_group").alias("top_peer_group"), "missing_critical", "negative_records", "logic_records")
