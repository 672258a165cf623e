"""Every report of the review pages for all year windows at once.

A window is ``ALL`` or one financial year. Each scored row belongs to two of them, so it is
expanded once (like the grouping sets ``((), (financial_year))``) and every report becomes
a grouped aggregate or a top list per ``year_window``. One pass over the scores then
serves all windows, where a report per year would scan them once per year. Scores and
ranks stay those over all years.

Top lists filter on ``row_number``, which Spark cuts down in every task before the
shuffle, so half of the rows being in one window costs no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators import reports
from spendscope.operators.ranking import ordered_positions
from spendscope.operators.review import input_order
from spendscope.session import stored
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings

WINDOW = "year_window"
ALL = "ALL"


def year_windows(scored: DataFrame) -> DataFrame:
    """Scored rows once per window they belong to; a missing, empty or ``ALL`` year belongs to ``ALL`` only."""
    year = F.col("financial_year")
    own = F.when(year.isNull() | year.isin("", ALL), F.array(F.lit(ALL))).otherwise(F.array(F.lit(ALL), year))
    return scored.withColumn(WINDOW, F.explode(own))


def _top(rows: DataFrame, keys: list[str], order: list[Column], size: int, out: str = "position") -> DataFrame:
    """The first ``size`` rows of each group of ``keys``, numbered from 1."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    return rows.withColumn(out, place).where(F.col(out) <= size)


def _numbered(rows: DataFrame, keys: list[str], order: list[Column], out: str) -> DataFrame:
    """Exact positions within each group of ``keys``, without a task per group."""
    placed = ordered_positions(rows, [*[F.col(k).asc_nulls_first() for k in keys], *order], out="_place")
    starts = placed.groupBy(*keys).agg((F.min("_place") - 1).alias("_start"), F.count(F.lit(1)).alias("_size"))
    return placed.join(F.broadcast(starts), keys).withColumn(out, F.col("_place") - F.col("_start"))


def distinct_options(windowed: DataFrame) -> DataFrame:
    """The sorted years of all scored rows, in every window, and the sorted names of the window."""
    names = windowed.where("mp_name is not null").select(WINDOW, F.col("mp_name").alias("value")).distinct()
    years = windowed.where((F.col(WINDOW) == ALL) & F.col("financial_year").isNotNull()).select(F.col("financial_year").alias("value")).distinct()
    years = ordered_positions(years, [F.col("value")]).crossJoin(F.broadcast(windowed.select(WINDOW).distinct()))
    names = _numbered(names, [WINDOW], [F.col("value")], "position")
    return years.select(WINDOW, F.lit("year").alias("kind"), "position", "value").unionByName(
        names.select(WINDOW, F.lit("mp_name").alias("kind"), "position", "value")
    )


def overview_kpis(windowed: DataFrame) -> DataFrame:
    return windowed.groupBy(WINDOW).agg(*reports.kpi_columns())


def top_peer_group(windowed: DataFrame) -> DataFrame:
    means = windowed.groupBy(WINDOW, "peer_group").agg(F.avg("risk_flag_count").alias("mean_flag_count"))
    return _top(means, [WINDOW], [F.desc("mean_flag_count"), F.asc("peer_group")], 1).drop("position")


def spend_histogram(windowed: DataFrame, bins: int = DEFAULT_SETTINGS.histogram_bins) -> DataFrame:
    spent = windowed.where("total_spend is not null")
    bounds = spent.groupBy(WINDOW).agg(*reports.histogram_bounds(bins))
    binned = spent.join(F.broadcast(bounds), WINDOW).withColumn("bin", reports.histogram_bin(bins))
    counts = binned.groupBy(WINDOW, "bin", "risk_priority", "_lo", "_w").agg(F.count(F.lit(1)).alias("record_count"))
    return counts.select(WINDOW, *reports.histogram_columns())


def priority_distribution(windowed: DataFrame) -> DataFrame:
    return windowed.groupBy(WINDOW, "risk_priority").agg(F.count("mp_name").cast("bigint").alias("record_count"))


def top_n_metrics(windowed: DataFrame, n: int = DEFAULT_SETTINGS.top_n) -> DataFrame:
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in reports.TOP_N_METRICS])
    shown = ["mp_name", "financial_year", "risk_priority", "source_url", "record_no", "file_id"]
    values = windowed.select(WINDOW, *shown, F.inline(metrics)).where("value is not null")
    top = _top(values, [WINDOW, "metric"], [F.desc("value"), *input_order()], n)
    return top.select(WINDOW, "metric", "position", "mp_name", "financial_year", "value", "risk_priority")


def review_queue(windowed: DataFrame, size: int = DEFAULT_SETTINGS.queue_size) -> DataFrame:
    return _top(windowed.select(WINDOW, *reports.QUEUE_COLUMNS), [WINDOW], [F.col("review_rank")], size).drop("position")


def peer_table(windowed: DataFrame, size: int = DEFAULT_SETTINGS.peer_table_size) -> DataFrame:
    order = [F.col("total_spend").desc_nulls_last(), *input_order()]
    return _top(windowed, [WINDOW, "peer_group"], order, size).select(WINDOW, "peer_group", "position", *reports.PEER_TABLE_COLUMNS)


def latest_records(windowed: DataFrame) -> DataFrame:
    """Each name's latest record in every window: of a year's own rows, and for ``ALL`` the one of its latest year.

    Whole records are compared within their years only, so those of ``ALL`` are not compared once more.
    """
    by_year = reports.latest_record(windowed.where(F.col(WINDOW) == ALL).withColumn("_year", F.col("financial_year")), ["_year", "mp_name"])
    last = F.max_by(F.struct(*reports.PROFILE_COLUMNS), F.struct(F.col("_year").isNotNull(), F.col("_year")))
    return year_windows(by_year).groupBy(WINDOW, "mp_name").agg(last.alias("_last")).select(
        WINDOW, "mp_name", *[F.col(f"_last.{c}").alias(c) for c in reports.PROFILE_COLUMNS if c != "mp_name"]
    )


def entity_profiles(windowed: DataFrame) -> DataFrame:
    """Each name's latest record in the window, its spend rank in its peer group, and the group's means."""
    latest = latest_records(windowed)
    order = [F.col("total_spend").desc_nulls_last(), *input_order()]
    narrow = windowed.select(WINDOW, "peer_group", "mp_name", "total_spend", "source_url", "record_no", "file_id")
    ranked = _numbered(narrow, [WINDOW, "peer_group"], order, "_rank").where("mp_name is not null")
    ranks = ranked.groupBy(WINDOW, "peer_group", "mp_name").agg(F.min("_rank").alias("peer_rank"), F.first("_size").alias("peer_count"))
    # One row per window and peer group: at most eight for each year.
    means = windowed.groupBy(WINDOW, "peer_group").agg(*[F.avg(c).alias(name) for c, name in reports.PEER_MEAN_COLUMNS.items()])
    joined = latest.join(ranks, [WINDOW, "peer_group", "mp_name"], "left").join(F.broadcast(means), [WINDOW, "peer_group"], "left")
    return joined.select(WINDOW, *reports.PROFILE_COLUMNS, "peer_rank", "peer_count", *reports.PEER_MEAN_COLUMNS.values())


def peer_comparison(profiles: DataFrame) -> DataFrame:
    """Four rows per profile of ``entity_profiles``: the profile's value beside its peer group's mean."""
    rows = [
        F.struct(F.lit(label).alias("metric"), F.coalesce(c, F.lit(0.0)).alias("selected_value"), F.col(reports.PEER_MEAN_COLUMNS[c]).alias("peer_average"))
        for label, c in reports.PROFILE_METRICS
    ]
    return profiles.select(WINDOW, "mp_name", F.inline(F.array(*rows)))


def qa_exceptions(validation: DataFrame, windowed: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    counts = windowed.groupBy(WINDOW).agg(*reports.exception_counts(windowed.columns, settings))
    repeats = windowed.groupBy(WINDOW, "mp_name", "financial_year").agg((F.count(F.lit(1)) - 1).alias("_more"))
    repeats = repeats.groupBy(WINDOW).agg(F.sum("_more").alias("_dups"))
    reviews = validation.agg(F.count_if(F.col("status") == "review").cast("bigint").alias("review_checks"))
    return counts.join(repeats, WINDOW).crossJoin(F.broadcast(reviews)).select(
        WINDOW, "review_checks", "missing_critical", "negative_records", (F.col("_dups") + F.col("_out_of_range")).cast("bigint").alias("logic_records")
    )


def page_reports(scored: DataFrame, validation: DataFrame) -> dict[str, DataFrame]:
    """Every page report over all windows, by name; each has the columns of its single-window form and ``year_window``.

    ``scored`` and ``validation`` are read several times, so pass stored tables.
    """
    windowed = year_windows(scored)
    profiles = stored(entity_profiles(windowed))  # read by two reports
    return {
        "distinct_options": distinct_options(windowed),
        "overview_kpis": overview_kpis(windowed),
        "top_peer_group": top_peer_group(windowed),
        "spend_histogram": spend_histogram(windowed),
        "priority_distribution": priority_distribution(windowed),
        "top_n_metrics": top_n_metrics(windowed),
        "review_queue": review_queue(windowed),
        "entity_profiles_all": profiles,
        "peer_comparison": peer_comparison(profiles),
        "peer_table": peer_table(windowed),
        "qa_highlights": reports.qa_highlights(validation).crossJoin(F.broadcast(windowed.select(WINDOW).distinct())),
        "qa_exceptions": qa_exceptions(validation, windowed),
    }
