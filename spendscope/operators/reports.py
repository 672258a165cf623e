"""Reports of the review pages, each a DataFrame over the scored rows of a year window.

The window is a filter on the already-scored rows: percentiles, z-scores,
flags and ranks keep their all-year values. Top-k lists use ``limit`` after an
ordering (planned as a partial top-k per partition) and per-group top-k uses a
``row_number`` filter (planned as a partial ``WindowGroupLimit`` before the
shuffle), so a hot group or name is cut down on the map side. Per-group means
are one row per peer group and are broadcast; that size is fixed by the
grouping, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.quality import duplicate_count
from spendscope.operators.ranking import ordered_positions
from spendscope.operators.review import input_order
from spendscope.session import shuffle_partitions
from spendscope.settings import CAPPED_CATEGORIES, DEFAULT_SETTINGS, ReviewSettings

PROFILE_COLUMNS = (
    "mp_name",
    "financial_year",
    "constituency",
    "risk_priority",
    "peer_group",
    "total_spend",
    "overall_utilisation_pct",
    "travel_spend",
    "uncapped_spend_total",
    "risk_explanations",
)

# Profile metrics: label shown beside the peer mean, and the column it reads.
PROFILE_METRICS = (
    ("Total spend", "total_spend"),
    ("Overall utilisation", "overall_utilisation_pct"),
    ("Travel spend", "travel_spend"),
    ("Uncapped spend", "uncapped_spend_total"),
)

# Column of each profile metric's peer mean.
PEER_MEAN_COLUMNS = {
    "total_spend": "peer_mean_total_spend",
    "overall_utilisation_pct": "peer_mean_overall_utilisation",
    "travel_spend": "peer_mean_travel_spend",
    "uncapped_spend_total": "peer_mean_uncapped_spend",
}

QUEUE_COLUMNS = (
    "review_rank",
    "mp_name",
    "constituency",
    "financial_year",
    "risk_priority",
    "risk_flag_count",
    "total_spend",
    "overall_utilisation_pct",
    "risk_explanations",
)

PEER_TABLE_COLUMNS = (
    "mp_name",
    "financial_year",
    "risk_priority",
    "risk_flag_count",
    "total_spend",
    "overall_utilisation_pct",
    "travel_spend",
    "uncapped_spend_total",
)

TOP_N_METRICS = ("travel_spend", "uncapped_spend_total", "overall_utilisation_pct")

CRITICAL_FIELDS = (
    "mp_name",
    "financial_year",
    "total_spend",
    "risk_priority",
    "risk_flag_count",
    "overall_utilisation_pct",
    "source_url",
    "source_file",
)

NEGATIVE_FIELDS = (
    "office_spend",
    "staffing_spend",
    "winding_up_spend",
    "accommodation_spend",
    "travel_spend",
    "other_costs_spend",
    "uncapped_spend_total",
    "total_remaining_budget",
)


# The ledger columns that features, rules and reports read.
LEDGER_COLUMNS = (
    *("file_id", "record_no", "source_url", "source_file", "mp_name", "constituency", "financial_year"),
    *[f"{c}_{amount}" for c in CAPPED_CATEGORIES for amount in ("budget", "spend")],
    *("travel_spend", "other_costs_spend", "total_spend", "total_budget", "total_remaining_budget", "uncapped_spend_total"),
    *("has_accommodation_budget", "has_startup_budget", "is_london_group"),
)


def filter_year(scored: DataFrame, year: str | None) -> DataFrame:
    """The window: rows of one financial year, or every row for ``ALL``, an empty year or no year column."""
    if year is None or year == "" or year == "ALL" or "financial_year" not in scored.columns:
        return scored
    return scored.where(F.col("financial_year") == F.lit(year))


def _positions_of(values: DataFrame, kind: str) -> DataFrame:
    ranked = ordered_positions(values.select(F.col("value")), [F.col("value").asc()], out="position")
    return ranked.select(F.lit(kind).alias("kind"), "position", "value")


def distinct_options(scored: DataFrame, window: DataFrame) -> DataFrame:
    """Sorted distinct years of all scored rows and sorted distinct names of the window."""
    years = scored.where(F.col("financial_year").isNotNull()).select(F.col("financial_year").alias("value")).distinct()
    names = window.where(F.col("mp_name").isNotNull()).select(F.col("mp_name").alias("value")).distinct()
    return _positions_of(years, "year").unionByName(_positions_of(names, "mp_name"))


def kpi_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.count_if(F.col("risk_priority") == "High").cast("bigint").alias("high_count"),
        F.count_if(F.col("risk_priority") == "Medium").cast("bigint").alias("medium_count"),
        F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("total_spend"),
        F.avg(F.coalesce(F.col("overall_utilisation_pct"), F.lit(0.0))).alias("mean_overall_utilisation"),
    ]


def overview_kpis(window: DataFrame) -> DataFrame:
    """Record, High and Medium counts, total spend (NULL as 0) and mean utilisation (NULL as 0); no row if empty."""
    return window.agg(*kpi_columns()).where(F.col("record_count") > 0)


def top_peer_group(window: DataFrame) -> DataFrame:
    """The peer group with the highest mean flag count, ties to the first name."""
    means = window.groupBy("peer_group").agg(F.avg("risk_flag_count").alias("mean_flag_count"))
    return means.orderBy(F.col("mean_flag_count").desc(), F.col("peer_group").asc()).limit(1)


def histogram_bounds(bins: int) -> list[Column]:
    lo, hi = F.min("total_spend"), F.max("total_spend")
    return [lo.alias("_lo"), hi.alias("_hi"), ((hi - lo) / bins).alias("_w")]


def histogram_bin(bins: int) -> Column:
    v = F.col("total_spend")
    raw_bin = F.floor(F.try_divide(v - F.col("_lo"), F.col("_w"))) + 1
    return (
        F.when(F.col("_w") == 0, F.lit(1))
        .when(v == F.col("_hi"), F.lit(bins))
        .otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
        .cast("int")
    )


def histogram_columns() -> list[Column]:
    low, high = (F.col("_lo") + n * F.col("_w") for n in (F.col("bin") - 1, F.col("bin")))
    return [F.col("bin"), low.alias("bin_low"), high.alias("bin_high"), F.col("risk_priority"), F.col("record_count")]


def spend_histogram(window: DataFrame, bins: int = DEFAULT_SETTINGS.histogram_bins) -> DataFrame:
    """Counts of total spend in equal bins over [min, max] (max in the top bin), split by priority."""
    spent = window.where(F.col("total_spend").isNotNull())
    bounds = spent.agg(*histogram_bounds(bins))
    binned = spent.crossJoin(F.broadcast(bounds)).withColumn("bin", histogram_bin(bins))
    counts = binned.groupBy("bin", "risk_priority", "_lo", "_w").agg(F.count(F.lit(1)).alias("record_count"))
    return counts.select(*histogram_columns())


def priority_distribution(window: DataFrame) -> DataFrame:
    """Rows with a member name per priority present in the window, shown High, Medium, Low."""
    counts = window.groupBy("risk_priority").agg(F.count("mp_name").cast("bigint").alias("record_count"))
    shown = F.when(F.col("risk_priority") == "High", 0).when(F.col("risk_priority") == "Medium", 1).otherwise(2)
    return counts.orderBy(shown, "risk_priority")


def top_n_metrics(window: DataFrame, n: int = DEFAULT_SETTINGS.top_n) -> DataFrame:
    """The n highest rows by each metric (ties in input order), with position, name, year, value and priority."""
    parts = []
    for metric in TOP_N_METRICS:
        top = window.where(F.col(metric).isNotNull()).orderBy(F.col(metric).desc(), *input_order()).limit(n)
        top = top.select("mp_name", "financial_year", F.col(metric).alias("value"), "risk_priority", "source_url", "record_no", "file_id")
        position = F.row_number().over(Window.orderBy(F.col("value").desc(), *input_order()))
        parts.append(
            top.select(
                F.lit(metric).alias("metric"),
                position.cast("bigint").alias("position"),
                "mp_name",
                "financial_year",
                "value",
                "risk_priority",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_queue(window: DataFrame, size: int = DEFAULT_SETTINGS.queue_size) -> DataFrame:
    """The first rows of the review order in the window; ranks stay global."""
    return window.orderBy("review_rank").limit(size).select(*QUEUE_COLUMNS)


def resolve_entity(window: DataFrame, wanted: str | None) -> DataFrame:
    """The requested name if some window row has it exactly, else the smallest name; no row without names."""
    named = window.where(F.col("mp_name").isNotNull())
    hit = F.max(F.when(F.col("mp_name") == F.lit(wanted), F.col("mp_name"))) if wanted is not None else F.lit(None).cast("string")
    settled = named.agg(hit.alias("_hit"), F.min("mp_name").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return settled.where(F.col("_n") > 0).select(
        F.coalesce("_hit", "_first").alias("mp_name"), F.col("_hit").isNotNull().alias("requested")
    )


def entity_profile(window: DataFrame) -> DataFrame:
    """Per distinct name: its latest row (greatest year as text, NULL last; ties in input order).

    An aggregate rather than a window per name: ``max_by`` combines map-side,
    so a name that holds a large share of the rows is reduced before the
    shuffle instead of being sorted in one task. The key orders rows as
    year descending (NULL last), then source_url descending (NULL last), then
    record number and file id ascending.
    """
    return latest_record(window, ["mp_name"])


def latest_record(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The profile columns of the latest record of each group of ``keys``, which end in ``mp_name``."""
    key = F.struct(
        F.col("financial_year").isNotNull(),
        F.col("financial_year"),
        F.col("source_url").isNotNull(),
        F.col("source_url"),
        -F.col("record_no"),
        -F.col("file_id"),
    )
    shown = [c for c in PROFILE_COLUMNS if c != "mp_name"]
    latest = F.max_by(F.struct(*shown), key).alias("_latest")
    return rows.where(F.col("mp_name").isNotNull()).groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in shown])


def peer_means(window: DataFrame) -> DataFrame:
    """Per peer group: the mean of each profile metric, NULLs skipped (one row per group)."""
    return window.groupBy("peer_group").agg(*[F.avg(c).alias(f"_mean_{c}") for _, c in PROFILE_METRICS])


def peer_comparison(window: DataFrame) -> DataFrame:
    """Four rows per profile: the profile's value (NULL as 0) beside its peer group's mean."""
    profiles = entity_profile(window).join(F.broadcast(peer_means(window)), "peer_group", "left")
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("metric"),
                F.coalesce(F.col(c), F.lit(0.0)).alias("selected_value"),
                F.col(f"_mean_{c}").alias("peer_average"),
            )
            for label, c in PROFILE_METRICS
        ]
    )
    return profiles.select("mp_name", F.inline(rows))


def peer_positions(window: DataFrame) -> DataFrame:
    """Per (peer group, name): the group position of the name's first row by spend, and the group size."""
    narrow = window.select("file_id", "record_no", "source_url", "peer_group", "mp_name", "total_spend")
    order = [F.col("peer_group").asc(), F.col("total_spend").desc_nulls_last(), *input_order()]
    positioned = ordered_positions(narrow, order, out="_pos")
    groups = positioned.groupBy("peer_group").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("peer_count"))
    firsts = positioned.where(F.col("mp_name").isNotNull()).groupBy("peer_group", "mp_name").agg(F.min("_pos").alias("_first"))
    return firsts.join(F.broadcast(groups), "peer_group").select(
        "peer_group",
        "mp_name",
        (F.col("_first") - F.col("_start") + 1).cast("bigint").alias("peer_rank"),
        F.col("peer_count").cast("bigint").alias("peer_count"),
    )


def peer_rank(window: DataFrame) -> DataFrame:
    """Each profile's spend rank in its own peer group, and the group's size."""
    profiles = entity_profile(window).select("mp_name", "peer_group")
    return profiles.join(peer_positions(window), ["peer_group", "mp_name"]).select(
        "mp_name", "peer_group", "peer_rank", "peer_count"
    )


def peer_table(window: DataFrame, size: int = DEFAULT_SETTINGS.peer_table_size) -> DataFrame:
    """The highest-spending rows of each peer group (ties in input order), with their position.

    Exact top-k in two levels, because there are at most eight groups: the
    rows are first cut to the top ``size`` of each (group, hash bucket), spread
    over as many buckets as shuffle partitions, and only those survivors (at
    most ``size`` x buckets per group) are ordered per group.
    """
    order = [F.col("total_spend").desc_nulls_last(), *input_order()]
    buckets = shuffle_partitions(window.sparkSession)
    salted = window.withColumn("_bucket", F.pmod(F.xxhash64("file_id", "record_no"), F.lit(buckets)))
    local = Window.partitionBy("peer_group", "_bucket").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= size)
    by_spend = Window.partitionBy("peer_group").orderBy(*order)
    return (
        survivors.withColumn("position", F.row_number().over(by_spend).cast("bigint"))
        .where(F.col("position") <= size)
        .select("peer_group", "position", *PEER_TABLE_COLUMNS)
    )


def entity_profiles_all(window: DataFrame) -> DataFrame:
    """Profile, peer rank and size, and the four peer means, one row per distinct name."""
    profiles = entity_profile(window)
    ranks = peer_positions(window)
    means = peer_means(window).select("peer_group", *[F.col(f"_mean_{c}").alias(name) for c, name in PEER_MEAN_COLUMNS.items()])
    return (
        profiles.join(ranks, ["peer_group", "mp_name"], "left")
        .join(F.broadcast(means), "peer_group", "left")
        .select(
            *PROFILE_COLUMNS,
            "peer_rank",
            "peer_count",
            *PEER_MEAN_COLUMNS.values(),
        )
    )


def qa_highlights(validation: DataFrame, count: int = DEFAULT_SETTINGS.qa_highlight_count) -> DataFrame:
    """The review-status checks with the highest issue share (then count, then name)."""
    order = [F.col("issue_pct").desc(), F.col("issue_count").desc(), F.col("check_name").asc()]
    top = validation.where(F.col("status") == "review").orderBy(*order).limit(count)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "check_name",
        "column_name",
        "issue_count",
        "issue_pct",
    )


def _any(columns: list[str], predicate) -> Column:
    tests = [F.coalesce(predicate(F.col(c)), F.lit(False)) for c in columns]
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def exception_counts(columns: list[str], settings: ReviewSettings = DEFAULT_SETTINGS) -> list[Column]:
    """Aggregates over rows that miss critical fields, hold negatives, or lie out of range (``_out_of_range``)."""
    critical = [c for c in CRITICAL_FIELDS if c in columns]
    negative = [c for c in NEGATIVE_FIELDS if c in columns]
    ranged = [c for c in [f"{k}_utilisation_pct" for k in CAPPED_CATEGORIES] + ["overall_utilisation_pct"] if c in columns]
    lo, hi = settings.utilisation_low_pct, settings.utilisation_high_pct
    return [
        F.count_if(_any(critical, lambda c: c.isNull())).cast("bigint").alias("missing_critical"),
        F.count_if(_any(negative, lambda c: c < 0)).cast("bigint").alias("negative_records"),
        F.count_if(_any(ranged, lambda c: (c < lo) | (c > hi))).cast("bigint").alias("_out_of_range"),
    ]


def qa_exceptions(validation: DataFrame, window: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Review checks (all years), and window rows missing critical fields, with negatives, or out of range."""
    counts = window.agg(*exception_counts(window.columns, settings))
    reviews = validation.agg(F.count_if(F.col("status") == "review").cast("bigint").alias("review_checks"))
    duplicates = duplicate_count(window).select(F.col("issue_count").alias("_dups"))
    return (
        reviews.crossJoin(counts)
        .crossJoin(duplicates)
        .select(
            "review_checks",
            "missing_critical",
            "negative_records",
            (F.col("_dups") + F.col("_out_of_range")).cast("bigint").alias("logic_records"),
        )
    )
