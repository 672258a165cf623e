"""Peer features: groups, utilisation ratios, exact peer percentiles and z-scores.

Peer groups are few (at most eight), so anything computed *per group* must
not be computed *in* one task per group. Statistics are per-group aggregates
(map-side partial aggregation, then one row per group) joined back with a
broadcast whose size is fixed by the number of groups. Percentiles need each
row's rank inside its group: those come from exact global positions
(``ordered_positions``, range-partitioned and balanced), reduced to one row per
distinct (group, value) and joined back to narrow rows on that pair, where adaptive
execution splits a hot value's partition if one value dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.ranking import ordered_positions
from spendscope.settings import CAPPED_CATEGORIES

PERCENTILE_METRICS = ("total_spend", "travel_spend", "uncapped_spend_total")
# Output column of each percentile metric.
PERCENTILE_COLUMNS = {
    "total_spend": "total_spend_peer_percentile",
    "travel_spend": "travel_spend_peer_percentile",
    "uncapped_spend_total": "uncapped_spend_peer_percentile",
}
ZSCORE_METRICS = ("total_spend", "overall_utilisation_pct", "travel_spend", "uncapped_spend_total", "accommodation_spend")
ROW_KEY = ("file_id", "record_no")
GROUP = "peer_group"


def peer_groups(ledger: DataFrame) -> DataFrame:
    """Member status, location and accommodation groups, and their combination ``peer_group``."""
    status = F.when(F.col("has_startup_budget"), F.lit("new_mp")).otherwise(F.lit("returning_mp"))
    location = F.when(F.col("is_london_group"), F.lit("london")).otherwise(F.lit("non_london"))
    accommodation = F.when(F.col("has_accommodation_budget"), F.lit("with_accommodation")).otherwise(
        F.lit("without_accommodation")
    )
    return ledger.withColumns(
        {"mp_status_group": status, "location_group": location, "accommodation_group": accommodation}
    ).withColumn("peer_group", F.concat_ws("|", "mp_status_group", "location_group", "accommodation_group"))


def safe_percentage(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` (divided first); NULL unless the denominator is above 0."""
    return F.when((denominator > 0) & numerator.isNotNull(), F.try_divide(numerator, denominator) * 100)


def category_utilisation(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"{c}_utilisation_pct": safe_percentage(F.col(f"{c}_spend"), F.col(f"{c}_budget")) for c in CAPPED_CATEGORIES}
    )


def overall_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "overall_utilisation_pct": safe_percentage(F.col("total_spend"), F.col("total_budget")),
            "travel_spend_share_pct": safe_percentage(F.col("travel_spend"), F.col("total_spend")),
            "uncapped_spend_share_pct": safe_percentage(F.col("uncapped_spend_total"), F.col("total_spend")),
        }
    )


def ranked_values(df: DataFrame, metrics: tuple = PERCENTILE_METRICS, group: str = GROUP, key: tuple = ROW_KEY) -> DataFrame:
    """Per metric and row with a value: average ascending rank / non-NULL count in the group, as ``_percentile``.

    The metrics are stacked into one narrow table so a single ordering pass
    positions all of them. Tied values share the mean of their positions.
    Positions are global over (metric, group, value, key), so a group's
    positions are contiguous and its first position gives the offset.
    """
    entries = F.array(*[F.struct(F.lit(m).alias("_metric"), F.col(m).cast("double").alias("_value")) for m in metrics])
    stacked = df.select(group, *key, F.inline(entries)).where(F.col("_value").isNotNull())
    order = [F.col("_metric").asc(), F.col(group).asc(), F.col("_value").asc(), *[F.col(k).asc() for k in key]]
    positioned = ordered_positions(stacked, order, out="_pos")
    per_value = positioned.groupBy("_metric", group, "_value").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_ties")
    )
    # One row per metric and group: at most metrics x eight rows.
    per_group = positioned.groupBy("_metric", group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    average_rank = F.col("_first") - F.col("_start") + (F.col("_ties") + 1) / 2
    shares = per_value.join(F.broadcast(per_group), ["_metric", group]).select(
        "_metric", group, "_value", F.try_divide(average_rank, F.col("_n")).alias("_percentile")
    )
    return positioned.select("_metric", group, "_value", *key).join(shares, ["_metric", group, "_value"])


def peer_percentiles(df: DataFrame, metrics: tuple = PERCENTILE_METRICS) -> DataFrame:
    """Add ``<metric>_peer_percentile`` for each metric; NULL values stay NULL.

    Ranks are worked out on narrow rows and turned into one row per key, so the
    wide table is joined once, whatever the number of metrics, and by hash, without sorting it.
    """
    shares = [F.max(F.when(F.col("_metric") == m, F.col("_percentile"))).alias(PERCENTILE_COLUMNS[m]) for m in metrics]
    by_row = ranked_values(df, metrics).groupBy(*ROW_KEY).agg(*shares)
    return df.join(by_row.hint("shuffle_hash"), list(ROW_KEY), "left").select(*df.columns, *[PERCENTILE_COLUMNS[m] for m in metrics])


def group_statistics(df: DataFrame, metrics: tuple = ZSCORE_METRICS, group: str = GROUP) -> DataFrame:
    """Per group and metric: mean, population deviation, min, max and non-NULL count (one row per group).

    The last digits of a sum depend on the order of its rows, so means and deviations keep 13 digits.
    """
    def settled(x: Column) -> Column:
        return F.format_string("%.12e", x).try_cast("double")

    aggs = []
    for m in metrics:
        aggs += [
            settled(F.avg(m)).alias(f"_{m}_mean"),
            settled(F.stddev_pop(m)).alias(f"_{m}_std"),
            F.min(m).alias(f"_{m}_min"),
            F.max(m).alias(f"_{m}_max"),
            F.count(m).alias(f"_{m}_n"),
        ]
    return df.groupBy(group).agg(*aggs)


def peer_zscores(df: DataFrame, metrics: tuple = ZSCORE_METRICS, stats: DataFrame | None = None) -> DataFrame:
    """Add ``<metric>_zscore``: population z-score in the peer group, 0 for every row of a group with no spread.

    ``stats`` are the ``group_statistics`` of the rows, when they are cheaper to get elsewhere.
    """
    stats = group_statistics(df, metrics) if stats is None else stats
    joined = df.join(F.broadcast(stats), GROUP, "left")
    z = {}
    for m in metrics:
        flat = (F.col(f"_{m}_n") == 0) | (F.col(f"_{m}_min") == F.col(f"_{m}_max"))
        z[f"{m}_zscore"] = F.when(flat, F.lit(0.0)).otherwise(F.try_divide(F.col(m) - F.col(f"_{m}_mean"), F.col(f"_{m}_std")))
    helper = [c for c in stats.columns if c != GROUP]
    return joined.withColumns(z).drop(*helper)


def engineer_features(ledger: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Peer groups, utilisation ratios, peer percentiles and z-scores, one row per ledger row.

    A ledger that has the percentile columns already keeps them, and then nothing is joined
    but ``stats``, the ``ledger_statistics`` (worked out here when not given).
    """
    df = overall_ratios(category_utilisation(peer_groups(ledger)))
    # Taken before the percentiles are joined, so that the join doesn't run for them as well.
    stats = group_statistics(df) if stats is None else stats
    known = [c for c in PERCENTILE_COLUMNS.values() if c in ledger.columns]
    if known:
        return peer_zscores(df.select(*[c for c in df.columns if c not in known], *known), stats=stats)
    return peer_zscores(peer_percentiles(df), stats=stats)


def ledger_statistics(ledger: DataFrame) -> DataFrame:
    """The ``group_statistics`` of a ledger without features."""
    return group_statistics(overall_ratios(peer_groups(ledger)))
