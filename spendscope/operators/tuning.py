"""What other review thresholds would do to the priorities, worked out before a run adopts them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.rules import risk_flags, risk_priority
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings

THRESHOLDS = ["utilisation", "percentile", "zscore"]


def threshold_sweep(
    features: DataFrame,
    utilisation: Sequence[float] = (90, 95, 100),
    percentile: Sequence[float] = (0.9, 0.95, 0.99),
    zscore: Sequence[float] = (1.5, 2, 3),
    settings: ReviewSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """How many records each combination of thresholds marks High, Medium and Low, and how many it changes.

    ``features`` holds engineered features. The review rules themselves are applied to every
    record once per combination and counted in the same task, so only counts are shuffled.
    Combinations without records have zeros.
    """
    tried = [tuple(map(float, t)) for t in product(*(sorted(set(v)) for v in (utilisation, percentile, zscore)))]
    each = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(THRESHOLDS, t)]) for t in tried])
    current = risk_priority(risk_flags(features, settings), settings).withColumnRenamed("risk_priority", "_current")
    swept = replace(
        settings,
        high_utilisation_pct=F.col("_try.utilisation"),
        high_travel_spend_percentile=F.col("_try.percentile"),
        high_uncapped_spend_percentile=F.col("_try.percentile"),
        high_total_spend_percentile=F.col("_try.percentile"),
        z_score_cutoff=F.col("_try.zscore"),
    )
    scored = risk_priority(risk_flags(current.withColumn("_try", F.explode(each)), swept), swept)
    counts = scored.groupBy(*[F.col(f"_try.{n}").alias(n) for n in THRESHOLDS]).agg(
        *[F.count_if(F.col("risk_priority") == p).alias(f"{p.lower()}_count") for p in ("High", "Medium", "Low")],
        F.count_if(F.col("risk_priority") != F.col("_current")).alias("changed_count"),
    )
    every = features.sparkSession.createDataFrame(tried, ", ".join(f"{n} double" for n in THRESHOLDS))
    return every.join(counts, THRESHOLDS, "left").fillna(0)
