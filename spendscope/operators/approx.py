"""Peer percentiles within a stated absolute error, without ranking rows.

The exact percentile of a value x in a group of n non-NULL values is
``p* = (L + (E + 1) / 2) / n`` with L values below x and E equal to it. With
the group's K quantile cut points c_k (k = 1..K), the number of cuts below x
is ``a = floor(K L / n)`` and the number at or below x is
``b = floor(K (L + E) / n)``, so ``(a + b) / (2K) + 1 / (2n)`` is within 1/K
of p*. The cut points come from ``percentile_approx`` with rank accuracy
1/A, which adds at most 1/A + 1/K. With K = 4000 and A = 100000 the bound
is 2/K + 1/A = 0.00051 < 0.001.

Cost: one grouped aggregate of mergeable sketches (map-side partial
aggregation, one row per peer group), a broadcast of at most groups x K cut
points (a size fixed by the grouping and K, not by the data), and a
12-step binary search per row. No shuffle of the rows themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.peers import GROUP, PERCENTILE_COLUMNS, PERCENTILE_METRICS

CUTS = 4000
ACCURACY = 100000
TOLERANCE = 2.0 / CUTS + 1.0 / ACCURACY


def _count_cuts(cuts: Column, x: Column, inclusive: bool) -> Column:
    """Number of sorted ``cuts`` below ``x`` (or at or below it), by binary search."""
    steps = math.ceil(math.log2(CUTS + 1)) + 1

    def step(acc: Column, _i: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi + 1) / 2).cast("int")
        probe = F.element_at(cuts, F.greatest(mid, F.lit(1)))
        below = (probe <= x) if inclusive else (probe < x)
        moved = (mid > lo) & below
        return F.struct(
            F.when(moved, mid).otherwise(lo).alias("lo"),
            F.when((mid > lo) & ~below, mid - 1).otherwise(hi).alias("hi"),
        )

    start = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def approx_peer_percentiles(df: DataFrame, metrics: tuple = PERCENTILE_METRICS) -> DataFrame:
    """Add ``<metric>_peer_percentile`` within ``TOLERANCE`` of the exact value; NULL stays NULL."""
    levels = F.array(*[F.lit(k / CUTS) for k in range(1, CUTS + 1)])
    aggs = []
    for m in metrics:
        aggs += [F.percentile_approx(m, levels, ACCURACY).alias(f"_{m}_cuts"), F.count(m).alias(f"_{m}_n")]
    sketches = df.groupBy(GROUP).agg(*aggs)
    joined = df.join(F.broadcast(sketches), GROUP, "left")
    out = {}
    for m in metrics:
        cuts, n, x = F.col(f"_{m}_cuts"), F.col(f"_{m}_n"), F.col(m)
        a = _count_cuts(cuts, x, inclusive=False)
        b = _count_cuts(cuts, x, inclusive=True)
        estimate = (a + b) / (2.0 * CUTS) + F.try_divide(F.lit(0.5), n)
        out[PERCENTILE_COLUMNS[m]] = F.when(x.isNotNull(), F.least(estimate, F.lit(1.0)))
    helper = [c for c in sketches.columns if c != GROUP]
    return joined.withColumns(out).drop(*helper).select(*df.columns, *[PERCENTILE_COLUMNS[m] for m in metrics])
