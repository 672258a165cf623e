"""Exact positions and ranks without single-partition windows.

A window with no partition (a global ``row_number``) runs in one task, and a
window partitioned by a low-cardinality key (eight peer groups) runs in at
most that many. Both stop scaling long before the data does. Instead:

1. range-partition the narrow rows on the full sort order (Spark samples the
   order to balance partitions, and a unique tie-break keeps a hot value from
   filling one partition),
2. sort within partitions and number rows locally with
   ``monotonically_increasing_id`` (partition index in the high bits, local
   index in the low 33 bits),
3. checkpoint, so the numbering and the per-partition counts come from the
   same materialised rows even if a task is retried,
4. prefix-sum the per-partition counts (one row per partition, a size fixed by
   the partition count) and add the offset back with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import ensure_checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33


def ordered_positions(df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out``, the exact 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to
    be deterministic. Only the columns of ``df`` are carried, so pass a narrow
    projection and join results back by key.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(1, shuffle_partitions(spark))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
