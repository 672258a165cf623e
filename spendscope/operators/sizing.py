"""Broadcast a join side only after measuring it.

A stored intermediate (a checkpoint) carries no size statistics, so the
planner cannot tell a small landing table from a large one and may broadcast
the wrong side. ``broadcast_if_small`` measures the side's bytes with one
aggregate over the stored rows and marks it for broadcast only when the
measurement is under the session's broadcast threshold; otherwise the side is
returned unmarked and the planner picks a shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1 when broadcasting is off)."""
    text = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB").strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not match:
        return 10 << 20
    value, unit = int(match.group(1)), match.group(2)
    return value if value < 0 else value * _UNITS.get(unit, 1)


def _field_bytes(name: str, dtype: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
        return F.coalesce(F.octet_length(F.concat_ws("", c)) + F.size(c) * 8, F.lit(0))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.size(c) * 8, F.lit(0))
    return F.lit(8)


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory bytes of ``df``: field contents plus a fixed cost per field."""
    row = sum((_field_bytes(f.name, f.dataType) + 8 for f in df.schema.fields), F.lit(0))
    total = df.agg(F.sum(row.cast("long"))).first()[0]
    return int(total or 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under the broadcast threshold."""
    limit = broadcast_threshold(df)
    if limit > 0 and measured_bytes(df) <= limit:
        return F.broadcast(df)
    return df
