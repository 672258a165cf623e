"""Small helpers shared by the operators: reading tables, columns, joins and counts."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def column(name: str) -> Column:
    """The column called exactly ``name``, also when the name holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, replaced: list[str]) -> list[Column]:
    """The columns of ``df`` without those that an operator is about to add.

    An input column that has the name of an output column (in any case) gives way to it.
    """
    taken = {name.lower() for name in replaced}
    return [column(name) for name in df.columns if name.lower() not in taken]


def add_struct(df: DataFrame, value: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct ``value`` as columns, computed once per row."""
    kept = other_columns(df, names)
    holder = f"_{uuid.uuid4().hex}"
    return df.withColumn(holder, value).select(*kept, *[F.col(holder)[name].alias(name) for name in names])


def attach(rows: DataFrame, facts: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``facts``, joined on ``names``; NULL equals NULL."""
    other = facts.withColumnsRenamed({n: f"_{n}_of_facts" for n in names})
    same = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"_{n}_of_facts")) for n in names])
    return rows.join(other, same, how).drop(*[f"_{n}_of_facts" for n in names])


def least_counts(counts: DataFrame, most: int) -> dict:
    """Per value of ``part``, the count ``n`` that at most ``most`` rows reach: with it, only those rows need to be collected.

    Worked out from a histogram whose size doesn't grow with the data; counts over 1,000 share
    bins of about one percent. All rows are reached if there are few enough.
    """
    bin_of = F.when(F.col("n") <= 1000, F.col("n")).otherwise(F.lit(1000) + F.floor(F.log2("n") * 64))
    bins = counts.groupBy("part", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("least"), F.max("n").alias("largest"))
    reached, least = {}, {}
    for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
        before = reached.get(row["part"], 0)
        reached[row["part"]] = before + row["rows"]
        if reached[row["part"]] <= most:
            least[row["part"]] = row["least"]
        elif not before:
            least[row["part"]] = row["largest"] + 1
    return least
