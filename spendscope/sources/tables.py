"""Readers for the landed inputs of a review run.

A run starts from three stored tables: the fetched publication pages, one row
per landed file (with its raw header line) and one row per raw CSV record.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LandedInputs:
    pages: DataFrame
    landings: DataFrame
    records: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_inputs(spark: SparkSession, folder: str) -> LandedInputs:
    """The three landed tables stored as ``<name>.parquet`` under ``folder``."""
    return LandedInputs(
        pages=read_table(spark, folder, "publication_pages"),
        landings=read_table(spark, folder, "landed_files"),
        records=read_table(spark, folder, "return_records"),
    )
