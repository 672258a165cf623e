"""Publishing run tables as headed CSV folders, and reading them back with their schema.

Each table is written with Spark's CSV writer to its own folder (one part
file per task, so writing stays parallel): one header line, fields holding
commas, quotes or line breaks quoted with inner quotes doubled, surrounding
spaces kept, NULL and empty text as an empty field. Part files are gzipped, as
plain text takes many times the space. The table's schema is
stored beside the data in a ``_schema`` sub-folder, which file listings skip,
so a reader gets the same columns and types back.

The tables of a run appear together: they are written to ``<out>/<version>/<table>``, and
one empty file ``<out>/_complete/<version>``, made last, lets readers see them. A run
that fails before leaves the earlier tables as they were. Earlier versions are kept.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.session import write_parquet

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
}

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_rank", T.LongType()),
        T.StructField("mp_name", T.StringType()),
        T.StructField("constituency", T.StringType()),
        T.StructField("financial_year", T.StringType()),
        T.StructField("peer_group", T.StringType()),
        T.StructField("risk_priority", T.StringType()),
        T.StructField("risk_flag_count", T.LongType()),
        T.StructField("overall_utilisation_pct", T.DoubleType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("uncapped_spend_total", T.DoubleType()),
        T.StructField("travel_spend", T.DoubleType()),
        T.StructField("risk_explanations", T.StringType()),
        T.StructField("review_summary", T.StringType()),
    ]
)

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("check_type", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("issue_count", T.LongType()),
        T.StructField("issue_pct", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (never a caller's path)."""
    jpath, fs = _hadoop_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_csv_table(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a headed CSV folder with its schema beside it."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(folder)
    schema = df.sparkSession.createDataFrame([(df.schema.json(),)], "schema string")
    schema.coalesce(1).write.text(os.path.join(folder, "_schema"))


def stored_schema(spark: SparkSession, folder: str) -> T.StructType | None:
    schema_dir = os.path.join(folder, "_schema")
    if not path_exists(spark, schema_dir):
        return None
    text = spark.read.text(schema_dir).first()
    return T.StructType.fromJson(json.loads(text[0])) if text else None


def read_csv_table(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; none if it doesn't exist."""
    jpath, fs = _hadoop_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def _complete_versions(spark: SparkSession, out_dir: str) -> list[str]:
    """The complete versions under ``out_dir``, newest first."""
    return sorted(folder_names(spark, os.path.join(out_dir, "_complete")), reverse=True)


def publish_outputs(tables: dict, out_dir: str, csv: bool = True) -> DataFrame:
    """Write each table once, let readers see all of them together, and return (table_name, row_count)."""
    spark = next(iter(tables.values())).sparkSession
    version, counts = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", []
    for name, df in tables.items():
        folder = os.path.join(out_dir, version, name)
        written = Observation()
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
        if csv:
            write_csv_table(df, folder)
        else:
            write_parquet(df, folder)
        counts.append((name, written.get["rows"]))
    mark, fs = _hadoop_path(spark, os.path.join(out_dir, "_complete", version))
    fs.create(mark).close()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_all_outputs(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """The rows of every complete version of a Parquet table: a table that each run adds to."""
    folders = [os.path.join(out_dir, version, name) for version in _complete_versions(spark, out_dir)]
    folders = [f for f in folders if path_exists(spark, f)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def superseded_folders(spark: SparkSession, out_dir: str, keep: int = 1) -> list[str]:
    """Folders of versions older than the newest ``keep``, for the caller to remove.

    Only for folders whose every run publishes all tables: where runs add to a table or
    leave some tables out, older versions are still read.
    """
    return [os.path.join(out_dir, version) for version in _complete_versions(spark, out_dir)[keep:]]


DEFAULT_SCHEMAS = {"review": REVIEW_SCHEMA, "validation": VALIDATION_SCHEMA}


def read_outputs(spark: SparkSession, out_dir: str, name: str, schema_of: DataFrame | None = None) -> DataFrame:
    """The newest published table called ``name``; one never published is empty with its columns.

    Those columns come from ``schema_of`` (a frame of the producing query) or the fixed
    schema of the review and validation tables.
    """
    for version in _complete_versions(spark, out_dir):
        folder = os.path.join(out_dir, version, name)
        if path_exists(spark, folder):
            schema = stored_schema(spark, folder)
            return read_csv_table(spark, folder, schema) if schema is not None else spark.read.parquet(folder)
    fallback = schema_of.schema if schema_of is not None else DEFAULT_SCHEMAS.get(name)
    if fallback is None:
        raise ValueError(f"no stored or default schema for table {name!r}")
    return spark.createDataFrame([], fallback)
