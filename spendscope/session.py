"""Spark session set-up and the checkpoint folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The longest method, in bytes, that the JVM compiles.
JIT_METHOD_BYTES = 8000

# Session options the review jobs rely on: adaptive execution re-plans joins on
# measured sizes (a side is broadcast only when its runtime size is under the
# threshold) and splits skewed join partitions; UTC keeps landing times stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.caseSensitive": "true",
    "spark.sql.codegen.hugeMethodLimit": str(JIT_METHOD_BYTES),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "spendscope") -> SparkSession:
    """A session with the recommended options, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; it is used as is. Only when the
    setting is absent in a local-mode session (a local run or a test) is a
    fresh folder under the system temporary directory created and recorded in
    the session; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = os.path.join(tempfile.gettempdir(), f"spendscope-checkpoints-{uuid.uuid4().hex}")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def write_parquet(df: DataFrame, path: str) -> None:
    """``df`` as a new Parquet folder, with zstd, which takes less space than Spark's default and little more time."""
    df.write.option("compression", "zstd").parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder as Parquet and read back.

    Later stages that read it several times, or that run after an executor was
    lost, start from the files and not from the computation before them.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def require_exact_names(spark: SparkSession) -> None:
    """Resolve column names case-sensitively.

    Raw header names are data: ``PID`` and ``pid`` from two layouts are two
    columns of the raw table, which Spark's default case-insensitive analysis
    would reject as duplicates.
    """
    if spark.conf.get("spark.sql.caseSensitive", "false").lower() != "true":
        spark.conf.set("spark.sql.caseSensitive", "true")


def keep_code_compiled(spark: SparkSession) -> None:
    """Have Spark split up generated code that the JVM would only interpret.

    The JVM never compiles a method of more than 8,000 bytes. Laying out and cleaning records of
    many columns gives longer ones, and interpreted they take several times as long. Above
    ``spark.sql.codegen.hugeMethodLimit`` Spark runs such a stage as several short methods.
    """
    if int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) > JIT_METHOD_BYTES:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(JIT_METHOD_BYTES))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
