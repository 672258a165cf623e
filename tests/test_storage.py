"""Published tables: they appear together, and unpublished ones are empty with their columns."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendscope.plans import pipeline, storage
from spendscope.session import stored


def test_failed_publishing_leaves_the_earlier_tables(spark, tmp_path):
    out = str(tmp_path)
    first = {"a": spark.range(3), "b": spark.range(4)}
    storage.publish_outputs(first, out)
    failing = spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        storage.publish_outputs({"a": spark.range(9), "b": failing}, out)
    assert [storage.read_outputs(spark, out, name).count() for name in "ab"] == [3, 4]
    storage.publish_outputs({"b": spark.range(7)}, out, csv=False)
    assert [storage.read_outputs(spark, out, name).count() for name in "ab"] == [3, 7]


def test_unpublished_tables_are_empty_with_their_columns(spark, tmp_path):
    tables = {name: pipeline.read_published(spark, str(tmp_path), name) for name in pipeline.TABLE_NAMES}
    assert all(t.isEmpty() for t in tables.values())
    assert tables["ingested"].columns == ["file_id", "record_no", "source_url", "source_file"]
    assert {"mp_name", "party", "notes", "total_spend"} <= set(tables["cleaned"].columns)
    assert set(tables["cleaned"].columns) | {"risk_priority", "review_rank"} <= set(tables["scored"].columns)


def test_csv_parts_are_compressed_and_read_back(spark, tmp_path):
    rows = [(1, 'a "b", c'), (2, " two\nlines "), (3, None)]
    storage.publish_outputs({"a": spark.createDataFrame(rows, "id long, t string")}, str(tmp_path))
    parts = [p.name for p in tmp_path.glob("*/a/part-*")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
    assert sorted(map(tuple, storage.read_outputs(spark, str(tmp_path), "a").collect())) == rows


def test_stored_tables_are_compressed_well(spark):
    table = stored(spark.range(10))
    assert sorted(r.id for r in table.collect()) == list(range(10))
    assert all(name.endswith(".zstd.parquet") for name in table.inputFiles())
