"""Session options that reading records needs."""

from __future__ import annotations

from spendscope.session import JIT_METHOD_BYTES, keep_code_compiled
from spendscope.sources.ingest import assemble_records

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_records_are_read_by_code_that_the_jvm_compiles(spark):
    before = spark.conf.get(LIMIT)
    try:
        spark.conf.set(LIMIT, "65535")  # Spark's default
        records = spark.createDataFrame([(1, 1, 'Ada,"£1,200.00",N/A')], "file_id bigint, record_no bigint, record string")
        files = spark.createDataFrame([(1, "u", "f", ["name", "spend", "note"])], "file_id bigint, source_url string, source_file string, header array<string>")
        rows = assemble_records(records, files, ["name", "spend", "note"], lineage=False).collect()
        assert [tuple(r) for r in rows] == [(1, 1, "Ada", "£1,200.00", None)]
        assert int(spark.conf.get(LIMIT)) == JIT_METHOD_BYTES
        spark.conf.set(LIMIT, "4000")
        keep_code_compiled(spark)
        assert spark.conf.get(LIMIT) == "4000"
    finally:
        spark.conf.set(LIMIT, before)
