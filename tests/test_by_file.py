"""Statistics kept per file against one pass over the whole ledger, after landings arrived in two steps."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.operators import quality
from spendscope.operators.peers import ZSCORE_METRICS, overall_ratios, peer_groups
from spendscope.plans import by_file, jobs
from spendscope.plans.storage import read_all_outputs
from spendscope.sources.tables import LandedInputs, read_inputs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def steps(spark, folder, tmp_path_factory):
    """The store after the landings of the first half, and after all of them."""
    inputs, path = read_inputs(spark, folder), str(tmp_path_factory.mktemp("by-file"))
    middle = inputs.landings.approxQuantile("file_id", [0.5], 0.0)[0]
    by_file.refresh(LandedInputs(inputs.pages, inputs.landings.where(F.col("file_id") <= middle), inputs.records), path)
    before = read_all_outputs(spark, path, "quality", by_file.TABLES["quality"]).select("file_id").collect()
    return before, by_file.refresh(inputs, path)


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return jobs.clean_ledger(spark, folder)


def test_only_new_files_are_counted_again(spark, steps):
    before, statistics = steps
    counted = read_all_outputs(spark, statistics.path, "quality", by_file.TABLES["quality"])
    assert before and counted.count() > len(before)
    assert counted.groupBy("file_id", "_layout").count().where("count > 1").count() == 0


def test_the_stored_report_equals_a_full_pass(steps, ledger):
    stored = [tuple(r) for r in by_file.validation_report(steps[1]).collect()]
    assert stored == [tuple(r) for r in quality.validation_report(ledger).collect()]


def test_issues_of_each_file(steps, ledger):
    got = {(r.file_id, r.check_name): (r.issue_count, r.record_count) for r in by_file.quality_by_file(steps[1]).collect()}
    rows = ledger.toPandas()
    for file_id, members in rows.groupby("file_id"):
        for c in ("constituency", "travel_spend", "party", "startup_budget"):
            missing = int(members[c].isna().sum())
            assert got.get((file_id, f"missing_{c}")) == ((missing, len(members)) if missing else None)
        negative = int((members["travel_spend"] < 0).sum())
        assert got.get((file_id, "negative_travel_spend")) == ((negative, len(members)) if negative else None)


def test_peer_statistics_equal_a_full_pass(steps, ledger):
    rows = overall_ratios(peer_groups(ledger)).toPandas()
    got = {(r.peer_group, r.metric): r for r in by_file.peer_statistics(steps[1]).collect()}
    assert len(got) == rows["peer_group"].nunique() * len(ZSCORE_METRICS)
    for (group, metric), r in got.items():
        values = np.sort(rows[rows["peer_group"] == group][metric].dropna().to_numpy(float))
        assert r.record_count == len(values)
        if not len(values):
            assert r.mean is r.deviation is r.median is r.percentile_95 is None
            continue
        assert (r.mean, r.deviation, r.minimum, r.maximum) == pytest.approx((values.mean(), values.std(), values[0], values[-1]), rel=1e-9, abs=1e-9)
        for q, v in ((0.5, r.median), (0.95, r.percentile_95)):
            assert np.mean(values <= v) >= q - 0.001 and np.mean(values < v) <= q + 0.001


def test_united_sketches_stay_within_a_thousandth(spark):
    rows = spark.range(200_000).select((F.col("id") % 37).alias("file"), (F.pow(F.rand(1), 3) * 1000).cast("int").cast("double").alias("v")).cache()
    sketches = rows.groupBy("file").agg(F.kll_sketch_agg_double("v", F.lit(by_file.SKETCH_SIZE)).alias("s"))
    levels = [k / 100 for k in range(1, 100)]
    union = sketches.agg(F.kll_merge_agg_double("s", F.lit(by_file.SKETCH_SIZE)).alias("s"))
    answers = union.select(F.kll_sketch_get_quantile_double("s", F.array(*map(F.lit, levels)))).first()[0]
    values = rows.select("v").toPandas()["v"].to_numpy()
    for q, v in zip(levels, answers):
        assert np.mean(values <= v) >= q - 0.001 and np.mean(values < v) <= q + 0.001
