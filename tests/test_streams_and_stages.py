"""Streams restart from their checkpoint without counting twice; staged builds resume."""

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from churnlens.plans import build
from churnlens.plans.staged import MARKER, staged_table
from churnlens.sources.workspace import SHUFFLE_CLEANUP, cut_lineage
from churnlens.streaming import feeds
from compare import assert_same_rows
from conftest import duck


def test_stream_restart_counts_each_update_once(spark, sf001, scratch):
    src = f"{scratch}/src"
    os.makedirs(f"{src}/contract_updates.parquet")
    table = spark.read.parquet(f"{sf001}/contract_updates.parquet")
    first, second = table.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(f"{src}/contract_updates.parquet/part=1")
    out = f"{scratch}/out"
    feeds.contract_change_stream(spark, src, out=out)
    # The second delivery repeats the first one whole, as a replaying sender would.
    second.unionByName(first).write.parquet(f"{src}/contract_updates.parquet/part=2")
    got = feeds.contract_change_stream(spark, src, out=out).collect()
    again = feeds.contract_change_stream(spark, src, out=out).collect()
    expected = duck(sf001).sql(feeds.CONTRACT_CHANGE_STREAM_SQL).fetchall()
    assert_same_rows(got, expected)
    assert_same_rows(again, expected)


def test_build_resumes_after_a_half_written_stage(spark, sf0001, scratch):
    full = build.resumable_feature_build(spark, sf0001, as_of="2016-01-01", out=f"{scratch}/a").collect()
    base = f"{scratch}/b"
    build.resumable_feature_build(spark, sf0001, as_of="2016-01-01", out=base)
    # A stop during the feature stage: its table is half written and it was never marked finished.
    marker = glob.glob(f"{base}/feature_table/*{MARKER}")[0]
    shutil.rmtree(marker)
    shutil.rmtree(marker.removesuffix(MARKER))
    os.makedirs(marker.removesuffix(MARKER))
    resumed = build.resumable_feature_build(spark, sf0001, as_of="2016-01-01", out=base).collect()
    assert_same_rows(resumed, full)
    assert os.path.exists(marker)


def test_a_stopped_run_leaves_the_stages_of_others_alone(spark, scratch):
    first = spark.createDataFrame([(1,)], "x int")

    def stops():
        raise RuntimeError("stopped before the marker")

    assert staged_table(spark, f"{scratch}/s", "a", lambda: first).collect() == first.collect()
    with pytest.raises(RuntimeError):
        staged_table(spark, f"{scratch}/s", "b", stops)
    assert staged_table(spark, f"{scratch}/s", "a", stops).collect() == first.collect()


def test_stored_steps_leave_no_shuffle_files(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        return {name for name in disk.getAllFiles().mkString(" ").split() if "shuffle_" in name}

    earlier = shuffle_files()
    grouped = spark.range(5000).groupBy(F.col("id") % 1000).count()
    stored = cut_lineage(grouped)
    # Files are removed in the background; the grouped rows are still in use, so no garbage collection removes them.
    until = time.time() + 20
    while shuffle_files() - earlier and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files() - earlier
    assert stored.count() == grouped.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == before
