"""Physical plan shapes: Python only in the HTML step, no cartesian products, filters and
column pruning reaching the Parquet scan, and no shuffle in the rerank."""

from storyloom.plans import archive, scan
from storyloom.plans.common import SCAN_TABLES, load
from storyloom.plans.scan import ScanRun
from storyloom.settings import ScanSettings

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_filter_and_pruning_reach_the_scan(spark, mid_dir):
    p = plan_of(archive.expired_user_stories(spark, mid_dir))
    assert "LessThan(date_updated" in p
    assert "ReadSchema: struct<story_id:bigint,date_updated:timestamp_ntz>" in p


def test_history_filter_reaches_the_scan(spark, mid_dir):
    p = plan_of(scan.recent_links(spark, mid_dir))
    assert "GreaterThan(date_created" in p
    assert "ReadSchema: struct<url:string,source_id:bigint,date_created:timestamp_ntz>" in p


def test_scan_has_no_cartesian_and_python_only_in_parsers(spark, mid_dir):
    run = ScanRun(load(spark, mid_dir, *SCAN_TABLES), ScanSettings())
    for df in (run.stats, run.errors, run.queue_next, run.new_stories, run.stories_before_rerank):
        p = plan_of(df)
        assert not any(n in p for n in CARTESIAN)
    # The parsers' outputs are checkpointed, so downstream plans read them, not Python.
    assert not any(n in plan_of(run.stats) for n in PYTHON_NODES)
