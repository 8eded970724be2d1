"""The archive job: write order, conservation of keys and an idempotent rerun."""

import os

from storyloom.plans.archive import ARCHIVE_TABLES, run_archive
from storyloom.sources.tables import read_table



def _keys(spark, d, name, cols):
    return {tuple(r) for r in read_table(spark, d, name).select(*cols).collect()}


def test_archive_moves_rows_and_a_rerun_moves_nothing(spark, mid_dir, scratch):
    first = os.path.join(scratch, "first")
    second = os.path.join(scratch, "second")
    out1 = run_archive(spark, mid_dir, first)
    log1 = {r["table_name"]: r for r in out1["log"]}
    assert log1["stories"]["records_found"] > 0

    before = _keys(spark, mid_dir, "stories", ["story_id"]) | _keys(spark, mid_dir, "stories_archive", ["story_id"])
    after = _keys(spark, first, "stories", ["story_id"]) | _keys(spark, first, "stories_archive", ["story_id"])
    assert before == after
    live_after = _keys(spark, first, "stories", ["story_id"])
    arch_after = _keys(spark, first, "stories_archive", ["story_id"])
    assert read_table(spark, first, "stories_archive").count() == len(arch_after)
    assert not any(
        r.date_updated is not None and str(r.date_updated) < "2025-12-02"
        for r in read_table(spark, first, "stories").select("date_updated").collect()
    )
    assert len(live_after) + log1["stories"]["records_deleted"] == read_table(spark, mid_dir, "stories").count()

    # The second run reads the first run's output: nothing is left to move.
    _copy_dir_tables(first, second, spark)
    out2 = run_archive(spark, second, os.path.join(scratch, "third"))
    assert all(r["records_found"] == 0 and r["records_archived"] == 0 for r in out2["log"])


def _copy_dir_tables(src, dst, spark):
    os.makedirs(dst, exist_ok=True)
    for t in ARCHIVE_TABLES:
        read_table(spark, src, t).write.parquet(os.path.join(dst, f"{t}.parquet"))


def test_rerun_after_a_stop_between_copy_and_purge(spark, mid_dir, scratch):
    """A run that wrote the archives but stopped before pruning: rerunning from that state
    gives the same final tables as an uninterrupted run."""
    full = os.path.join(scratch, "full")
    run_archive(spark, mid_dir, full)
    stopped = os.path.join(scratch, "stopped")
    os.makedirs(stopped)
    for t in ("stories", "user_stories"):
        read_table(spark, mid_dir, t).write.parquet(os.path.join(stopped, f"{t}.parquet"))
    for t in ("stories_archive", "user_stories_archive"):
        read_table(spark, full, t).write.parquet(os.path.join(stopped, f"{t}.parquet"))
    resumed = os.path.join(scratch, "resumed")
    run_archive(spark, stopped, resumed)
    for t in ARCHIVE_TABLES:
        a = sorted(tuple(r) for r in read_table(spark, full, t).collect())
        b = sorted(tuple(r) for r in read_table(spark, resumed, t).collect())
        assert a == b, t
    log = read_table(spark, resumed, "archive_log").collect()
    assert {r.table_name: r.records_archived for r in log} == {"stories": 0, "user_stories": 0}
