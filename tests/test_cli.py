"""The command line runs the jobs into a new folder."""

import os

from storyloom.__main__ import main
from storyloom.plans.common import SCAN_TABLES
from storyloom.sources.tables import branch_tables, read_table


def test_scan_and_archive_from_the_command_line(spark, small_dir, scratch):
    out = os.path.join(scratch, "scan")
    info = main(["scan", "--tables", small_dir, "--out", out, "--as-of", "2026-01-01 12:00:00"])
    assert info["stories_written"] is True
    assert read_table(spark, out, "stories").count() >= read_table(spark, small_dir, "stories").count()
    assert read_table(spark, out, "run_log").count() == 1
    arch = os.path.join(scratch, "archive")
    log = main(["archive", "--tables", small_dir, "--out", arch, "--as-of", "2026-01-01 12:00:00"])
    assert [r["table_name"] for r in log["log"]] == ["stories", "user_stories"]


def test_upkeep_from_the_command_line(spark, small_dir, scratch):
    branch_tables(spark, small_dir, scratch, *SCAN_TABLES, "user_stories")
    run = lambda job: main([job, "--tables", scratch, "--out", scratch, "--as-of", "2026-01-01 12:00:00"])
    assert "key_bucket=" in "".join(os.listdir(run("cluster")["crawl_pages"]))
    assert run("backfill")["added"] > 0 == run("backfill")["added"]
    assert run("reparse")["refreshed"] > 0
    assert run("merge")["merged"] > 0 == run("merge")["merged"]
