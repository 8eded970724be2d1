"""The scan and extraction jobs against the sequential version, plus the saving rules."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storyloom.plans import scan
from storyloom.plans.common import SCAN_TABLES, load
from storyloom.plans.scan import ScanRun
from storyloom.settings import ScanSettings
from storyloom.sources.runs import current_state
from storyloom.sources.tables import read_table
from tests import bruteforce as BF
from tests.conftest import data_root

AS_OF = dt.datetime(2026, 1, 1, 12)


def _dirs():
    return [os.path.join(data_root(), "sf0.01"), os.path.join(data_root(), "odd")]


MODES = {
    "default": ({}, {}),
    "update": ({"update_stories": True}, {"update": True}),
    "retry": ({"retry_dead_links": True}, {"retry": True}),
    "short": ({"link_limit": 2}, {"limit": 2}),
    "one_source": ({"source_id": 1}, {"source_id": 1}),
}


def test_appended_stories_after_rerank(spark, mid_dir):
    t = load(spark, mid_dir, *SCAN_TABLES)
    out = scan.scan_due_sources(spark, mid_dir).collect()
    _, want = BF.scan(mid_dir, AS_OF)
    assert len(out) == len(want)
    top = max(
        t["stories"].agg(F.max("story_id")).first()[0], t["stories_archive"].agg(F.max("story_id")).first()[0]
    )
    ids = [r.story_id for r in out]
    assert len(set(ids)) == len(ids) and min(ids) > top
    for r in out:
        assert r.rand_mod == BF.jitter(r.story_id) and r.position == 7200 + r.rand_mod
        assert r.rating == 0 and r.up_votes == 0 and r.date_created == AS_OF == r.date_updated


def test_story_append_keeps_rows_and_repeats(spark, mid_dir):
    t = load(spark, mid_dir, *SCAN_TABLES)
    state = scan.story_append(spark, mid_dir)
    _, want = BF.scan(mid_dir, AS_OF)
    assert state.count() == t["stories"].count() + len(want)
    new = state.join(t["stories"].select("story_id"), "story_id", "left_anti")
    assert new.filter((F.col("rating") != 100) | (F.col("position") != 0) | F.col("rand_mod").isNotNull()).count() == 0


def test_upsert_is_idempotent(spark, mid_dir):
    tables = load(spark, mid_dir, *SCAN_TABLES)
    s = ScanSettings(update_stories=True)
    state1 = ScanRun(tables, s).stories_before_rerank.cache()
    n1 = state1.count()
    again = dict(tables, stories=state1)
    state2 = ScanRun(again, s).stories_before_rerank
    cols = [c for c in state1.columns]
    assert Counter(tuple(r) for r in state2.select(cols).collect()) == Counter(tuple(r) for r in state1.select(cols).collect())
    assert n1 == state2.count()


def test_second_scan_finds_no_stored_ascii_link_again(spark, mid_dir):
    tables = load(spark, mid_dir, *SCAN_TABLES)
    first = ScanRun(tables, ScanSettings())
    stored = {(r.source_id, r.url) for r in first.appended.collect() if r.url.isascii()}
    assert stored
    second = ScanRun(dict(tables, stories=first.stories_before_rerank), ScanSettings())
    again = {(r.source_id, r.url) for r in second.new_links.collect()}
    assert not (again & stored)


def test_run_scan_writes_every_output(spark, mid_dir, scratch):
    tables = load(spark, mid_dir, *SCAN_TABLES)
    info = scan.run_scan(tables, scratch)
    st = read_table(spark, scratch, "stories")
    q = read_table(spark, scratch, "scan_queue")
    log = read_table(spark, scratch, "scan_log")
    rl = read_table(spark, scratch, "run_log")
    n_due = scan.due_sources(spark, mid_dir).count()
    assert q.count() == tables["scan_queue"].count()
    assert log.count() == n_due and rl.count() == 1
    assert st.count() == tables["stories"].count() + scan.scan_due_sources(spark, mid_dir).count()
    # A rerun with the same run id rewrites its log rows instead of adding to them.
    assert scan.run_scan(tables, scratch, run_id=info["run_id"])["already_complete"]
    assert read_table(spark, scratch, "scan_log").count() == n_due


def test_empty_run_still_logs(spark, mid_dir):
    run = ScanRun(load(spark, mid_dir, *SCAN_TABLES), ScanSettings(source_id=987654321))
    assert run.due.count() == 0
    row = run.run_log_row(0.5).first()
    assert (row.records_scanned, row.records, row.run_time_sec) == (0, "", 0.5)
    assert run.new_stories.count() == 0


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    base = Counter(tuple(r) for r in scan.scan_stats(spark, mid_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = Counter(tuple(r) for r in scan.scan_stats(spark, mid_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_empty_run_writes_queue_and_run_log_only(spark, mid_dir, scratch):
    tables = load(spark, mid_dir, *SCAN_TABLES)
    info = scan.run_scan(tables, scratch, ScanSettings(source_id=987654321))
    assert info["stories_written"] is False
    assert current_state(spark, scratch, "stories") is None
    assert read_table(spark, scratch, "scan_queue").count() == tables["scan_queue"].count()
    rl = read_table(spark, scratch, "run_log").collect()
    assert len(rl) == 1 and rl[0].records_scanned == 0 and rl[0].records == ""
    assert read_table(spark, scratch, "scan_log").count() == 0


@pytest.mark.parametrize("tables_dir", _dirs(), ids=["sf0.01", "odd"])
def test_article_requests_are_the_links_without_a_page(spark, tables_dir):
    stats, _ = BF.scan(tables_dir, AS_OF)
    want = {(entry, url) for entry, row in stats.items() for url in row[3].split(" >> page not found: ")[1:]}
    rows = scan.article_requests(spark, tables_dir).collect()
    assert sorted((r.scan_record_id, r.url) for r in rows) == sorted(want)
    headers = {r.scan_record_id: (r.host, r.referer) for r in scan.fetch_requests(spark, tables_dir).collect()}
    assert all((r.host, r.referer) == headers[r.scan_record_id] for r in rows)


def test_unreadable_articles_are_logged_and_not_stored(spark, mid_dir):
    run = ScanRun(load(spark, mid_dir, *SCAN_TABLES), ScanSettings())
    n = run.article_outcomes.count()
    # The failure is made up for the test: every article counts as unreadable.
    run.article_outcomes = run.article_outcomes.withColumn("parse_error", F.lit("parse error: made up"))
    assert n > 0 and run.parsed_links.count() == 0
    logged = {r.scan_record_id: r.errors for r in run.scan_log_rows().collect()}
    assert sum(e.count(" >> parse error: made up: http") for e in logged.values()) == n
    status = {r.scan_record_id: r.last_scan_result for r in run.queue_logged.collect()}
    assert all(status[entry] != "success" for entry, errors in logged.items() if errors)
