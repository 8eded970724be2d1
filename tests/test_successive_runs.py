"""Scan, next day's scan and archive over one folder, each reading the state before it."""

import os
from collections import Counter

import pytest

from storyloom.plans.archive import run_archive
from storyloom.plans.common import SCAN_TABLES, load
from storyloom.plans.daily import archive_job_tables, run_days, scan_job_tables
from storyloom.plans.reports import source_health
from storyloom.plans.scan import run_scan
from storyloom.settings import ArchiveSettings, ScanSettings
from storyloom.sources import runs
from storyloom.sources.tables import read_table

TABLES = {*SCAN_TABLES, "scan_log", "user_stories", "user_stories_archive"}


@pytest.fixture()
def state(spark, small_dir, scratch):
    for name in TABLES:
        read_table(spark, small_dir, name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def _rows(spark, state, name):
    return sorted(map(str, read_table(spark, state, name).collect()))


def _scan(spark, state, as_of, **more):
    return run_scan(load(spark, state, *SCAN_TABLES), state, ScanSettings(as_of=as_of), **more)


def test_each_run_continues_from_the_last(spark, state):
    sizes, queues = [read_table(spark, state, "stories").count()], [_rows(spark, state, "scan_queue")]
    for day in ("2026-01-01 12:00:00", "2026-01-02 12:00:00"):
        assert _scan(spark, state, day)["stories_written"]
        sizes.append(read_table(spark, state, "stories").count())
        queues.append(_rows(spark, state, "scan_queue"))
    assert sizes[0] < sizes[1] <= sizes[2]
    assert queues[0] != queues[1] != queues[2]
    log = run_archive(spark, state, state, ArchiveSettings(as_of="2026-01-03 12:00:00"))["log"]
    assert log[0]["records_deleted"] > 0
    assert read_table(spark, state, "stories").count() == sizes[2] - log[0]["records_deleted"]
    again = run_archive(spark, state, state, ArchiveSettings(as_of="2026-01-03 12:00:01"))["log"]
    assert [r["records_found"] for r in again] == [0, 0]
    assert read_table(spark, state, "run_log").count() == 2


def test_a_stopped_run_resumes_with_its_own_time(spark, state, monkeypatch):
    """Stop after each record that a scan makes; readers see nothing new until it completes."""
    before = _rows(spark, state, "stories")
    history = _rows(spark, state, "scan_log")
    record = runs.record

    def stop_after(spark, root, run_id, name, value):
        record(spark, root, run_id, name, value)
        if name != runs.COMPLETE:
            raise InterruptedError(name)

    monkeypatch.setattr(runs, "record", stop_after)
    for hour in range(5):
        with pytest.raises(InterruptedError):
            _scan(spark, state, f"2026-01-01 {12 + hour}:00:00", run_id="daily")
        assert _rows(spark, state, "stories") == before
        assert _rows(spark, state, "scan_log") == history
    assert _scan(spark, state, "2026-01-01 20:00:00", run_id="daily")["stories_written"]
    added = list((Counter(_rows(spark, state, "scan_log")) - Counter(history)).elements())
    assert added and len(added) + len(history) == read_table(spark, state, "scan_log").count()
    assert all("datetime.datetime(2026, 1, 1, 12, 0)" in row for row in added)
    assert read_table(spark, state, "run_log").count() == 1
    assert len(_rows(spark, state, "stories")) > len(before)


def test_logs_keep_their_history_over_tables_of_single_files(spark, small_dir, scratch):
    """A branch of tables that are single files: both days' rows are read with the old ones, the
    given tables don't change, and a second start of the chain adds nothing."""
    before = {name: _rows(spark, small_dir, name) for name in ("stories", "scan_log", "scan_queue")}
    for _ in range(2):
        run_days(spark, small_dir, scratch, archive=True)
        log = Counter(_rows(spark, scratch, "scan_log"))
        records = [r.records_scanned for r in read_table(spark, scratch, "run_log").collect()]
        assert len(records) == 2 and sum(records) == log.total() - len(before["scan_log"])
        assert not Counter(before["scan_log"]) - log
        assert read_table(spark, scratch, "archive_log").count() == 2
    assert before == {name: _rows(spark, small_dir, name) for name in before}
    health = source_health(spark, scratch).agg({"runs": "sum"}).first()[0]
    assert health == len(set(log))


def test_archive_after_two_scans_keeps_every_story_and_user_row(spark, small_dir):
    scanned = scan_job_tables(spark, small_dir).where("table_name = 'stories'").cache()
    ids = sorted(r.story_id for r in scanned.where("date_created = date_updated and date_created >= '2026-01-01 12:00:00' and up_votes = 0").collect())
    old = max(read_table(spark, small_dir, name).agg({"story_id": "max"}).first()[0] for name in ("stories", "stories_archive"))
    new = [i for i in ids if i > old]
    assert new == list(range(old + 1, old + 1 + len(new))) and new
    rows = archive_job_tables(spark, small_dir).cache()
    live, archived = (rows.where(f"table_name = '{name}'") for name in ("stories", "stories_archive"))
    assert live.where("date_updated < '2025-12-03'").count() == 0
    old_ids = read_table(spark, small_dir, "stories_archive").select("story_id").union(scanned.select("story_id"))
    assert old_ids.subtract(live.union(archived).select("story_id")).count() == 0
    users = rows.where("table_name in ('user_stories', 'user_stories_archive')").select("user_id", "story_id")
    assert read_table(spark, small_dir, "user_stories").subtract(users).count() == 0
    assert {r.archived_table for r in rows.where("table_name = 'archive_log'").collect()} == {"stories", "user_stories"}
