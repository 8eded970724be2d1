"""A trial of the daily jobs: successive scans, then an archive run, over a branch of the tables.

Each run reads the tables that the one before it wrote. The given tables stay as they are; the
branch lies under the shared checkpoint folder. The chain can be stopped anywhere and started
again with the same folder: it goes on at the write where it stopped.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.plans.archive import run_archive
from storyloom.plans.common import SCAN_TABLES, load
from storyloom.plans.scan import run_scan
from storyloom.schemas import TABLES
from storyloom.session import checkpoint_root
from storyloom.settings import ArchiveSettings, ScanSettings
from storyloom.sources.runs import commits
from storyloom.sources.tables import branch_tables, read_tables

DAYS = ("2026-01-01 12:00:00", "2026-01-02 12:00:00")

SCAN_OUTPUTS = ("stories", "scan_queue", "scan_log", "run_log")
ARCHIVE_OUTPUTS = ("stories", "stories_archive", "user_stories", "user_stories_archive", "archive_log")


def run_days(spark: SparkSession, tables_dir: str, folder: str, days: tuple[str, ...] = DAYS, archive: bool = False) -> None:
    """Run a scan at each of ``days`` over a branch of ``tables_dir`` in ``folder``, then archive as
    of the last one if asked. Runs that ``folder`` has completed are not repeated."""
    if not commits(spark, folder):
        branch_tables(spark, tables_dir, folder, *SCAN_TABLES, "scan_log", "user_stories", "user_stories_archive")
    for day in days:
        run_scan(load(spark, folder, *SCAN_TABLES), folder, ScanSettings(as_of=day))
    if archive:
        run_archive(spark, folder, folder, ArchiveSettings(as_of=days[-1]))


def all_rows(spark: SparkSession, folder: str, names: tuple[str, ...], renamed: dict[str, str]) -> DataFrame:
    """The rows of several tables as one, each with its ``table_name``; a column that a table lacks
    is NULL. ``renamed`` gives columns another name."""
    tables = read_tables(spark, folder, *names)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [tables[name].withColumnsRenamed(renamed).select(F.lit(name).alias("table_name"), "*") for name in names],
    )


def _new_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/daily-{uuid.uuid4().hex[:12]}"


def _columns(*names: str) -> list[str]:
    return list(dict.fromkeys(f.name for name in names for f in TABLES[name].fields))


def scan_job_tables(spark: SparkSession, tables_dir: str, days: tuple[str, ...] = DAYS) -> DataFrame:
    """Every row of the tables that scans write, after a scan a day; measured times left out."""
    folder = _new_folder(spark)
    run_days(spark, tables_dir, folder, days)
    times = {"scan_time_ms", "run_time_sec"}
    return all_rows(spark, folder, SCAN_OUTPUTS, {}).select("table_name", *[c for c in _columns(*SCAN_OUTPUTS) if c not in times])


def archive_job_tables(spark: SparkSession, tables_dir: str, days: tuple[str, ...] = DAYS) -> DataFrame:
    """Every row of the tables that an archive run writes, after a scan a day and that run."""
    folder = _new_folder(spark)
    run_days(spark, tables_dir, folder, days, archive=True)
    rows = all_rows(spark, folder, ARCHIVE_OUTPUTS, {"table_name": "archived_table"})
    return rows.select("table_name", *[c if c != "table_name" else "archived_table" for c in _columns(*ARCHIVE_OUTPUTS)])
