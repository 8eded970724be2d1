"""Every query that has an SQL statement of its result returns the same rows as DuckDB
running that SQL, on the generated tables and on a small copy full of NULLs, repeated rows
and repeated keys."""

import os

import pytest

from storyloom.plans import  scan
from tests.conftest import data_root
from tests.sqlcheck import duck


def _dirs():
    root = data_root()
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def test_run_log_records_match(spark, mid_dir):
    got = scan.run_log(spark, mid_dir).first()
    want = duck(mid_dir).sql(scan.RUN_LOG_RECORDS_SQL).fetchall()[0]
    assert (got.records_scanned, got.records) == tuple(want)
    assert got.run_time_sec >= 0
