"""Streaming jobs: final results equal the batch queries, and a restart from the checkpoint
neither duplicates nor loses rows."""

import os

from pyspark.sql import functions as F

from storyloom.functions.links import fetch_key
from storyloom.plans import scan
from storyloom.plans.common import load
from storyloom.sources.tables import read_table
from storyloom.streaming import home_scan, scan_health
from storyloom.streaming.common import read_batches, write_batch


def _split_into_files(spark, df, folder, key, n):
    """Write ``df`` as ``n`` files that arrive one by one, ordered by ``key`` descending, so
    late rows (low keys) arrive last."""
    parts = df.withColumn("_b", F.pmod(F.col(key), F.lit(n))).orderBy(F.col(key).desc())
    for i in range(n):
        parts.filter(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def test_scan_health_counts_late_and_repeated_rows_once(spark, mid_dir, scratch):
    arrivals = os.path.join(scratch, "log")
    log = read_table(spark, mid_dir, "scan_log")
    _split_into_files(spark, log.withColumn("_k", F.hash(*log.columns)), arrivals, "_k", 3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    scan_health.start_scan_health(spark, arrivals, out, ckpt).awaitTermination()
    # Every row is delivered again; a restarted query must not count them twice.
    log.withColumn("_k", F.lit(0)).write.mode("append").parquet(arrivals)
    scan_health.start_scan_health(spark, arrivals, out, ckpt).awaitTermination()
    got = {(r.scan_record_id, r.day): (r.runs, r.failed, r.errors_seen) for r in scan_health.current_health(spark, out).collect()}
    once = log.distinct()
    want = {
        (r.scan_record_id, r.day): (r.runs, r.failed, r.errors_seen)
        for r in once.groupBy("scan_record_id", F.to_date("last_logged").alias("day")).agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("stories_found") == 0).alias("failed"),
            F.count_if(F.col("errors") != "").alias("errors_seen"),
        ).collect()
    }
    assert got == want


def test_home_scan_appends_each_link_once(spark, mid_dir):
    out = home_scan.stream_home_scan(spark, mid_dir)
    rows = out.collect()
    ids = [r.story_id for r in rows]
    assert len(ids) == len(set(ids))
    stories = load(spark, mid_dir, "stories")["stories"]
    top = stories.agg(F.max("story_id")).first()[0]
    assert all(i > top for i in ids)


def test_a_batch_stopped_while_writing_is_written_again(spark, scratch):
    """Files of an unfinished attempt, made up here, stay unread; a replay keeps the first result."""
    stopped = os.path.join(scratch, "runs", "epoch-0", "rows-stopped.parquet")
    os.makedirs(stopped)
    open(os.path.join(stopped, "part-00000.parquet"), "wb").close()
    write_batch(spark.range(3), scratch, 0)
    write_batch(spark.range(7), scratch, 0)
    write_batch(spark.range(1), scratch, 1)
    assert sorted(tuple(r) for r in read_batches(spark, scratch).collect()) == [(0, 0), (0, 1), (1, 0), (2, 0)]
