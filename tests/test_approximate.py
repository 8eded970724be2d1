"""Approximate aggregates stay within their stated error against exact results."""

import math

from pyspark.sql import functions as F

from storyloom.plans import reports
from storyloom.sources.tables import read_table


def test_readers_within_five_percent_and_exact_when_small(spark, mid_dir):
    got = {r.source_id: (r.joined_rows, r.readers) for r in reports.approx_source_readers(spark, mid_dir).collect()}
    us, st = read_table(spark, mid_dir, "user_stories"), read_table(spark, mid_dir, "stories")
    j = us.join(st.select("story_id", "source_id"), "story_id")
    exact = {r.source_id: (r.n, r.d) for r in j.groupBy("source_id").agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        if d < 100:
            assert got[k][1] == d
        else:
            assert abs(got[k][1] - d) <= 0.05 * d


def test_readers_on_a_large_made_up_group(spark):
    # Made-up user rows: one source with 300k distinct users, the rest tiny.
    df = spark.range(0, 600_000).select(
        F.when(F.col("id") < 590_000, F.lit(1)).otherwise(F.col("id") % 50 + 2).alias("g"),
        (F.col("id") % 300_000 * 7919).alias("u"),
    )
    est = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("u", 14)).alias("a"), F.countDistinct("u").alias("e"))
    for r in est.collect():
        assert abs(r.a - r.e) <= 0.05 * r.e


def test_quantiles_are_values_within_rank_tolerance(spark, mid_dir):
    got = {r.scan_record_id: r for r in reports.scan_time_quantiles(spark, mid_dir).collect()}
    log = read_table(spark, mid_dir, "scan_log").distinct().collect()
    by = {}
    for r in log:
        by.setdefault(r.scan_record_id, []).append(r.scan_time_ms)
    for k, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[k].runs == n
        for q, v in ((0.5, got[k].p50), (0.95, got[k].p95)):
            want_rank = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= tol
