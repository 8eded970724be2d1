"""Golden values of the Column functions: links, text, dates and the ranking arithmetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from storyloom.functions import links as LF
from storyloom.functions import ranking as R
from storyloom.functions import text as T
from storyloom.functions.dates import day_cutoff


def test_link_rules(spark):
    rows = [(None,), ("/a/b/",), ("www.x.test/p?q=1",), ("httpd-news",), ("story",), ("//cdn.test/z",), ("",)]
    df = spark.createDataFrame(rows, "href string").withColumn("base_url", F.lit("http://s.test"))
    out = (
        df.filter(F.col("href").isNotNull())
        .withColumn("link", LF.absolute_link(F.col("href"), F.col("base_url")))
        .withColumn("url", LF.strip_one_slash(F.col("link")))
        .withColumn("key", LF.link_key(F.col("url")))
        .collect()
    )
    got = {r.href: (r.link, r.url, r.key) for r in out}
    assert got == {
        "/a/b/": ("http://s.test/a/b/", "http://s.test/a/b", "b"),
        "www.x.test/p?q=1": ("http://www.x.test/p?q=1", "http://www.x.test/p?q=1", "p?q=1"),
        "httpd-news": ("httpd-news", "httpd-news", "httpd-news"),
        "story": ("http://s.teststory", "http://s.teststory", "s.teststory"),
        "//cdn.test/z": ("http://s.test//cdn.test/z", "http://s.test//cdn.test/z", "z"),
        "": ("http://s.test", "http://s.test", "s.test"),
    }


def test_fetch_key_and_hosts(spark):
    df = spark.createDataFrame(
        [("https://S.test/news/",), ("http://a.test/x/#c",), ("https://a.test/p?q#f/",), (None,), ("x",)], "u string"
    )
    out = df.select(
        LF.site_host(F.col("u")).alias("sh"),
        LF.fetch_key(F.col("u")).alias("fk"),
        LF.url_host(F.col("u")).alias("uh"),
        LF.source_host(F.col("u")).alias("src"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("S.test/news", "https://S.test/news", "s.test", "s.test"),
        ("a.test/x/#c", "http://a.test/x", "a.test", "a.test"),
        ("a.test/p?q#f", "https://a.test/p?q", "a.test", "a.test"),
        (None, None, None, None),
        ("x", "x", None, "x"),
    ]


def test_snippet_and_fold(spark):
    df = spark.createDataFrame([("abcdefghij",), ("ab",), ("",), (None,), ("café!",), ("a🔥b",)], "b string")
    out = df.select(T.snippet(F.col("b"), 8).alias("s"), T.ascii_fold(F.col("b")).alias("f")).collect()
    assert [r.s for r in out] == ["abcde...", "ab...", "", None, "café!...", "a🔥b..."]
    assert [r.f for r in out] == ["abcdefghij", "ab", "", None, "caf !", "a b"]
    with pytest.raises(ValueError):
        T.snippet(F.col("b"), 2)


def test_liveness(spark):
    df = spark.createDataFrame([("t", "b"), (" ", "b"), (None, "b"), ("t", ""), ("", None)], "t string, b string")
    assert [r.a for r in df.select(T.is_live(F.col("t"), F.col("b")).alias("a")).collect()] == [
        True, True, False, False, False,
    ]


def test_vote_rating_exact(spark):
    df = spark.createDataFrame([(0, 0), (1, 2), (7, 93), (5, 0), (None, 1)], "u long, d long")
    got = [r.r for r in df.select(R.vote_rating(F.col("u"), F.col("d")).alias("r")).collect()]
    assert got == [0, 34, 7, 100, None]


def test_vote_rating_matches_exact_integers_on_a_grid(spark):
    df = spark.range(0, 201).toDF("u").crossJoin(spark.range(0, 201).toDF("d"))
    bad = df.select("u", "d", R.vote_rating(F.col("u"), F.col("d")).alias("r")).filter(
        F.col("r") != F.when(F.col("u") + F.col("d") == 0, 0).otherwise(
            F.expr("(100 * u + (u + d) - 1) div (u + d)")
        )
    )
    assert bad.count() == 0


def test_position_before_jitter(spark):
    rows = [(0, 0), (0, 100), (3600, 34), (86400, 7), (2592000, 50), (2595601, 50), (9999999, 0)]
    df = spark.createDataFrame(rows, "age long, rating long")
    clamped = F.least(F.greatest(F.col("age"), F.lit(-R.AGE_CLAMP_SECONDS)), F.lit(R.AGE_CLAMP_SECONDS))
    got = [r.p for r in df.select(R.story_position(clamped, F.col("rating"), F.lit(0)).alias("p")).collect()]
    assert got == [7200, 9600, 8005, 7123, 0, -11, -1189]


def test_jitter_and_age(spark):
    df = spark.createDataFrame([(7, datetime(2026, 1, 1, 11, 0, 0, 500000)), (8, None)], "story_id long, created timestamp_ntz")
    out = df.select(
        R.rank_jitter(F.col("story_id"), 42).alias("j"),
        R.age_seconds(F.col("created"), "2026-01-01 12:00:00").alias("age"),
    ).collect()
    assert out[0].j == 44 and out[0].age == 3599
    assert out[1].age is None
    all_j = spark.range(1, 5001).select(R.rank_jitter(F.col("id"), 42).alias("j")).agg(F.min("j"), F.max("j")).first()
    assert tuple(all_j) == (1, 50)


def test_alt_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(54000,), (-54000,), (53999,), (-53999,)], "n long")
    got = [r.x for r in df.select(R.round_half_away_div(F.col("n"), 108000).alias("x")).collect()]
    assert got == [1, -1, 0, 0]


def test_day_cutoff(spark):
    r = spark.range(1).select(
        day_cutoff("2026-01-01 12:00:00", 30).alias("d"), day_cutoff("2026-01-01 12:00:00", 1, "month").alias("m")
    ).first()
    assert r.d == datetime(2025, 12, 2) and r.m == datetime(2025, 12, 1)
