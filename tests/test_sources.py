"""Table sources and sinks: explicit schemas, JDBC round trip, crawl ingestion, request rows."""

import os


from storyloom.operators.queue import fetch_requests
from storyloom.schemas import STORIES
from storyloom.sources import crawl
from storyloom.sources.tables import read_jdbc, read_table, write_table


def test_read_applies_declared_schema(spark, mid_dir):
    df = read_table(spark, mid_dir, "stories")
    assert df.schema == STORIES


def test_jdbc_round_trip_through_embedded_derby(spark, mid_dir):
    url = "jdbc:derby:memory:storyloom_test;create=true"
    src = read_table(spark, mid_dir, "scan_queue")
    src.write.format("jdbc").option("url", url).option("dbtable", "SCAN_QUEUE").mode("overwrite").save()
    back = read_jdbc(spark, url, "scan_queue", dbtable="SCAN_QUEUE")
    assert back.schema == src.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_write_then_read_keeps_rows(spark, mid_dir, scratch):
    src = read_table(spark, mid_dir, "user_stories")
    write_table(src, scratch, "user_stories")
    back = read_table(spark, scratch, "user_stories")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_crawl_ingest_quarantines_with_reasons(spark, scratch):
    # Made-up crawl rows: a good page, a repeat of it, a non-http URL, blank and missing HTML.
    rows = [
        (1, "https://a.example/x#c", None, 200, "<p>x</p>"),
        (1, "https://a.example/x#c", None, 200, "<p>x</p>"),
        (2, "ftp://a.example/y", None, 200, "<p>y</p>"),
        (3, "HTTP://a.example/z/", None, 404, " \n\t "),
        (4, "http://a.example/w", None, 500, None),
        (5, "HTTPS://a.example/v/", None, 301, "moved"),
    ]
    raw = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, status int, html string")
    raw_path = os.path.join(scratch, "raw")
    raw.write.parquet(raw_path)
    paths = crawl.ingest_crawl(spark, raw_path, os.path.join(scratch, "out"))
    clean = {r.page_id: r.fetch_key for r in spark.read.parquet(paths["clean"]).collect()}
    assert clean == {1: "https://a.example/x", 5: "HTTPS://a.example/v"}
    reasons = {r.page_id: r.reason for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert reasons == {2: "url is not http(s)", 3: "empty html", 4: "empty html"}


def test_fetch_requests_headers(spark):
    due = spark.createDataFrame(
        [(1, "https://s.test/", "https://s.test/news/"), (2, None, "http://t.test/")],
        "scan_record_id long, base_url string, home_url string",
    )
    out = fetch_requests(due, (("Accept", "text/html"), ("Host", "x")), ("r1", "r2"), seed=7).collect()
    by = {r.scan_record_id: r for r in out}
    assert by[1].host == "s.test" and by[1].url == "https://s.test/news/"
    assert by[1].headers["Host"] == "s.test" and by[1].headers["Accept"] == "text/html"
    assert by[1].referer in ("r1", "r2") and by[1].headers["Referer"] == by[1].referer
    assert by[2].host is None and "Host" not in by[2].headers
    none = fetch_requests(due, (), ()).collect()
    assert all(r.referer is None and "Referer" not in r.headers for r in none)


def test_write_once_keeps_completed_output_and_refuses_partial(spark, scratch):
    from storyloom.sources.tables import write_once

    df = spark.range(5)
    target = os.path.join(scratch, "t")
    assert write_once(df, target) is True
    assert write_once(spark.range(7), target) is False
    assert spark.read.parquet(target).count() == 5
    # A folder left behind by a crash, without the completion marker.
    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    open(os.path.join(partial, "part-00000.parquet"), "wb").close()
    try:
        write_once(df, partial)
        raised = False
    except FileExistsError:
        raised = True
    assert raised


def test_collapse_copies_keeps_one_row_per_key_with_a_hot_group(spark):
    from storyloom.operators.extract import collapse_copies

    # Made-up pages: key 0 is delivered 500 times (a third of all rows), a few others twice.
    rows = [(0, "hot")] * 500 + [(k, f"p{k}") for k in range(1, 901)] + [(k, f"p{k}") for k in range(1, 101)]
    df = spark.createDataFrame(rows, "page_id long, html string").repartition(7)
    out = collapse_copies(df)
    got = sorted(map(tuple, out.collect()))
    assert got == [(0, "hot")] + [(k, f"p{k}") for k in range(1, 901)]
    assert sorted(map(tuple, collapse_copies(spark.createDataFrame([(1, "a")], "page_id long, html string")).collect())) == [(1, "a")]


def test_page_lookups_agree_across_broadcast_buckets_and_shuffles(spark, mid_dir, monkeypatch):
    from storyloom.operators import links as L
    from storyloom.plans import scan

    def run():
        return (
            sorted(map(tuple, scan.page_lookup(spark, mid_dir).collect()), key=str),
            sorted(map(tuple, scan.crawl_coverage(spark, mid_dir).collect())),
        )

    base = run()
    monkeypatch.setattr(L, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(L, "MAX_LOOKUP_PASSES", 1000)
    assert run() == base  # several lookup passes, one per bucket of keys
    monkeypatch.setattr(L, "MAX_LOOKUP_PASSES", 1)
    assert run() == base  # shuffle joins
