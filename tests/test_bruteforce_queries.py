"""Queries without an SQL statement of their result against the sequential version, on the generated tables and
on the copy with NULLs, repeated rows and repeated keys."""

import os
from collections import Counter

import pytest
from storyloom.plans import scan
from tests import bruteforce as BF
from tests.conftest import data_root


def _dirs():
    return [os.path.join(data_root(), "sf0.01"), os.path.join(data_root(), "odd")]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=_dirs(), ids=["sf0.01", "odd"])
def tables_dir(request):
    return request.param


def test_home_links_family(spark, tables_dir):
    want = BF.home_links(tables_dir)
    assert rows(scan.home_links(spark, tables_dir)) == Counter(want)
    assert rows(scan.first_headline(spark, tables_dir)) == Counter((s, h) for s, p, h in want if p == 0)
    assert rows(scan.headline_links(spark, tables_dir)) == Counter(w for w in want if w[1] >= 1)
    absl = BF.absolute_links(tables_dir)
    assert rows(scan.absolute_links(spark, tables_dir)) == Counter(absl)
    keyed = [
        (s, p, link[:-1] if link.endswith("/") else link) for s, p, link in absl if link is not None
    ]
    assert rows(scan.link_key(spark, tables_dir)) == Counter((s, p, u, BF.link_key(u)) for s, p, u in keyed)


def test_new_links_limit_and_lookup(spark, tables_dir):
    want = BF.new_links(tables_dir)
    assert rows(scan.new_links(spark, tables_dir)) == Counter(want)
    assert rows(scan.link_limit(spark, tables_dir)) == Counter(BF.new_links(tables_dir, limit=5))
    stored = {(s["source_id"], s["url"]) for s in BF.read(tables_dir, "stories")}
    lookup = Counter(
        (rid, pos, BF.fold(url), (sid, BF.fold(url)) in stored) for rid, sid, pos, url in want
    )
    assert rows(scan.story_lookup(spark, tables_dir)) == lookup


def test_crawl_coverage(spark, tables_dir):
    best, _ = BF.crawl_index(tables_dir)
    per = {}
    for sid, _pos, link in BF.absolute_links(tables_dir):
        url = None if link is None else (link[:-1] if link.endswith("/") else link)
        found = url is not None and BF.fetch_key(url) in best
        n, f = per.get(sid, (0, 0))
        per[sid] = (n + 1, f + found)
    want = Counter((sid, n, f, n - f, f / n) for sid, (n, f) in per.items())
    assert rows(scan.crawl_coverage(spark, tables_dir)) == want


def test_queue_advance(spark, tables_dir):
    import datetime as dt

    stats, _ = BF.scan(tables_dir)
    as_of = dt.datetime(2026, 1, 1, 12)
    want = []
    for q in BF.read(tables_dir, "scan_queue"):
        count = q["scanned_today_count"]
        if q["last_scanned"] is not None and q["last_scanned"].date() < as_of.date():
            count = 0
        result, last = q["last_scan_result"], q["last_scanned"]
        if q["scan_record_id"] in stats:
            found, _, _, err = stats[q["scan_record_id"]]
            count = None if count is None else count + 1
            result = "error" if found == 0 else "success" if err == "" else "unknown"
            last = as_of
        want.append((q["scan_record_id"], q["source_id"], q["daily_scan_frequency"], count, result, last))
    assert rows(scan.queue_advance(spark, tables_dir)) == Counter(want)


def _pairs(tables_dir):
    rules = BF.rules_by_source(tables_dir)
    sources = [s for s in BF.read(tables_dir, "news_sources") if s["source_id"] in rules]
    pages = {p["page_id"]: p for p in BF.read(tables_dir, "crawl_pages")}
    for p in pages.values():
        host = BF.url_host(p["url"])
        for s in sources:
            if host is not None and BF.source_host(s["base_url"]) == host:
                yield p, s, rules[s["source_id"]]
