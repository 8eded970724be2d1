"""Boundary cases on small tables built here. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from storyloom.operators import archive as A
from storyloom.operators import links as L
from storyloom.operators import queue as Q
from storyloom.plans.scan import ScanRun
from storyloom.schemas import (
    CRAWL_PAGES, NEWS_SOURCES, SCAN_QUEUE, SOURCE_TAGS, STORIES, TAG_DEFS,
)
from storyloom.settings import ScanSettings

AS_OF = "2026-01-01 12:00:00"
NOW = dt.datetime(2026, 1, 1, 12)


def story(story_id, url, created, updated=None, source_id=1, active=True):
    return (story_id, url, "t", "a", "s", source_id, active, created, updated or created, 0, 0, 0, 0, 0)


def test_history_cutoff_is_strict(spark):
    cutoff = dt.datetime(2025, 12, 7)
    rows = [story(1, "http://s.test/a", cutoff), story(2, "http://s.test/b", cutoff + dt.timedelta(microseconds=1))]
    got = {r.link_key for r in L.recent_links(spark.createDataFrame(rows, STORIES), AS_OF).collect()}
    assert got == {"b"}


def test_archive_cutoff_is_strict_and_null_never_expires(spark):
    cutoff = dt.datetime(2025, 12, 2)
    rows = [
        story(1, "u1", cutoff, cutoff),
        story(2, "u2", cutoff, cutoff - dt.timedelta(microseconds=1)),
        (3, "u3", "t", "a", "s", 1, True, cutoff, None, 0, 0, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, STORIES)
    assert [r.story_id for r in A.expired_stories(df, AS_OF).collect()] == [2]
    assert sorted(r.story_id for r in A.archive_purge_stories(df, AS_OF).collect()) == [1, 3]


def test_quota_applies_unless_the_source_is_named(spark):
    q = spark.createDataFrame([(10, 1, 3, 3, "success", NOW)], SCAN_QUEUE)
    s = spark.createDataFrame([(1, "S", "http://s.test", "http://s.test/", "y")], NEWS_SOURCES)
    reset = Q.quota_reset(q, AS_OF)
    assert Q.source_filter(reset, s).count() == 0
    assert Q.source_filter(reset, s, source_id=1).count() == 1
    yesterday = spark.createDataFrame([(10, 1, 3, 3, "success", NOW - dt.timedelta(days=1))], SCAN_QUEUE)
    assert Q.source_filter(Q.quota_reset(yesterday, AS_OF), s).count() == 1


def _site(spark, home_html, article_pages, stories=()):
    """One active source with a home page and article pages, rules as in the golden cases."""
    defs = [
        (1, "div", None, "main", None, None, None, None, None),
        (2, "div", "lead", None, None, None, None, None, None),
        (3, "a", None, None, "href", None, None, None, None),
        (4, "li", "story", None, None, None, None, None, None),
        (5, "a", None, None, "href", None, None, None, None),
        (6, "body", None, None, None, None, None, None, None),
        (7, "h1", None, None, "text", None, None, None, None),
        (8, "span", "byline", None, "text", None, None, None, None),
        (9, "p", None, None, "text", None, None, None, None),
    ]
    tags = [(1, 1, 2, 3, 4, 5, 6, None, 7, None, 8, None, 9)]
    pages = [(100, "http://s.test/", NOW, 200, home_html)] + [
        (101 + i, url, NOW, 200, html) for i, (url, html) in enumerate(article_pages)
    ]
    return {
        "news_sources": spark.createDataFrame([(1, "S", "http://s.test", "http://s.test/", "Y")], NEWS_SOURCES),
        "scan_queue": spark.createDataFrame([(10, 1, 3, 0, None, None)], SCAN_QUEUE),
        "tag_defs": spark.createDataFrame(defs, TAG_DEFS),
        "source_tags": spark.createDataFrame(tags, SOURCE_TAGS),
        "crawl_pages": spark.createDataFrame(pages, CRAWL_PAGES),
        "stories": spark.createDataFrame(list(stories), STORIES),
        "stories_archive": spark.createDataFrame([], STORIES),
    }


def test_home_page_without_links_is_an_error_with_no_messages(spark):
    run = ScanRun(_site(spark, '<div id="main"><p>nothing here</p></div>', []))
    st = run.status.collect()
    assert [(r.stories_found, r.errors, r.status) for r in st] == [(0, "", "error")]


def test_repeated_link_is_stored_twice_by_append_and_once_by_upsert(spark):
    home = (
        '<div id="main"><div class="lead"><a href="/x">x</a></div>'
        '<li class="story"><a href="/x">x</a></li><li class="story"><a href="/y/">y</a></li></div>'
    )
    articles = [("http://s.test/x", "<body><h1>T</h1><p>B</p></body>"), ("http://s.test/y", "<body><h1>U</h1></body>")]
    tables = _site(spark, home, articles)
    appended = ScanRun(tables).appended.collect()
    assert sorted(r.url for r in appended) == ["http://s.test/x", "http://s.test/x", "http://s.test/y"]
    assert {r.url: r.active for r in appended} == {"http://s.test/x": True, "http://s.test/y": False}
    assert len({r.story_id for r in appended}) == 3
    upserted = ScanRun(tables, ScanSettings(update_stories=True)).new_stories.collect()
    # Without the slash strip the second headline keeps its trailing slash.
    assert sorted((r.url, r.inserted) for r in upserted) == [("http://s.test/x", True), ("http://s.test/y/", True)]


def test_update_mode_updates_stored_rows_in_place(spark):
    home = '<div id="main"><div class="lead"><a href="/x">x</a></div></div>'
    old = [story(7, "http://s.test/x", NOW - dt.timedelta(days=2)), story(8, "http://s.test/x", NOW - dt.timedelta(days=3))]
    tables = _site(spark, home, [("http://s.test/x", "<body><h1>New</h1><p>Body</p></body>")], old)
    rows = ScanRun(tables, ScanSettings(update_stories=True)).new_stories.collect()
    assert sorted((r.story_id, r.title, r.inserted, r.date_updated) for r in rows) == [
        (7, "New", False, NOW), (8, "New", False, NOW),
    ]
    assert all(r.date_created < NOW for r in rows)


def test_missing_article_page_is_an_error_not_a_dead_link(spark):
    home = '<div id="main"><div class="lead"><a href="/gone">g</a></div></div>'
    run = ScanRun(_site(spark, home, []))
    s = run.stats.first()
    assert (s.stories_found, s.new_stories, s.dead_links) == (1, 1, 0)
    assert run.errors.first().errors == " >> page not found: http://s.test/gone"
    assert run.status.first().status == "unknown"
    assert run.appended.count() == 0


def test_recent_link_blocks_on_last_segment_only(spark):
    home = '<div id="main"><div class="lead"><a href="/b/index.html">x</a></div><li class="story"><a href="/c/">c</a></li></div>'
    seen = [story(5, "http://s.test/a/index.html", NOW - dt.timedelta(days=1))]
    run = ScanRun(_site(spark, home, [], seen))
    assert [r.url for r in run.new_links.orderBy("link_pos").collect()] == ["http://s.test/c"]
    assert run.new_links.filter(F.col("link_pos") == 0).count() == 0
