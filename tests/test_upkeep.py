"""The upkeep jobs and the scan order, compared with plain loops over the tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
import regex

from storyloom.operators import htmltree as ht
from storyloom.operators.extract import parse_article, read_article
from storyloom.plans import upkeep
from storyloom.plans.reports import trending_words
from storyloom.plans.scan import scan_priority, source_filter
from storyloom.schemas import STORY_COLUMNS
from storyloom.sources.tables import branch_tables
from tests import bruteforce as BF
from tests.conftest import data_root

NOW = dt.datetime(2026, 1, 1, 12)


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)


def test_merged_stories_and_their_readers(spark, tables_dir, scratch):
    groups = defaultdict(list)
    for story in BF.read(tables_dir, "stories"):
        groups[story["source_id"], story["url"]].append(story)
    want, into = {}, {}
    for rows in groups.values():
        best = min(rows, key=lambda s: (not s["active"], s["story_id"]))
        total = {v: sum(known) if (known := [s[v] for s in rows if s[v] is not None]) else None for v in ("up_votes", "down_votes")}
        want[best["story_id"]] = best | total | {"merged": len(rows)}
        into |= {s["story_id"]: best["story_id"] for s in rows}
    users = {(u["user_id"], into.get(u["story_id"], u["story_id"])) for u in BF.read(tables_dir, "user_stories")}
    readers = Counter(story for _, story in users)
    found = upkeep.merge_duplicate_stories(spark, tables_dir).collect()
    assert len(found) == len(want)
    for row in found:
        expected = want[row.story_id]
        assert row.asDict() == {c: expected[c] for c in STORY_COLUMNS} | {"merged": expected["merged"], "readers": readers[row.story_id]}

    branch_tables(spark, tables_dir, scratch, "stories", "user_stories")
    assert upkeep.run_merge_duplicates(spark, scratch, scratch).count() == sum(s["merged"] > 1 for s in want.values())
    assert upkeep.run_merge_duplicates(spark, scratch, scratch).count() == 0


def test_trending_words(spark, tables_dir):
    stories = {s["story_id"]: s for name in ("stories_archive", "stories") for s in BF.read(tables_dir, name)}
    counts = Counter()
    for story in stories.values():
        if story["active"]:
            found = {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", story["title"] or "")}
            counts.update((story["date_created"].date(), word) for word in found)
    days = defaultdict(list)
    for (day, word), n in counts.items():
        before = sum(counts[day - dt.timedelta(days=back), word] for back in range(1, 8))
        if 7 * n > before:
            days[day].append((before - 7 * n, word.encode(), word, n, before))
    want = {(day, i, word, n, before, -rise) for day, rows in days.items() for i, (rise, _, word, n, before) in enumerate(sorted(rows)[:20], 1)}
    assert {tuple(r) for r in trending_words(spark, tables_dir).collect()} == want


def test_rules_that_read_a_failing_site_best(spark, tables_dir):
    rules = BF.rules_by_source(tables_dir)
    hosts = {s["source_id"]: BF.source_host(s["base_url"]) for s in BF.read(tables_dir, "news_sources") if s["source_id"] in rules}
    pages = {p["page_id"]: p for p in BF.read(tables_dir, "crawl_pages")}

    def live(texts, by):
        return sum(bool(title) and bool(body) for title, _, body in (parse_article(text, by) for text in texts))

    want = set()
    for source, host in hosts.items():
        texts = [p["html"] for p in pages.values() if host is not None and BF.url_host(p["url"]) == host]
        now = live(texts, rules[source])
        if len(texts) > 2 * now:
            best = max((live(texts, by), -other) for other, by in rules.items())
            want.add((source, len(texts), now, *((-best[1], best[0]) if best[0] > now else (None, now))))
    assert {tuple(r) for r in upkeep.rule_repair(spark, tables_dir).collect()} == want


def test_a_page_is_as_before_once_changes_are_undone():
    html = "<main><p>a<b>x</b></p><h1>t</h1></main><main><h1>u</h1></main>"  # made up
    page = ht.parse(html)
    selector = lambda tag, typed=True: {"tag": tag, "attrs": [], "value_kind": "text", "typed": typed}
    rules = {"article_page_container": selector("main"), "article_title": selector("h1"), "article_author": selector("b"), "article_body": selector("p")}
    for _ in range(3):
        changes = []
        assert read_article(page, rules, changes) == ["t", "x", "a"]
        ht.restore(changes)
        assert ht.text_of(page) == "axtu"


def test_scan_order_by_expected_stories(spark, tables_dir):
    log = {tuple(r.items()) for r in BF.read(tables_dir, "scan_log")}
    history = defaultdict(list)
    for row in map(dict, log):
        if row["last_logged"] <= NOW:
            history[row["scan_record_id"]].append((row["last_logged"], row["new_stories"]))
    rated = []
    for entry in source_filter(spark, tables_dir).collect():
        times = sorted(history[entry.scan_record_id])
        rate = expected = None
        if times and times[0][0] < times[-1][0]:
            hours = lambda a, b: (b - a).total_seconds() / 3600
            rate = sum(new for at, new in times if at > times[0][0]) / hours(times[0][0], times[-1][0])
            expected = rate * hours(times[-1][0], NOW)
        rated.append((expected is not None, -(expected or 0), entry.scan_record_id, rate, expected))
    found = scan_priority(spark, tables_dir).orderBy("scan_order").collect()
    assert [r.scan_order for r in found] == list(range(1, len(rated) + 1))
    for row, (_, _, record, rate, expected) in zip(found, sorted(rated), strict=True):
        assert row.scan_record_id == record
        assert row.new_per_hour == (rate if rate is None else pytest.approx(rate))
        assert row.expected_new == (expected if expected is None else pytest.approx(expected))
