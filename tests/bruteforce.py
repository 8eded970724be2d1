"""A sequential, one-entry-at-a-time version of the scan and extraction jobs, written as a
plain loop over entries, then over links. It shares only the per-page HTML
helper with the library, so it checks the Spark jobs' joins, deduplication, ordering,
statistics and saving rules on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq

from storyloom.operators.extract import parse_article, parse_home

ROLES = (
    "main_page_container", "first_headline_container", "first_headline", "headline_container",
    "headline", "article_page_container", "article_title_container", "article_title",
    "article_author_container", "article_author", "article_body_container", "article_body",
)


def read(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def filled(v):
    return v is not None and v != ""


def selector(d):
    if d is None:
        return {"tag": None, "attrs": [], "value_kind": None, "typed": False}
    attrs = {}
    for k, v in (("class", d["class"]), ("id", d["element_id"]),
                 (d["extra_attribute_1_name"], d["extra_attribute_1_value"]),
                 (d["extra_attribute_2_name"], d["extra_attribute_2_value"])):
        if filled(k) and filled(v):
            attrs.pop(k, None)
            attrs[k] = v
    return {"tag": d["type"] if filled(d["type"]) else None, "attrs": list(attrs.items()), "value_kind": d["data_attribute_name"], "typed": d["type"] is not None}


def rules_by_source(tables_dir):
    defs = {d["parsing_tag_id"]: d for d in read(tables_dir, "tag_defs")}
    return {
        t["source_id"]: {r: selector(defs.get(t[f"{r}_id"])) for r in ROLES}
        for t in read(tables_dir, "source_tags")
    }


def fetch_key(url):
    if url is None:
        return None
    u = url.split("#", 1)[0]
    return u[:-1] if u.endswith("/") else u


def crawl_index(tables_dir):
    best, html = {}, {}
    for p in read(tables_dir, "crawl_pages"):
        k = fetch_key(p["url"])
        if k is not None and (k not in best or p["page_id"] > best[k]):
            best[k] = p["page_id"]
        html[p["page_id"]] = p["html"]
    return best, html


def fold(s):
    return None if s is None else re.sub(r"[^\x00-\x7f]", " ", s)


def finish(title, author, body, limit=200):
    snippet = body[: limit - 3] + "..." if body else body
    active = bool(title) and bool(body)
    return fold(title), fold(author if author is not None else ""), fold(snippet), active


def url_host(url):
    if url is None or "://" not in url:
        return None
    return re.split(r"[/?#]", url.split("://", 1)[1], maxsplit=1)[0].lower()


def source_host(base):
    if base is None:
        return None
    s = base[7:] if base.startswith("http://") else base[8:] if base.startswith("https://") else base
    s = s[:-1] if s.endswith("/") else s
    return s.split("/", 1)[0].lower()


def parsed_stories(tables_dir):
    """Every crawled page under every source whose host it carries and that has rules."""
    rules = rules_by_source(tables_dir)
    sources = [s for s in read(tables_dir, "news_sources") if s["source_id"] in rules]
    pages = {p["page_id"]: p for p in read(tables_dir, "crawl_pages")}
    out = []
    for p in pages.values():
        host = url_host(p["url"])
        for s in sources:
            if host is not None and source_host(s["base_url"]) == host:
                t, a, sn, act = finish(*parse_article(p["html"], rules[s["source_id"]]))
                out.append((p["page_id"], s["source_id"], fold(p["url"]), t, a, sn, act))
    return out


def due_entries(tables_dir, as_of, k=1000, source_id=None):
    today = as_of.date()
    srcs = {s["source_id"]: s for s in read(tables_dir, "news_sources")}
    out = []
    for q in read(tables_dir, "scan_queue"):
        count = q["scanned_today_count"]
        if q["last_scanned"] is not None and q["last_scanned"].date() < today:
            count = 0
        s = srcs.get(q["source_id"])
        if s is None or (s["active"] or "").upper() != "Y":
            continue
        if source_id is None:
            if count is None or q["daily_scan_frequency"] is None or not count < q["daily_scan_frequency"]:
                continue
        elif q["source_id"] != source_id:
            continue
        out.append(dict(q, scanned_today_count=count, base_url=s["base_url"], home_url=s["home_url"]))
    out.sort(key=lambda e: (e["last_scanned"] is not None, e["last_scanned"] or dt.datetime.min, e["scan_record_id"]))
    return out[:k]


def link_key(url):
    return url.split("/")[-1]


def jitter(story_id, seed=42):
    return int(hashlib.md5(f"{story_id}:{seed}".encode()).hexdigest()[:8], 16) % 50 + 1


def scan(tables_dir, as_of=dt.datetime(2026, 1, 1, 12), update=False, retry=False, limit=None, source_id=None):
    """Returns ``(stats, parsed)``: per entry ``(found, new, dead, errors)`` and the parsed
    links ``(scan_record_id, link_pos, source_id, url, title, author, snippet, active)``."""
    rules = rules_by_source(tables_dir)
    best, html = crawl_index(tables_dir)
    cutoff = dt.datetime.combine(as_of.date(), dt.time()) - dt.timedelta(days=25)
    history = {}
    for s in read(tables_dir, "stories"):
        if s["date_created"] > cutoff and (not retry or s["active"]):
            history.setdefault(s["source_id"], set()).add(link_key(s["url"]))
    stats, parsed = {}, []
    for e in due_entries(tables_dir, as_of, source_id=source_id):
        sid, rid = e["source_id"], e["scan_record_id"]
        home = best.get(fetch_key(e["home_url"]))
        if home is None:
            stats[rid] = (0, 0, 0, ">>page not found: " + (e["home_url"] or ""))
            continue
        hrefs = parse_home(html[home], rules[sid]) if sid in rules else []
        links = []
        for pos, h in enumerate(hrefs):
            if h is None:
                continue
            link = "http://" + h if h.startswith("www.") else h if h.startswith("http") else (e["base_url"] + h if e["base_url"] is not None else None)
            links.append((pos, link))
        found = len(links)
        new = []
        for pos, link in links:
            if link is None:
                continue
            if update:
                new.append((pos, link))
                continue
            url = link[:-1] if link.endswith("/") else link
            if link_key(url) not in history.get(sid, set()):
                new.append((pos, url))
        n_new = len(new)
        errors, dead = "", 0
        for pos, url in new if limit is None else new[:limit]:
            page = best.get(fetch_key(url))
            if page is None:
                errors += " >> page not found: " + url
                continue
            t, a, sn, act = finish(*parse_article(html[page], rules.get(sid, {})))
            dead += not act
            parsed.append((rid, pos, sid, fold(url), t, a, sn, act))
        stats[rid] = (found, n_new, dead, errors)
    return stats, parsed


def home_links(tables_dir):
    """``(source_id, link_pos, href)`` of every registered source with rules and a crawled
    home page."""
    rules = rules_by_source(tables_dir)
    best, html = crawl_index(tables_dir)
    out = []
    for s in read(tables_dir, "news_sources"):
        page = best.get(fetch_key(s["home_url"]))
        if s["source_id"] not in rules or page is None:
            continue
        for pos, h in enumerate(parse_home(html[page], rules[s["source_id"]])):
            out.append((s["source_id"], pos, h))
    return out


def absolute(href, base):
    if href.startswith("www."):
        return "http://" + href
    if href.startswith("http"):
        return href
    return None if base is None else base + href


def absolute_links(tables_dir):
    base = {s["source_id"]: s["base_url"] for s in read(tables_dir, "news_sources")}
    return [(sid, pos, absolute(h, base[sid])) for sid, pos, h in home_links(tables_dir) if h is not None]


def new_links(tables_dir, as_of=dt.datetime(2026, 1, 1, 12), limit=None):
    """``(scan_record_id, source_id, link_pos, url)`` after deduplication (and a limit)."""
    rules = rules_by_source(tables_dir)
    best, html = crawl_index(tables_dir)
    cutoff = dt.datetime.combine(as_of.date(), dt.time()) - dt.timedelta(days=25)
    history = {}
    for s in read(tables_dir, "stories"):
        if s["date_created"] > cutoff:
            history.setdefault(s["source_id"], set()).add(link_key(s["url"]))
    out = []
    for e in due_entries(tables_dir, as_of):
        sid = e["source_id"]
        home = best.get(fetch_key(e["home_url"]))
        if home is None or sid not in rules:
            continue
        kept = []
        for pos, h in enumerate(parse_home(html[home], rules[sid])):
            if h is None:
                continue
            link = absolute(h, e["base_url"])
            if link is None:
                continue
            url = link[:-1] if link.endswith("/") else link
            if link_key(url) not in history.get(sid, set()):
                kept.append((e["scan_record_id"], sid, pos, url))
        out += kept if limit is None else kept[:limit]
    return out
