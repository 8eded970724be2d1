"""Properties: the parser never fails on random markup, and the link and text Column
functions agree with plain-Python statements of the same rules on random strings. The
strings are made up by the test generator; much of the markup is deliberately broken."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storyloom.functions import links as LF
from storyloom.functions import text as T
from storyloom.operators import htmltree as ht
from storyloom.operators.extract import parse_article, parse_home, parse_scope

TAGS = ["div", "p", "a", "li", "h1", "span", "script", "style", "br", "article", "section", "b"]
piece = st.one_of(
    st.sampled_from(TAGS).map(lambda t: f"<{t}>"),
    st.sampled_from(TAGS).map(lambda t: f"</{t}>"),
    st.sampled_from(TAGS).map(lambda t: f'<{t} class="x y" href="/k">'),
    st.sampled_from(["<!-- c -->", "<!DOCTYPE html>", "&amp;", "&quot;", "&#x41;", "<", ">", "&", "<<>>", "</", "<a href="]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
)
markup = st.lists(piece, max_size=60).map("".join)

RULES = {
    "main_page_container": {"tag": "div", "attrs": [], "value_kind": None},
    "first_headline_container": {"tag": "li", "attrs": [], "value_kind": None},
    "first_headline": {"tag": "a", "attrs": [], "value_kind": "href"},
    "headline_container": {"tag": None, "attrs": [("class", "x")], "value_kind": None},
    "headline": {"tag": None, "attrs": [], "value_kind": "text"},
    "article_page_container": {"tag": None, "attrs": [], "value_kind": None},
    "article_title": {"tag": "h1", "attrs": [], "value_kind": "string"},
    "article_author": {"tag": "span", "attrs": [("class", "y")], "value_kind": "text"},
    "article_body_container": {"tag": "article", "attrs": [], "value_kind": None, "typed": True},
    "article_body": {"tag": "p", "attrs": [], "value_kind": "text"},
}


@settings(max_examples=300, deadline=None)
@given(markup)
def test_parsers_never_fail_and_return_text_or_none(html):
    for out in (parse_article(html, RULES), parse_home(html, RULES)):
        assert all(v is None or isinstance(v, str) for v in out)
    n, text = parse_scope(html, RULES)
    assert n >= 0 and isinstance(text, str)
    # Reading removes nodes but never adds text: every value is drawn from the page's text
    # or attributes, so the whole-page text bounds the text values.
    whole = ht.text_of(ht.parse(html))
    assert len(parse_article(html, RULES)[2] or "") <= len(whole)


def py_absolute(href, base):
    if href.startswith("www."):
        return "http://" + href
    if href.startswith("http"):
        return href
    return None if base is None else base + href


def py_strip(u):
    return u[:-1] if u.endswith("/") else u


def py_site_host(b):
    s = b[7:] if b.startswith("http://") else b[8:] if b.startswith("https://") else b
    return py_strip(s)


def py_fold(s):
    return re.sub(r"[^\x00-\x7f]", " ", s)


def py_snippet(s, limit):
    return s[: limit - 3] + "..." if s else s


url_text = st.text(alphabet=st.sampled_from(list("ab/:.#?w=hpst-") + ["é", "🔥", "\n"]), max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(url_text, st.one_of(st.none(), url_text)), min_size=1, max_size=300))
def test_link_and_text_functions_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "href string, base string")
    out = df.select(
        "href",
        "base",
        LF.absolute_link(F.col("href"), F.col("base")).alias("abs"),
        LF.strip_one_slash(F.col("href")).alias("strip"),
        LF.link_key(F.col("href")).alias("key"),
        LF.fetch_key(F.col("href")).alias("fk"),
        LF.site_host(F.col("href")).alias("sh"),
        T.ascii_fold(F.col("href")).alias("fold"),
        T.snippet(F.col("href"), 8).alias("snip"),
    ).collect()
    for r in out:
        h = r.href
        assert r.abs == py_absolute(h, r.base)
        assert r.strip == py_strip(h)
        assert r.key == h.split("/")[-1]
        assert r.fk == py_strip(h.split("#", 1)[0])
        assert r.sh == py_site_host(h)
        assert r.fold == py_fold(h) and len(r.fold) == len(h)
        assert r.snip == py_snippet(h, 8)
