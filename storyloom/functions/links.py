"""Column functions for links and URLs.

Link rules are prefix tests and plain concatenation, not URL resolution: two URLs that a
browser would treat as equal can differ here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_slash(url: Column) -> Column:
    """Remove one trailing ``/`` (only one)."""
    return F.regexp_replace(url, r"/\z", "")


def absolute_link(href: Column, base_url: Column) -> Column:
    """Complete a headline link: ``www.`` gains ``http://``, ``http...`` stays, anything else is
    appended to the source's base URL as stored. Prefix tests are case-sensitive."""
    return (
        F.when(href.startswith("www."), F.concat(F.lit("http://"), href))
        .when(href.startswith("http"), href)
        .otherwise(F.concat(base_url, href))
    )


def link_key(url: Column) -> Column:
    """The text after the last ``/``; a URL without ``/`` is its own key."""
    return F.substring_index(url, "/", -1)


def fetch_key(url: Column) -> Column:
    """Key that matches a link to a crawled page: the URL without its first ``#`` and what
    follows, then without one trailing ``/``."""
    return strip_one_slash(F.substring_index(url, "#", 1))


def key_bucket(key: Column, digits: int) -> Column:
    """The folder of a clustered crawl in which the page of a fetch key lies: one of ``16**digits``,
    over which keys spread evenly. It starts with a letter, so that it is never read as a number."""
    return F.concat(F.lit("k"), F.substring(F.md5(key), 1, digits))


def site_host(base_url: Column) -> Column:
    """Strip a leading ``http://`` or else ``https://`` and one trailing ``/``; keep any path."""
    return strip_one_slash(F.regexp_replace(base_url, r"^(http://|https://)", ""))


def source_host(base_url: Column) -> Column:
    """Lower-cased host of a source: its site host cut at the first ``/``."""
    return F.lower(F.substring_index(site_host(base_url), "/", 1))


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: the text between ``://`` and the next ``/``, ``?`` or ``#``.
    NULL when the URL has no ``://``."""
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    )
