"""Link operators: page lookup in the crawl, home-page links, cleaning, history and
deduplication.

The crawl is the big table. Lookups read only its ``(page_id, url)`` columns to find the page
for each requested key, and read ``html`` only for the pages chosen, so page text is never
shuffled except for pages that are parsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyloom.functions.dates import day_cutoff
from storyloom.functions.links import absolute_link, fetch_key, key_bucket, link_key, strip_one_slash
from storyloom.operators.extract import run_parser
from storyloom.session import broadcast_if

# Requested keys shipped to every scan task of the crawl in one lookup pass.
MAX_BROADCAST_KEYS = 2_000_000
# Lookup passes over the crawl before the joins fall back to shuffles.
MAX_LOOKUP_PASSES = 4


def folders_of(crawl_pages: DataFrame, keys: DataFrame) -> DataFrame:
    """The part of the crawl that can hold pages of the fetch keys in the column ``_fk``.

    A crawl clustered by key (see ``sources.crawl.cluster_crawl``) is cut down to their folders, so
    that the others are never opened; any other crawl is returned as it is.
    """
    if "key_bucket" not in crawl_pages.columns:
        return crawl_pages
    some = crawl_pages.select("key_bucket").first()
    if some is None:
        return crawl_pages
    wanted = keys.where("_fk is not null").select(key_bucket(F.col("_fk"), len(some[0]) - 1)).distinct().collect()
    return crawl_pages.where(F.col("key_bucket").isin([row[0] for row in wanted]))


def lookup_pages(
    requests: DataFrame,
    crawl_pages: DataFrame,
    url_col: str = "url",
    with_html: bool = True,
    keys_bound: int | None = None,
) -> DataFrame:
    """Attach to each request row the crawled page with the same fetch key: the highest
    ``page_id`` among pages whose URL, without fragment and one trailing slash, equals the
    requested URL's (case-sensitive). Adds ``page_id`` (and ``html``), NULL on a miss.

    The crawl is read narrowly: ``(page_id, url)`` to choose pages for the requested keys,
    then ``(page_id, html)`` for the chosen pages only, each filtered by broadcast keys where
    it is read, so page text is never shuffled whole. The keys are counted first, unless the
    caller gives a proven ``keys_bound`` (such as the run's link count). Keys beyond one
    broadcast are split by hash into up to ``MAX_LOOKUP_PASSES`` buckets, one pass over the
    crawl each; only beyond that do the joins fall back to shuffles.
    """
    req = requests.withColumn("_fk", fetch_key(F.col(url_col)))
    keys = req.select("_fk").filter(F.col("_fk").isNotNull()).distinct()
    crawl_pages = folders_of(crawl_pages, keys)
    if keys_bound is not None and keys_bound <= MAX_BROADCAST_KEYS:
        n_buckets = 1
    else:
        n_keys = keys.count()
        n_buckets = max(1, -(-n_keys // MAX_BROADCAST_KEYS))
    index = crawl_pages.select("page_id", fetch_key(F.col("url")).alias("_fk"))
    texts = crawl_pages.select("page_id", "html")
    if n_buckets > MAX_LOOKUP_PASSES:
        chosen = index.join(keys, "_fk", "left_semi").groupBy("_fk").agg(F.max("page_id").alias("page_id"))
        out = req.join(chosen, "_fk", "left").drop("_fk")
        if not with_html:
            return out
        html = texts.join(chosen.select("page_id"), "page_id", "left_semi").dropDuplicates(["page_id"])
        return out.join(html, "page_id", "left")
    chosen_parts, html_parts = [], []
    bucket = F.pmod(F.xxhash64("_fk"), F.lit(n_buckets))
    for b in range(n_buckets):
        kb = keys if n_buckets == 1 else keys.filter(bucket == b)
        # At most one page per key, so the chosen ids fit a broadcast as the keys do.
        part = F.broadcast(
            index.join(F.broadcast(kb), "_fk", "left_semi")
            .groupBy("_fk")
            .agg(F.max("page_id").alias("page_id"))
        )
        chosen_parts.append(part)
        html_parts.append(texts.join(part.select("page_id"), "page_id", "left_semi"))
    chosen = reduce(DataFrame.unionByName, chosen_parts)
    chosen = F.broadcast(chosen) if n_buckets == 1 else chosen
    out = req.join(chosen, "_fk", "left").drop("_fk")
    if not with_html:
        return out
    html = reduce(DataFrame.unionByName, html_parts).dropDuplicates(["page_id"])
    return out.join(html, "page_id", "left")


def page_texts(found: DataFrame, crawl_pages: DataFrame, rows_bound: int) -> DataFrame:
    """Attach ``html`` to rows whose ``page_id`` was found by their ``url``, such as those of a
    :func:`lookup_pages` without text. ``rows_bound`` is the most rows ``found`` can have: up to
    ``MAX_BROADCAST_KEYS`` their ids are broadcast, so that only chosen text is shuffled."""
    ids = found.select("page_id").filter(F.col("page_id").isNotNull()).distinct()
    crawl_pages = folders_of(crawl_pages, found.select(fetch_key(F.col("url")).alias("_fk")))
    chosen = crawl_pages.select("page_id", "html").join(
        broadcast_if(ids, rows_bound, MAX_BROADCAST_KEYS), "page_id", "left_semi"
    )
    return found.join(chosen.dropDuplicates(["page_id"]), "page_id", "left")


def page_lookup(news_sources: DataFrame, crawl_pages: DataFrame) -> DataFrame:
    """Each source's home page: ``(source_id, home_url, page_id, html, error)`` with
    ``error = 'page not found: <home_url>'`` when the crawl has no such page."""
    found = lookup_pages(news_sources.select("source_id", "home_url"), crawl_pages, "home_url")
    return found.select(
        "source_id",
        "home_url",
        "page_id",
        "html",
        F.when(
            F.col("page_id").isNull(),
            F.concat(F.lit("page not found: "), F.coalesce(F.col("home_url"), F.lit(""))),
        ).alias("error"),
    )


def home_links(home_pages: DataFrame) -> DataFrame:
    """Parse home pages into ordered links.

    ``home_pages`` carries ``html`` and ``rules`` plus key columns. One row per link:
    ``link_pos`` 0 is the lead link (always present, possibly NULL), then one per headline
    container in document order; repeated links are kept.
    """
    parsed = run_parser(home_pages, "home")
    keep = [c for c in parsed.columns if c not in ("links", "parse_error")]
    links = F.coalesce("links", F.array(F.lit(None).cast("string")))
    return parsed.select(*keep, F.posexplode(links).alias("link_pos", "href"))


def absolute_links(links: DataFrame) -> DataFrame:
    """Complete non-NULL hrefs against ``base_url``; adds ``link``."""
    return links.filter(F.col("href").isNotNull()).withColumn(
        "link", absolute_link(F.col("href"), F.col("base_url"))
    )


def with_link_key(links: DataFrame) -> DataFrame:
    """Adds ``url`` (the link less one trailing slash) and its ``link_key``."""
    return links.filter(F.col("link").isNotNull()).withColumn(
        "url", strip_one_slash(F.col("link"))
    ).withColumn("link_key", link_key(F.col("url")))


def recent_links(
    stories: DataFrame, as_of: str, stored_links_age: int = 25, retry_dead_links: bool = False
) -> DataFrame:
    """Distinct ``(source_id, link_key)`` of stories created after midnight of ``as_of``
    minus ``stored_links_age`` days (live ones only under ``retry_dead_links``). Stored URLs
    are not stripped, so one ending in ``/`` has the key ``''``."""
    cond = F.col("date_created") > day_cutoff(as_of, stored_links_age, "DAY")
    if retry_dead_links:
        cond = cond & F.col("active")
    return (
        stories.filter(cond)
        .select("source_id", link_key(F.col("url")).alias("link_key"))
        .distinct()
    )


def new_links(keyed: DataFrame, recent: DataFrame) -> DataFrame:
    """Drop links whose ``(source_id, link_key)`` the source stored recently; repeats within a
    page are kept. The join is on both columns, so a hot source spreads over many tasks."""
    return keyed.join(recent, ["source_id", "link_key"], "left_anti")


def link_limit(links: DataFrame, n: int | None, key: str = "scan_record_id") -> DataFrame:
    """The ``n`` links with the smallest ``link_pos`` of each entry; all rows when ``n`` is None."""
    if n is None:
        return links
    w = Window.partitionBy(key).orderBy("link_pos")
    return links.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def story_lookup(links: DataFrame, stories: DataFrame, url_col: str = "stored_url") -> DataFrame:
    """Flag links whose ``(source_id, <url_col>)`` is already stored, at any age. The stories
    table is first cut down to the pairs the links ask about, then made distinct."""
    asked = links.select("source_id", F.col(url_col)).distinct()
    stored = (
        stories.select("source_id", F.col("url").alias(url_col))
        .join(asked, ["source_id", url_col], "left_semi")
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    return links.join(stored, ["source_id", url_col], "left").withColumn(
        "is_stored", F.coalesce(F.col("is_stored"), F.lit(False))
    )
