"""Reports over the scraper's tables: registry and history problems, per-source and per-user
counts, and scan health.

All are grouped aggregations with map-side partial aggregation. Where a key can be hot (one
site holds a large share of stories, one user a large share of user rows), the grouping key
includes a second column or the aggregate is partial-aggregated, so no task receives all of a
hot key's raw rows; list-valued outputs only collect the few rows of groups that repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyloom.functions.dates import ts_literal
from storyloom.functions.links import fetch_key, link_key, source_host, url_host
from storyloom.functions.links import site_host as _site_host
from storyloom.operators.queue import is_active
from storyloom.plans.common import load
from storyloom.schemas import STORY_COLUMNS


def site_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's base URL reduced to host and path."""
    s = load(spark, tables_dir, "news_sources")["news_sources"]
    return s.select("source_id", "base_url", _site_host(F.col("base_url")).alias("site_host"))


def duplicate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts registered under two or more source ids, with all and active ids."""
    s = load(spark, tables_dir, "news_sources")["news_sources"]
    keyed = s.select(
        source_host(F.col("base_url")).alias("host"), "source_id", is_active(F.col("active")).alias("on")
    ).filter(F.col("host").isNotNull())
    g = keyed.groupBy("host").agg(
        F.count("*").alias("n"),
        F.array_sort(F.collect_list("source_id")).alias("source_ids"),
        F.array_sort(F.collect_list(F.when(F.col("on"), F.col("source_id")))).alias("active_ids"),
    )
    return g.filter(F.col("n") >= 2).select("host", "source_ids", "active_ids")


def duplicate_story_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source_id, url)`` pairs stored more than once in the live table.

    Grouped on both columns, so a hot source spreads over many tasks; only the ids of
    repeated pairs are collected, after the count shows the pair repeats.
    """
    st = load(spark, tables_dir, "stories")["stories"]
    counts = st.groupBy("source_id", "url").agg(F.count("*").alias("n_rows"), F.min("date_created").alias("first_created"))
    dup = counts.filter(F.col("n_rows") >= 2)
    ids = st.select("source_id", "url", "story_id").join(dup.select("source_id", "url"), ["source_id", "url"], "left_semi")
    lists = ids.groupBy("source_id", "url").agg(F.array_sort(F.collect_list("story_id")).alias("story_ids"))
    return dup.join(lists, ["source_id", "url"]).select("source_id", "url", "n_rows", "story_ids", "first_created")


def link_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored link keys of one source shared by different URLs."""
    st = load(spark, tables_dir, "stories")["stories"]
    urls = st.select("source_id", "url").distinct().withColumn("link_key", link_key(F.col("url")))
    counts = urls.groupBy("source_id", "link_key").agg(F.count("*").alias("n_urls"))
    hit = counts.filter(F.col("n_urls") >= 2)
    lists = urls.join(hit.select("source_id", "link_key"), ["source_id", "link_key"], "left_semi").groupBy(
        "source_id", "link_key"
    ).agg(F.array_sort(F.collect_list("url")).alias("urls"))
    return hit.join(lists, ["source_id", "link_key"]).select("source_id", "link_key", "n_urls", "urls")


def _live_and_archived(spark, tables_dir) -> DataFrame:
    t = load(spark, tables_dir, "stories", "stories_archive")
    archived_only = t["stories_archive"].join(t["stories"].select("story_id"), "story_id", "left_anti")
    return t["stories"].select(STORY_COLUMNS).unionByName(archived_only.select(STORY_COLUMNS))


def daily_story_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories created per source and day, live and archived, each story once."""
    all_ = _live_and_archived(spark, tables_dir)
    return all_.groupBy("source_id", F.to_date("date_created").alias("day")).agg(
        F.count("*").alias("stories"), F.count_if(F.col("active")).alias("live")
    )


def user_story_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, rows pointing at live stories, archived stories and no story."""
    t = load(spark, tables_dir, "stories", "stories_archive", "user_stories")
    # story_id is the key of both story tables, so no distinct is needed before the joins.
    live = t["stories"].select("story_id", F.lit(1).alias("_l"))
    arch = t["stories_archive"].select("story_id", F.lit(1).alias("_a"))
    j = t["user_stories"].join(live, "story_id", "left").join(arch, "story_id", "left")
    is_live = F.col("_l").isNotNull()
    is_arch = ~is_live & F.col("_a").isNotNull()
    g = j.groupBy("user_id").agg(
        F.count("*").alias("total"),
        F.count_if(is_live).alias("live"),
        F.count_if(is_arch).alias("archived"),
    )
    dangling = F.col("total") - F.col("live") - F.col("archived")
    return g.select("user_id", "total", "live", "archived", dangling.alias("dangling"))


def approx_source_readers(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Per source, joined user rows (exact) and approximate distinct readers.

    Readers come from a DataSketches HLL sketch with ``2**lg_k`` buckets (relative standard
    error about 0.8% at the default), built partially on every partition and merged, so a hot
    source never gathers its user ids in one task. The sketch keeps small sets exactly, so
    small counts are exact.
    """
    t = load(spark, tables_dir, "stories", "user_stories")
    j = t["user_stories"].join(t["stories"].select("story_id", "source_id"), "story_id", "inner")
    return j.groupBy("source_id").agg(
        F.count("*").alias("joined_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("readers"),
    )


def _scan_log_once(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir, "scan_log")["scan_log"].distinct()


def scan_time_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per entry, run count and approximate median and 95th percentile of scan time."""
    g = _scan_log_once(spark, tables_dir).groupBy("scan_record_id").agg(
        F.count("*").alias("runs"),
        F.percentile_approx("scan_time_ms", [0.5, 0.95], accuracy).alias("q"),
    )
    return g.select("scan_record_id", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def source_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry, its scans by outcome, when it last ran, mean time and link totals."""
    log = _scan_log_once(spark, tables_dir)
    ok = F.col("stories_found") > 0
    clean = F.col("errors") == ""
    return log.groupBy("scan_record_id").agg(
        F.count("*").alias("runs"),
        F.count_if(ok & clean).alias("n_success"),
        F.count_if(ok & ~clean).alias("n_unknown"),
        F.count_if(~ok).alias("n_error"),
        F.max("last_logged").alias("last_logged"),
        F.avg("scan_time_ms").alias("mean_scan_time_ms"),
        F.sum("stories_found").cast("long").alias("found_total"),
        F.sum("new_stories").cast("long").alias("new_total"),
        F.sum("dead_links").cast("long").alias("dead_total"),
    )


def orphan_user_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user rows, live or archived, whose story exists in neither story table."""
    t = load(spark, tables_dir, "stories", "stories_archive", "user_stories", "user_stories_archive")
    ids = t["stories"].select("story_id").unionByName(t["stories_archive"].select("story_id"))
    def orphans(rows: DataFrame, live: bool) -> DataFrame:
        return rows.join(ids, "story_id", "left_anti").select(
            "user_id", "story_id", F.lit(live).alias("l"), F.lit(not live).alias("a")
        )

    live = orphans(t["user_stories"], True)
    arch = orphans(t["user_stories_archive"], False)
    return live.unionByName(arch).groupBy("user_id", "story_id").agg(
        F.bool_or("l").alias("in_live"), F.bool_or("a").alias("in_archive")
    )



def crawl_freshness(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01 12:00:00") -> DataFrame:
    """Per registered source, how fresh its part of the crawl is: crawled pages of its host,
    those fetched in the 24 hours up to ``as_of``, the latest fetch, and the latest fetch of its
    home page. A scan can only be as fresh as these pages.

    Reads only ``(page_id, url, fetched_at)`` of the crawl; repeated deliveries count once.
    The grouping is a partial aggregation, so a hot site's pages are counted where they are
    read.
    """
    t = load(spark, tables_dir, "news_sources", "crawl_pages")
    pages = (
        t["crawl_pages"].select("page_id", "url", "fetched_at").dropDuplicates(["page_id"])
        .withColumn("host", url_host(F.col("url")))
        .withColumn("_fk", fetch_key(F.col("url")))
    )
    srcs = t["news_sources"].select(
        "source_id", source_host(F.col("base_url")).alias("host"), fetch_key(F.col("home_url")).alias("home_fk")
    ).filter(F.col("host").isNotNull())
    now = ts_literal(as_of)
    recent = (F.col("fetched_at") > F.timestamp_add("DAY", F.lit(-1), now)) & (F.col("fetched_at") <= now)
    j = pages.join(srcs, "host", "inner")
    return j.groupBy("source_id").agg(
        F.count("*").alias("pages"),
        F.count_if(recent).alias("pages_24h"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("_fk") == F.col("home_fk"), F.col("fetched_at"))).alias("home_fetched_at"),
    )


def link_error_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue entry and host, how many link-level scan errors the scan log holds.

    Each logged error message (the ``' >> '``-separated parts of ``errors``; site-level
    failures, which start with ``'>>'``, are left out) is attributed to the host of the first
    URL in it, NULL when it has none. Links that keep failing on a foreign host (a CDN, a
    mail address glued to the site) point at selector rules that pick up the wrong anchors.
    Identical log rows count once.
    """
    log = load(spark, tables_dir, "scan_log")["scan_log"].distinct()
    msgs = log.select("scan_record_id", F.explode(F.split(F.col("errors"), " >> ")).alias("msg")).filter(
        (F.col("msg") != "") & ~F.col("msg").startswith(">>")
    )
    host = F.when(
        F.col("msg").rlike("https?://"),
        F.lower(F.regexp_extract(F.col("msg"), r"https?://([^/?#\s]*)", 1)),
    )
    return msgs.groupBy("scan_record_id", host.alias("host")).agg(F.count("*").alias("n_errors"))


def trending_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per day, the words in more live stories' titles than a day of the week before had on average:
    the ``n`` with the largest ``rise``, seven times the day's stories less those of that week.

    Words are shuffled as counts a day. A window holds one word's days, however common it is.
    """
    t = load(spark, tables_dir, "stories", "stories_archive")
    columns = ["story_id", "title", "active", "date_created"]
    archived = t["stories_archive"].join(t["stories"].select("story_id"), "story_id", "left_anti")
    stories = t["stories"].select(columns).union(archived.select(columns)).where("active")
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))
    counts = stories.select(F.to_date("date_created").alias("day"), F.explode(words).alias("word")).groupBy("day", "word").agg(
        F.count("*").alias("on_day")
    )
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    rising = (
        counts.withColumn("week_before", F.coalesce(F.sum("on_day").over(week), F.lit(0)))
        .withColumn("rise", 7 * F.col("on_day") - F.col("week_before"))
        .where("rise > 0")
    )
    best = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word"))
    return rising.withColumn("list_rank", best).where(F.col("list_rank") <= n).select("day", "list_rank", "word", "on_day", "week_before", "rise")


# -- the same results stated in DuckDB SQL, for the tests -----------------------------------

SITE_HOST_SQL = """SELECT source_id, base_url,
    regexp_replace(regexp_replace(base_url, '^(http://|https://)', ''), '/$', '') AS site_host
FROM news_sources"""

DUPLICATE_SOURCES_SQL = """WITH h AS (
    SELECT source_id, upper(active) = 'Y' AS on_,
        lower(split_part(regexp_replace(regexp_replace(base_url, '^(http://|https://)', ''), '/$', ''), '/', 1)) AS host
    FROM news_sources WHERE base_url IS NOT NULL
)
SELECT host, list_sort(list(source_id)) AS source_ids,
       list_sort(coalesce(list(source_id) FILTER (WHERE on_), [])) AS active_ids
FROM h GROUP BY host HAVING count(*) >= 2"""

DUPLICATE_STORY_URLS_SQL = """SELECT source_id, url, count(*) AS n_rows,
       list_sort(list(story_id)) AS story_ids, min(date_created) AS first_created
FROM stories GROUP BY source_id, url HAVING count(*) >= 2"""

LINK_KEY_COLLISIONS_SQL = """WITH u AS (
    SELECT DISTINCT source_id, url, regexp_extract(url, '[^/]*$') AS link_key FROM stories
)
SELECT source_id, link_key, count(*) AS n_urls, list_sort(list(url)) AS urls
FROM u GROUP BY source_id, link_key HAVING count(*) >= 2"""

DAILY_STORY_COUNTS_SQL = """WITH a AS (
    SELECT source_id, date_created, active FROM stories
    UNION ALL
    SELECT source_id, date_created, active FROM stories_archive
    WHERE story_id NOT IN (SELECT story_id FROM stories)
)
SELECT source_id, CAST(date_created AS DATE) AS day, count(*) AS stories,
       count(*) FILTER (WHERE active) AS live
FROM a GROUP BY source_id, CAST(date_created AS DATE)"""

USER_STORY_COUNTS_SQL = """WITH j AS (
    SELECT u.user_id,
        u.story_id IN (SELECT story_id FROM stories) AS is_live,
        u.story_id IN (SELECT story_id FROM stories_archive) AS is_arch
    FROM user_stories u
)
SELECT user_id, count(*) AS total, count(*) FILTER (WHERE is_live) AS live,
       count(*) FILTER (WHERE NOT is_live AND is_arch) AS archived,
       count(*) FILTER (WHERE NOT is_live AND NOT is_arch) AS dangling
FROM j GROUP BY user_id"""

SOURCE_HEALTH_SQL = """SELECT scan_record_id, count(*) AS runs,
    count(*) FILTER (WHERE stories_found > 0 AND errors = '') AS n_success,
    count(*) FILTER (WHERE stories_found > 0 AND errors <> '') AS n_unknown,
    count(*) FILTER (WHERE NOT (stories_found > 0)) AS n_error,
    max(last_logged) AS last_logged, avg(scan_time_ms) AS mean_scan_time_ms,
    CAST(sum(stories_found) AS BIGINT) AS found_total, CAST(sum(new_stories) AS BIGINT) AS new_total,
    CAST(sum(dead_links) AS BIGINT) AS dead_total
FROM (SELECT DISTINCT * FROM scan_log) GROUP BY scan_record_id"""

ORPHAN_USER_STORIES_SQL = """WITH ids AS (
    SELECT story_id FROM stories UNION SELECT story_id FROM stories_archive
), pairs AS (
    SELECT user_id, story_id, true AS l, false AS a FROM user_stories
    UNION ALL
    SELECT user_id, story_id, false, true FROM user_stories_archive
)
SELECT user_id, story_id, bool_or(l) AS in_live, bool_or(a) AS in_archive
FROM pairs WHERE story_id NOT IN (SELECT story_id FROM ids)
GROUP BY user_id, story_id"""

CRAWL_FRESHNESS_SQL = """WITH p AS (
    SELECT DISTINCT page_id, url, fetched_at FROM crawl_pages
), ph AS (
    SELECT *, CASE WHEN url LIKE '%://%' THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host,
        regexp_replace(split_part(url, '#', 1), '/$', '') AS fk
    FROM p
), s AS (
    SELECT source_id, regexp_replace(split_part(home_url, '#', 1), '/$', '') AS home_fk,
        lower(split_part(regexp_replace(regexp_replace(base_url, '^(http://|https://)', ''), '/$', ''), '/', 1)) AS host
    FROM news_sources WHERE base_url IS NOT NULL
)
SELECT s.source_id, count(*) AS pages,
    count(*) FILTER (WHERE fetched_at > TIMESTAMP '2025-12-31 12:00:00' AND fetched_at <= TIMESTAMP '2026-01-01 12:00:00')
        AS pages_24h,
    max(fetched_at) AS last_fetched_at,
    max(CASE WHEN ph.fk = s.home_fk THEN fetched_at END) AS home_fetched_at
FROM ph JOIN s ON s.host = ph.host
GROUP BY s.source_id"""

LINK_ERROR_HOSTS_SQL = """WITH l AS (SELECT DISTINCT * FROM scan_log),
m AS (SELECT scan_record_id, unnest(string_split(errors, ' >> ')) AS msg FROM l)
SELECT scan_record_id,
    CASE WHEN regexp_matches(msg, 'https?://')
         THEN lower(regexp_extract(msg, 'https?://([^/?#\\s]*)', 1)) END AS host,
    count(*) AS n_errors
FROM m WHERE msg <> '' AND NOT starts_with(msg, '>>')
GROUP BY ALL"""
