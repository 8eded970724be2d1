"""The scan job: from queue, rules, crawl and story history to new stories, the queue's next
state and the run's logs, for all due sources at once.

The whole run, every due source and every link, is one DataFrame graph. Its shape at scale:

* the run's entries are a top-``k`` of the queue, so everything keyed by entry is bounded by
  ``k`` and may be broadcast;
* home pages and article pages are looked up in the crawl by key, reading page text only for
  the pages chosen;
* each link's page is parsed in Python workers, the rows meeting their page text in a join
  on ``page_id``, so parsing is spread by page, never by source, and a hot site does not land
  in one task;
* history deduplication is an anti-join on ``(source_id, link_key)``, which spreads a hot
  source's history over many tasks.
"""

from __future__ import annotations

import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.functions.dates import ts_literal
from storyloom.functions.links import link_key as key_of_link
from storyloom.functions.links import strip_one_slash
from storyloom.functions.text import ascii_fold
from storyloom.operators import links as L
from storyloom.operators import queue as Q
from storyloom.operators import stories as S
from storyloom.operators.extract import rules_by_source, run_parser
from storyloom.operators.ranking import rerank
from storyloom.operators.stories import finish_story_fields
from storyloom.plans.common import SCAN_TABLES, load
from storyloom.settings import RankSettings, ScanSettings
from storyloom.session import broadcast_if, materialize
from storyloom.sources.runs import begin_run, complete_run
from storyloom.sources.tables import append_run_rows, write_table


def source_absolute_links(home_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse found home pages under their source's rules and complete the links.

    ``home_pages`` holds ``(source_id, base_url, page_id, html)``; ``rules`` holds
    ``(source_id, rules)``, a bounded per-source table that is broadcast.
    """
    found = home_pages.filter(F.col("page_id").isNotNull())
    with_rules = found.join(F.broadcast(rules), "source_id", "inner").select(
        "source_id", "base_url", "html", "rules"
    )
    raw = L.home_links(with_rules)
    return L.absolute_links(raw).select("source_id", "link_pos", "href", "link")


class ScanRun:
    """Every table a scan run reads or produces, built lazily as DataFrames.

    ``tables`` maps table names to DataFrames read under their declared schemas.
    """

    def __init__(self, tables: dict[str, DataFrame], settings: ScanSettings = ScanSettings()):
        self.t = tables
        self.s = settings

    # -- choosing the entries -------------------------------------------------------------

    @cached_property
    def queue_after_reset(self) -> DataFrame:
        return Q.quota_reset(self.t["scan_queue"], self.s.as_of)

    @cached_property
    def eligible(self) -> DataFrame:
        return Q.source_filter(self.queue_after_reset, self.t["news_sources"], self.s.source_id)

    @cached_property
    def due(self) -> DataFrame:
        return Q.due_sources(self.eligible, self.s.scan_record_limit)

    @cached_property
    def due_small(self) -> DataFrame:
        """The run's entries, at most ``k`` rows, broadcast to every join that needs them."""
        return F.broadcast(self.due)

    @cached_property
    def due_source_ids(self) -> DataFrame:
        return F.broadcast(self.due.select("source_id", "base_url", "home_url").distinct())

    # -- home pages and their links -------------------------------------------------------

    @cached_property
    def home_pages(self) -> DataFrame:
        """``(source_id, base_url, home_url, page_id, html)`` of the due sources."""
        return L.lookup_pages(
            self.due_source_ids, self.t["crawl_pages"], "home_url", keys_bound=self.s.scan_record_limit
        )

    @cached_property
    def rules(self) -> DataFrame:
        due_ids = self.due_source_ids.select("source_id")
        tags = self.t["source_tags"].join(due_ids, "source_id", "left_semi")
        return rules_by_source(tags, self.t["tag_defs"])

    @cached_property
    def absolute_links(self) -> DataFrame:
        """Completed links of each due source's home page, NULL hrefs dropped:
        ``(source_id, link_pos, href, link)``. No row for a source whose page is missing.
        Computed once: the home-page parse feeds the statistics, the links and the stories."""
        out, self.n_links = materialize(source_absolute_links(self.home_pages, self.rules))
        return out

    @cached_property
    def source_links(self) -> DataFrame:
        """``(source_id, link_pos, href, link, url, link_key)``: slash-stripped and keyed."""
        return L.with_link_key(self.absolute_links)

    @cached_property
    def entry_links(self) -> DataFrame:
        """Links of each due entry: ``(scan_record_id, queue_order, source_id, link_pos,
        link, url, link_key)``. Entries of one source share its links."""
        entries = self.due_small.select("scan_record_id", "queue_order", "source_id")
        return self.source_links.join(entries, "source_id", "inner")

    @cached_property
    def recent(self) -> DataFrame:
        """History keys that can block one of this run's links.

        The history is first cut down to the ``(source_id, link_key)`` pairs the run's links
        carry: those pairs are at most the run's link count, known from the home-page parse,
        and are broadcast when they fit, so the stories table is filtered where it is read and
        only matching rows are made distinct.
        """
        cand = self.source_links.select("source_id", "link_key").distinct()
        cand = broadcast_if(cand, self.n_links, L.MAX_BROADCAST_KEYS)
        hist = self.t["stories"].withColumn("link_key", key_of_link(F.col("url"))).join(
            cand, ["source_id", "link_key"], "left_semi"
        )
        return L.recent_links(hist, self.s.as_of, self.s.stored_links_age, self.s.retry_dead_links)

    @cached_property
    def new_links(self) -> DataFrame:
        """``(scan_record_id, queue_order, source_id, link_pos, url)`` after deduplication.
        With ``update_stories`` nothing is dropped and ``url`` is the unstripped link.
        Computed once, as the statistics, the page lookups and the stories all start from it
        and the history it is checked against is the largest input of the run."""
        if self.s.update_stories:
            out = self.entry_links.withColumn("url", F.col("link"))
        else:
            out = L.new_links(self.entry_links, self.recent)
        rows, self.n_new = materialize(
            out.select("scan_record_id", "queue_order", "source_id", "link_pos", "url")
        )
        return rows

    @cached_property
    def limited_links(self) -> DataFrame:
        return L.link_limit(self.new_links, self.s.link_limit)

    # -- article pages --------------------------------------------------------------------

    @cached_property
    def link_pages(self) -> DataFrame:
        """Each limited link with the id of its crawled page, NULL when the crawl has none:
        ``(scan_record_id, queue_order, source_id, link_pos, url, page_id)``. Reads no page
        text. Computed once: errors, requests and the article parse start from it."""
        links = self.limited_links
        looked = L.lookup_pages(links, self.t["crawl_pages"], "url", with_html=False, keys_bound=self.n_new)
        out, _ = materialize(
            looked.select("scan_record_id", "queue_order", "source_id", "link_pos", "url", "page_id")
        )
        return out

    @cached_property
    def article_outcomes(self) -> DataFrame:
        """One row per limited link whose page was found, with its story fields parsed under the
        source's rules: ``(scan_record_id, queue_order, source_id, link_pos, link_url, url, title,
        author, snippet, active, parse_error)``. ``link_url`` is the link as requested, ``url``
        its stored form, folded like the other text.

        Page text is read only for the chosen pages and meets the links in a join on
        ``page_id``, so parsing is spread by page, not by source. Computed once: statistics
        and stories both read it.
        """
        found = self.link_pages.filter(F.col("page_id").isNotNull())
        with_text = L.page_texts(found, self.t["crawl_pages"], self.n_new)
        empty = F.create_map().cast(self.rules.schema["rules"].dataType)
        todo = with_text.join(F.broadcast(self.rules), "source_id", "left").withColumn(
            "rules", F.coalesce("rules", empty)
        )
        parsed = run_parser(
            todo.select("scan_record_id", "queue_order", "source_id", "link_pos", "url", "html", "rules"),
            "article",
        ).withColumn("link_url", F.col("url"))
        fields = finish_story_fields(parsed, self.s.snippet_char_limit, self.s.ascii_only)
        out, _ = materialize(
            fields.select(
                "scan_record_id", "queue_order", "source_id", "link_pos", "link_url", "url", "title",
                "author", "snippet", "active", "parse_error",
            )
        )
        return out

    @cached_property
    def parsed_links(self) -> DataFrame:
        """The links that become stories: those whose page could be parsed, dead ones included."""
        return self.article_outcomes.filter(F.col("parse_error").isNull()).drop("link_url", "parse_error")

    @cached_property
    def article_requests(self) -> DataFrame:
        """What an outside crawler is still to fetch: each entry's distinct links without a
        crawled page, with the headers of the entry's own home-page request:
        ``(scan_record_id, link_pos, url, host, referer, headers)``."""
        entries = Q.fetch_requests(self.due, self.s.http_headers, self.s.referers, self.s.seed).drop("url")
        missing = (
            self.link_pages.filter(F.col("page_id").isNull())
            .groupBy("scan_record_id", "url")
            .agg(F.min("link_pos").cast("int").alias("link_pos"))
        )
        return missing.join(F.broadcast(entries), "scan_record_id").select(
            "scan_record_id", "link_pos", "url", "host", "referer", "headers"
        )

    # -- statistics -------------------------------------------------------------------------

    @cached_property
    def found_per_source(self) -> DataFrame:
        """``(source_id, stories_found)`` of the sources whose home page has links."""
        return self.absolute_links.groupBy("source_id").agg(F.count("*").alias("stories_found"))

    @cached_property
    def stats(self) -> DataFrame:
        """``(scan_record_id, stories_found, new_stories, dead_links)``, zeros included."""
        new = self.new_links.groupBy("scan_record_id").agg(F.count("*").alias("new_stories"))
        dead = self.parsed_links.groupBy("scan_record_id").agg(
            F.count_if(~F.col("active")).alias("dead_links")
        )
        return (
            self.due_small.select("scan_record_id", "source_id", "queue_order")
            .join(self.found_per_source, "source_id", "left")
            .join(new, "scan_record_id", "left")
            .join(dead, "scan_record_id", "left")
            .select(
                "scan_record_id",
                "queue_order",
                F.coalesce("stories_found", F.lit(0)).cast("long").alias("stories_found"),
                F.coalesce("new_stories", F.lit(0)).cast("long").alias("new_stories"),
                F.coalesce("dead_links", F.lit(0)).cast("long").alias("dead_links"),
            )
        )

    @cached_property
    def missing_links(self) -> DataFrame:
        """``(scan_record_id, link_pos, message)`` of the links without a crawled page."""
        message = F.concat(F.lit(" >> page not found: "), F.col("url")).alias("message")
        return self.link_pages.filter(F.col("page_id").isNull()).select("scan_record_id", "link_pos", message)

    @cached_property
    def errors(self) -> DataFrame:
        """``(scan_record_id, errors)`` as far as fetching goes; no article is parsed for it."""
        return self._errors(self.missing_links)

    @cached_property
    def logged_errors(self) -> DataFrame:
        """``errors`` with the articles that the parser could not read, as the job logs them."""
        message = F.concat(F.lit(" >> "), F.col("parse_error"), F.lit(": "), F.col("link_url")).alias("message")
        unread = self.article_outcomes.filter(F.col("parse_error").isNotNull())
        return self._errors(self.missing_links.unionByName(unread.select("scan_record_id", "link_pos", message)))

    def _errors(self, failed_links: DataFrame) -> DataFrame:
        """``(scan_record_id, errors)``: the site-level message when the home page is missing,
        else the link-level messages joined in link order ('' when none)."""
        home = self.home_pages.select(
            "source_id", F.col("page_id").isNull().alias("home_missing"), "home_url"
        )
        failed = failed_links.groupBy("scan_record_id").agg(
            F.array_sort(F.collect_list(F.struct("link_pos", "message"))).alias("_failed")
        )
        link_msgs = F.array_join(F.col("_failed.message"), "")
        return (
            self.due_small.select("scan_record_id", "source_id", "home_url")
            .join(home.drop("home_url"), "source_id", "left")
            .join(failed, "scan_record_id", "left")
            .select(
                "scan_record_id",
                F.when(
                    F.col("home_missing"),
                    F.concat(F.lit(">>page not found: "), F.coalesce("home_url", F.lit(""))),
                )
                .otherwise(F.coalesce(link_msgs, F.lit("")))
                .alias("errors"),
            )
        )

    @cached_property
    def status(self) -> DataFrame:
        """``(scan_record_id, stories_found, errors, status)``; no article is parsed for it."""
        return self._status(self.errors)

    def _status(self, errors: DataFrame) -> DataFrame:
        j = (
            self.due_small.select("scan_record_id", "source_id")
            .join(self.found_per_source, "source_id", "left")
            .join(errors, "scan_record_id")
            .withColumn("stories_found", F.coalesce("stories_found", F.lit(0)).cast("long"))
        )
        status = (
            F.when((F.col("stories_found") > 0) & (F.col("errors") == ""), "success")
            .when(F.col("stories_found") > 0, "unknown")
            .otherwise("error")
        )
        return j.select("scan_record_id", "stories_found", "errors", status.alias("status"))

    def scan_log_rows(self, scan_time_ms: float = 0.0) -> DataFrame:
        return self.stats.join(self.logged_errors, "scan_record_id").select(
            "scan_record_id",
            "stories_found",
            "new_stories",
            "dead_links",
            F.lit(float(scan_time_ms)).alias("scan_time_ms"),
            "errors",
            ts_literal(self.s.as_of).alias("last_logged"),
        )

    def run_log_row(self, run_time_sec: float = 0.0) -> DataFrame:
        """Exactly one row, even for an empty run: entry count and ids in scan order."""
        ordered = F.array_sort(F.collect_list(F.struct("queue_order", "scan_record_id")))
        return self.due.agg(
            F.count("*").alias("records_scanned"),
            F.array_join(F.transform(ordered, lambda e: e["scan_record_id"].cast("string")), ",").alias("records"),
        ).select(
            F.col("records_scanned").cast("long"),
            F.coalesce("records", F.lit("")).alias("records"),
            F.lit(float(run_time_sec)).alias("run_time_sec"),
        )

    @cached_property
    def queue_next(self) -> DataFrame:
        """The queue after the run, judged by what could be fetched; no article is parsed for it."""
        return self._queue_after(self.status)

    @cached_property
    def queue_logged(self) -> DataFrame:
        """The queue after the run, in agreement with its log, articles that can't be parsed included."""
        return self._queue_after(self._status(self.logged_errors))

    def _queue_after(self, status: DataFrame) -> DataFrame:
        return Q.queue_advance(self.queue_after_reset, status.select("scan_record_id", "status"), self.s.as_of)

    # -- saving -----------------------------------------------------------------------------

    def _rank_settings(self) -> RankSettings:
        return RankSettings(as_of=self.s.as_of, seed=self.s.seed)

    def _with_ids(self, rows: DataFrame) -> DataFrame:
        return S.assign_story_ids(rows, self.t["stories"], self.t["stories_archive"])

    @cached_property
    def appended(self) -> DataFrame:
        """Append mode: one new story row per parsed link, ids assigned, before the rerank,
        with ``scan_record_id`` kept."""
        rows = S.new_story_rows(self.parsed_links, self.s.as_of)
        return self._with_ids(rows)

    @cached_property
    def ordered_parsed(self) -> DataFrame:
        """Parsed links with ``apply_order``: entry order, then link order."""
        return self.parsed_links.withColumn(
            "apply_order", F.col("queue_order").cast("long") * F.lit(1 << 31) + F.col("link_pos")
        )

    @cached_property
    def upserted(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Upsert mode: ``(state_without_inserts, updated_rows, inserted_rows)``."""
        state, updated, inserts = S.story_upsert(self.t["stories"], self.ordered_parsed, self.s.as_of)
        inserted = self._with_ids(S.new_story_rows(inserts, self.s.as_of)).drop("apply_order")
        return state, updated, inserted

    @cached_property
    def stories_before_rerank(self) -> DataFrame:
        """Next state of the stories table after saving: appended rows, or upserted ones."""
        if self.s.upsert:
            state, _, inserted = self.upserted
            return S.story_append(state, inserted)
        return S.story_append(self.t["stories"], self.appended)

    @cached_property
    def stories_next(self) -> DataFrame:
        """Next state of the stories table after saving and the closing rerank. The rerank
        runs only when the run scanned an entry."""
        saved = self.stories_before_rerank
        any_entry = self.due.limit(1).count() > 0
        return rerank(saved, self._rank_settings()) if any_entry else saved

    @cached_property
    def new_stories(self) -> DataFrame:
        """The stories this run stored, in their final state after the rerank, with the entry
        that produced them. In upsert mode also updated rows, with an ``inserted`` flag."""
        rs = self._rank_settings()
        cols = ["story_id", "scan_record_id", "source_id", "url", "title", "author", "snippet", "active",
                "date_created", "date_updated", "up_votes", "down_votes", "rating", "rand_mod", "position"]
        if not self.s.upsert:
            return rerank(self.appended, rs).select(cols)
        _, updated, inserted = self.upserted
        last_entry = (
            self.ordered_parsed.groupBy("source_id", "url")
            .agg(F.max_by("scan_record_id", "apply_order").alias("scan_record_id"))
        )
        upd = rerank(updated, rs).join(last_entry, ["source_id", "url"], "inner").withColumn("inserted", F.lit(False))
        ins = rerank(inserted, rs).withColumn("inserted", F.lit(True))
        return upd.select(*cols, "inserted").unionByName(ins.select(*cols, "inserted"))


def run_scan(
    tables: dict[str, DataFrame],
    out_dir: str,
    settings: ScanSettings = ScanSettings(),
    run_id: str | None = None,
) -> dict:
    """Run a scan and write its results under ``out_dir``:

    * ``stories``: next full state after saving and the closing rerank; not written when the
      run scanned no entry (the table is then unchanged and not reranked);
    * ``scan_queue``: next full state (quota reset, scanned entries advanced);
    * ``scan_log`` and ``run_log``: the run's rows, appended to all earlier ones; the run log row
      is written even for an empty run.

    The states become current together when the run completes. A rerun after a stop, under the
    same ``run_id``, keeps what the first attempt completed and its ``as_of``, and writes the
    rest; being functions of the same inputs, they agree. A complete run is left as it is, and
    the result says ``already_complete``. The parsed home pages
    and parsed links are written to the shared checkpoint folder, so the outputs that share
    them neither parse twice nor depend on executors that may be gone.
    """
    started = time.time()
    spark = tables["stories"].sparkSession
    run_id = run_id or "scan-" + settings.as_of.replace(" ", "T").replace(":", "")
    as_of = begin_run(spark, out_dir, run_id, settings.as_of)
    if as_of is None:
        return {"run_id": run_id, "already_complete": True, "stories_written": False}
    run = ScanRun(tables, settings.with_(as_of=as_of))
    scanned = run.due.limit(1).count() > 0
    if scanned:
        write_table(run.stories_next, out_dir, "stories", run_id)
    write_table(run.queue_logged, out_dir, "scan_queue", run_id)
    elapsed = time.time() - started
    append_run_rows(run.scan_log_rows(elapsed * 1000.0), out_dir, "scan_log", run_id)
    append_run_rows(run.run_log_row(time.time() - started), out_dir, "run_log", run_id)
    complete_run(spark, out_dir, run_id)
    return {"run_id": run_id, "stories_written": scanned, "seconds": time.time() - started}


# -- queries -----------------------------------------------------------------------------------


def _run(spark, tables_dir, **changes) -> ScanRun:
    return ScanRun(load(spark, tables_dir, *SCAN_TABLES), ScanSettings().with_(**changes))


def quota_reset(spark: SparkSession, tables_dir: str, as_of: str = ScanSettings.as_of) -> DataFrame:
    """The scan queue with yesterday's daily counts zeroed."""
    return _run(spark, tables_dir, as_of=as_of).queue_after_reset


def source_filter(spark: SparkSession, tables_dir: str, source_id: int | None = None) -> DataFrame:
    """Queue entries eligible for scanning, with their source's name and URLs."""
    return _run(spark, tables_dir, source_id=source_id).eligible


def due_sources(spark: SparkSession, tables_dir: str, k: int = 1000, source_id: int | None = None) -> DataFrame:
    """The run's entries in scan order."""
    return _run(spark, tables_dir, scan_record_limit=k, source_id=source_id).due


def scan_priority(spark: SparkSession, tables_dir: str, as_of: str = ScanSettings.as_of) -> DataFrame:
    """The entries that may be scanned, in the order of how many new stories each should have."""
    return Q.scan_priority(_run(spark, tables_dir, as_of=as_of).eligible, load(spark, tables_dir, "scan_log")["scan_log"], as_of)


def fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-page requests of the due entries with Host and Referer headers."""
    run = _run(spark, tables_dir)
    return Q.fetch_requests(run.due, run.s.http_headers, run.s.referers, run.s.seed).select(
        "scan_record_id", "url", "host", "referer"
    )


def article_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for the new article links that have no crawled page yet."""
    return _run(spark, tables_dir).article_requests.drop("headers")


def page_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's home page HTML, or a not-found error."""
    t = load(spark, tables_dir, "news_sources", "crawl_pages")
    return L.page_lookup(t["news_sources"], t["crawl_pages"])


def _all_sources_home_links(spark, tables_dir) -> DataFrame:
    """Home-page links of every registered source that has rules and a crawled home page:
    ``(source_id, base_url, link_pos, href)``, NULL hrefs kept."""
    t = load(spark, tables_dir, "news_sources", "crawl_pages", "source_tags", "tag_defs")
    homes = L.lookup_pages(t["news_sources"].select("source_id", "base_url", "home_url"), t["crawl_pages"], "home_url")
    rules = rules_by_source(t["source_tags"], t["tag_defs"])
    found = homes.filter(F.col("page_id").isNotNull()).join(rules, "source_id", "inner")
    return L.home_links(found.select("source_id", "base_url", "html", "rules"))


def home_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered headline links of each source's home page."""
    return _all_sources_home_links(spark, tables_dir).select("source_id", F.col("link_pos").cast("int"), "href")


def first_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead headline link of each source's home page."""
    return home_links(spark, tables_dir).filter(F.col("link_pos") == 0).select("source_id", "href")


def headline_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-lead headline links of each home page."""
    return home_links(spark, tables_dir).filter(F.col("link_pos") >= 1)


def absolute_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline links completed by the prefix rules."""
    return L.absolute_links(_all_sources_home_links(spark, tables_dir)).select(
        "source_id", F.col("link_pos").cast("int"), "link"
    )


def link_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed links less one trailing slash, with their keys."""
    a = L.absolute_links(_all_sources_home_links(spark, tables_dir))
    return L.with_link_key(a).select("source_id", F.col("link_pos").cast("int"), "url", "link_key")


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how many of its home page's cleaned links have a crawled page."""
    a, n = materialize(
        L.absolute_links(_all_sources_home_links(spark, tables_dir))
        .withColumn("url", strip_one_slash(F.col("link")))
        .select("source_id", "link_pos", "url")
    )
    crawl = load(spark, tables_dir, "crawl_pages")["crawl_pages"]
    looked = L.lookup_pages(a, crawl, "url", with_html=False, keys_bound=n)
    return looked.groupBy("source_id").agg(
        F.count("*").alias("links"), F.count("page_id").alias("found")
    ).select(
        "source_id", "links", "found", (F.col("links") - F.col("found")).alias("missing"),
        (F.col("found") / F.col("links")).cast("double").alias("found_share"),
    )


def recent_links(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = ScanSettings.as_of,
    stored_links_age: int = 25,
    retry_dead_links: bool = False,
) -> DataFrame:
    """Link keys of each source's recent stories."""
    st = load(spark, tables_dir, "stories")["stories"]
    return L.recent_links(st, as_of, stored_links_age, retry_dead_links)


def new_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each due entry not stored recently by its source."""
    return _run(spark, tables_dir).new_links.select("scan_record_id", "source_id", F.col("link_pos").cast("int"), "url")


def link_limit(spark: SparkSession, tables_dir: str, n: int | None = 5) -> DataFrame:
    """The first ``n`` new links of each entry."""
    return _run(spark, tables_dir, link_limit=n).limited_links.select(
        "scan_record_id", "source_id", F.col("link_pos").cast("int"), "url"
    )


def story_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each new link's folded URL is already stored by its source, at any age."""
    run = _run(spark, tables_dir)
    links = run.new_links.withColumn("stored_url", ascii_fold(F.col("url")))
    return L.story_lookup(links, run.t["stories"]).select(
        "scan_record_id", F.col("link_pos").cast("int"), "stored_url", "is_stored"
    )


def scan_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links found, new and dead per scanned entry."""
    return _run(spark, tables_dir).stats.drop("queue_order")


def scan_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error messages of each scanned entry, in link order."""
    return _run(spark, tables_dir).errors


def scan_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each scan: success, unknown or error."""
    return _run(spark, tables_dir).status


def queue_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of the scan queue after a default run."""
    return _run(spark, tables_dir).queue_next


def scan_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scan_log rows a default run appends; ``scan_time_ms`` is the measured time of
    computing the run's statistics."""
    run = _run(spark, tables_dir)
    start = time.time()
    stats, _ = materialize(run.stats.join(run.errors, "scan_record_id"))
    elapsed_ms = (time.time() - start) * 1000.0
    return stats.select(
        "scan_record_id", "stories_found", "new_stories", "dead_links",
        F.lit(elapsed_ms).alias("scan_time_ms"), "errors", ts_literal(run.s.as_of).alias("last_logged"),
    )


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's summary row; ``run_time_sec`` is the measured time to choose the entries."""
    run = _run(spark, tables_dir)
    start = time.time()
    run.due.count()
    return run.run_log_row(time.time() - start)


def story_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of the stories table after a default scan, before the rerank."""
    return _run(spark, tables_dir).stories_before_rerank


def story_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next state of the stories table after saving by upsert, before the rerank."""
    return _run(spark, tables_dir, update_stories=True).stories_before_rerank


def scan_due_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories a default scan run appends, in their state after the closing rerank."""
    return _run(spark, tables_dir).new_stories


def scan_one_source(spark: SparkSession, tables_dir: str, source_id: int = 1) -> DataFrame:
    """Stories a scan of one named source appends."""
    return _run(spark, tables_dir, source_id=source_id).new_stories


def scan_update_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories inserted or updated by a scan that re-reads every link and upserts."""
    return _run(spark, tables_dir, update_stories=True).new_stories


def scan_retry_dead_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories inserted or updated by a scan that retries links of dead stories."""
    return _run(spark, tables_dir, retry_dead_links=True).new_stories


def scan_short_run(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Stories a trial scan appends when it parses at most ``n`` new links per entry."""
    return _run(spark, tables_dir, link_limit=n).new_stories


# -- the same results stated in DuckDB SQL, for the tests; default settings: as_of
# 2026-01-01 12:00:00, k 1000.

_QUEUE_RESET_CTE = """q AS (
    SELECT scan_record_id, source_id, daily_scan_frequency,
        CASE WHEN CAST(last_scanned AS DATE) < DATE '2026-01-01' THEN 0 ELSE scanned_today_count END
            AS scanned_today_count,
        last_scan_result, last_scanned
    FROM scan_queue
), eligible AS (
    SELECT q.*, s.name, s.base_url, s.home_url
    FROM q JOIN news_sources s ON s.source_id = q.source_id
    WHERE upper(s.active) = 'Y' AND q.scanned_today_count < q.daily_scan_frequency
)"""

QUOTA_RESET_SQL = f"WITH {_QUEUE_RESET_CTE} SELECT * FROM q"

SOURCE_FILTER_SQL = f"WITH {_QUEUE_RESET_CTE} SELECT * FROM eligible"

DUE_SOURCES_SQL = f"""WITH {_QUEUE_RESET_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY last_scanned ASC NULLS FIRST, scan_record_id) AS INTEGER)
    AS queue_order
FROM eligible ORDER BY last_scanned ASC NULLS FIRST, scan_record_id LIMIT 1000"""

RECENT_LINKS_SQL = """SELECT DISTINCT source_id, regexp_extract(url, '[^/]*$') AS link_key
FROM stories WHERE date_created > TIMESTAMP '2025-12-07 00:00:00'"""

PAGE_LOOKUP_SQL = """WITH c AS (
    SELECT DISTINCT page_id, html, regexp_replace(split_part(url, '#', 1), '/$', '') AS fk
    FROM crawl_pages
), best AS (SELECT fk, max(page_id) AS page_id FROM c GROUP BY fk)
SELECT s.source_id, s.home_url, b.page_id, c.html,
    CASE WHEN b.page_id IS NULL THEN 'page not found: ' || coalesce(s.home_url, '') END AS error
FROM news_sources s
LEFT JOIN best b ON b.fk = regexp_replace(split_part(s.home_url, '#', 1), '/$', '')
LEFT JOIN c ON c.page_id = b.page_id"""

RUN_LOG_RECORDS_SQL = f"""WITH {_QUEUE_RESET_CTE}, d AS (
    SELECT scan_record_id FROM eligible ORDER BY last_scanned ASC NULLS FIRST, scan_record_id LIMIT 1000
)
SELECT count(*) AS records_scanned,
    coalesce(string_agg(CAST(scan_record_id AS VARCHAR), ',' ORDER BY rn), '') AS records
FROM (SELECT scan_record_id, row_number() OVER () AS rn FROM d)"""


def run_quota_reset(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = ScanSettings.as_of) -> str:
    """Write the scan queue's next state after the daily quota reset under ``out_dir``."""
    queue = load(spark, tables_dir, "scan_queue")["scan_queue"]
    return write_table(Q.quota_reset(queue, as_of), out_dir, "scan_queue")
