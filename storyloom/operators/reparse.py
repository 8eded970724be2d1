"""Reading stored stories again from their crawled pages, and finding rules that read a site."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.functions.dates import ts_literal
from storyloom.functions.links import fetch_key
from storyloom.functions.text import ascii_fold, is_live
from storyloom.operators import htmltree as ht
from storyloom.operators.extract import (
    MAX_BROADCAST_SOURCES,
    in_pieces,
    page_source_pairs,
    pages_to_parse,
    read_article,
    rules_by_source,
    run_parser,
)
from storyloom.operators.numbering import number_rows
from storyloom.operators.stories import finish_story_fields
from storyloom.schemas import ROLES, STORY_COLUMNS
from storyloom.session import bounded_broadcast, broadcast_if, materialize, ship_package

# Pairs of a page and a source that are shipped to every task that reads pages.
MAX_BROADCAST_PAIRS = 5_000_000

ARTICLE_ROLES = [role for role in ROLES if role.startswith("article")]

# Rule sets under which pages are read in one pass.
RULE_SETS_AT_ONCE = 4096


def reparse_stories(
    stories: DataFrame, source_tags: DataFrame, tag_defs: DataFrame, crawl_pages: DataFrame, as_of: str, snippet_limit: int = 200
) -> DataFrame:
    """The stories table with title, author, snippet and liveness read anew, and ``refreshed``.

    A story is refreshed if its source has rules and the crawl has its page: the latest one whose
    URL equals the stored one, both without fragment and final slash and folded to ASCII, as
    stored URLs are. A page is parsed once for a source, however many stories share it. Stories
    and pages meet by their keys alone; page text moves only if the wanted pages are too many to
    be told to every task.
    """
    key = ascii_fold(fetch_key(F.col("url"))).alias("_key")
    rules = bounded_broadcast(rules_by_source(source_tags, tag_defs), MAX_BROADCAST_SOURCES)
    latest = crawl_pages.select(key, "page_id").groupBy("_key").agg(F.max("page_id").alias("page_id"))
    found, n_found = materialize(
        stories.select("story_id", "source_id", key).join(rules.select("source_id"), "source_id", "left_semi").join(latest, "_key").drop("_key")
    )
    pairs = broadcast_if(found.select("source_id", "page_id").distinct(), n_found, MAX_BROADCAST_PAIRS)
    wanted = pages_to_parse(crawl_pages).join(pairs, "page_id").join(rules, "source_id")
    parsed = run_parser(wanted.select("page_id", "source_id", "url", "html", "rules"), "article")
    fields = ["title", "author", "snippet", "active"]
    fresh = finish_story_fields(parsed, snippet_limit).select("page_id", "source_id", F.struct(*fields).alias("_new"))
    by_story = found.join(fresh, ["source_id", "page_id"]).select("story_id", "_new")
    known = F.col("_new").isNotNull()
    return stories.join(by_story, "story_id", "left").withColumns(
        {name: F.when(known, F.col(f"_new.{name}")).otherwise(F.col(name)) for name in fields}
        | {"date_updated": F.when(known, ts_literal(as_of)).otherwise(F.col("date_updated")), "refreshed": known}
    ).select(*STORY_COLUMNS, "refreshed")


def _readable(shipped: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each page the candidates whose rules give a live story. Its tree is built once; what one
    candidate takes out of it is put back for the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = []
            for html in batch["html"].to_pylist():
                live = []
                try:
                    page = ht.parse(html)
                    for candidate, rules in shipped.value:
                        changes: ht.Changes = []
                        title, _, body = read_article(page, rules, changes)
                        if title and body:
                            live.append(candidate)
                        ht.restore(changes)
                except Exception:  # an unreadable page gives no live story under any rules
                    live = []
                found.append(live)
            yield pa.RecordBatch.from_arrays([batch["source_id"], pa.array(found, pa.list_(pa.int64()))], ["source_id", "live"])

    return run


def rule_repair(crawl_pages: DataFrame, news_sources: DataFrame, source_tags: DataFrame, tag_defs: DataFrame) -> DataFrame:
    """For each source with more dead than live pages, the source whose article rules read most of
    its pages: ``(source_id, pages, live_now, best_source_id, live_best)``.

    Every page of such a source is read under all known rules; sources with equal selectors count
    as one set, named by the lowest id, which also wins ties. A pass over the pages takes up to
    ``RULE_SETS_AT_ONCE`` sets, which are shipped to the tasks; only counts are shuffled.
    """
    spark = crawl_pages.sparkSession
    ship_package(spark)
    pairs = page_source_pairs(crawl_pages, news_sources, source_tags, tag_defs)
    now = run_parser(pairs.select("source_id", "html", "rules"), "article").groupBy("source_id").agg(
        F.count("*").alias("pages"), F.count_if(is_live(F.col("title"), F.col("body"))).alias("live_now")
    )
    failing, n_failing = materialize(now.where("pages > 2 * live_now"))
    selectors = F.to_json(F.array(*[F.element_at("rules", role) for role in ARTICLE_ROLES]))
    sets = number_rows(
        rules_by_source(source_tags, tag_defs)
        .groupBy(selectors.alias("selectors"))
        .agg(F.min("source_id").alias("candidate"), F.first("rules").alias("rules")),
        [F.col("candidate")],
        "number",
        start=0,
    )
    sick = pairs.join(broadcast_if(failing.select("source_id"), n_failing, MAX_BROADCAST_SOURCES), "source_id", "left_semi")
    passes = [failing.select("source_id", F.lit(None).cast("array<long>").alias("live")).limit(0)]
    for first in range(0, sets.count(), RULE_SETS_AT_ONCE):
        some = sets.where(F.col("number").between(first, first + RULE_SETS_AT_ONCE - 1)).collect()
        shipped = spark.sparkContext.broadcast([(s["candidate"], {role: rule.asDict() if rule else None for role, rule in s["rules"].items()}) for s in some])
        passes.append(sick.select("source_id", "html").mapInArrow(_readable(shipped), "source_id long, live array<long>"))
    counts = reduce(DataFrame.unionByName, passes).select("source_id", F.explode("live").alias("candidate")).groupBy("source_id", "candidate").count()
    best = counts.groupBy("source_id").agg(F.max(F.struct("count", (-F.col("candidate")).alias("first"))).alias("_best"))
    better = F.coalesce(F.col("_best.count") > F.col("live_now"), F.lit(False))
    return failing.join(best, "source_id", "left").select(
        "source_id",
        "pages",
        "live_now",
        F.when(better, -F.col("_best.first")).alias("best_source_id"),
        F.when(better, F.col("_best.count")).otherwise(F.col("live_now")).alias("live_best"),
    )
