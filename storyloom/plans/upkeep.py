"""Jobs that put stored tables in order: merging duplicate stories, reading stories again after
rules have changed, importing a whole crawl, and finding rules for sites that no longer parse."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.functions.links import fetch_key
from storyloom.functions.text import ascii_fold
from storyloom.operators.duplicates import merge_duplicates
from storyloom.operators.extract import article_fields
from storyloom.operators.numbering import number_rows
from storyloom.operators.queue import is_active
from storyloom.operators.ranking import rerank
from storyloom.operators.reparse import reparse_stories as reparse
from storyloom.operators.reparse import rule_repair as repair
from storyloom.operators.stories import finish_story_fields, max_story_id
from storyloom.plans.common import load
from storyloom.schemas import STORY_COLUMNS
from storyloom.session import checkpoint_root, materialize
from storyloom.settings import RankSettings, ScanSettings
from storyloom.sources.runs import begin_run, complete_run
from storyloom.sources.tables import read_tables, write_table


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def run_merge_duplicates(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Write both tables' next states under ``out_dir``, where they become current together. Returns
    ``(story_id, merged)`` of the stories that others were merged into."""
    run_id = run_id or f"merge-{uuid.uuid4().hex[:12]}"
    t = load(spark, tables_dir, "stories", "user_stories")
    stories, users = merge_duplicates(t["stories"], t["user_stories"])
    merged = stories.where("merged > 1").select("story_id", "merged")
    if begin_run(spark, out_dir, run_id, "") is not None:
        write_table(stories, out_dir, "stories", run_id)
        write_table(users, out_dir, "user_stories", run_id)
        complete_run(spark, out_dir, run_id)
    return merged


def merge_duplicate_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each story once, with the number of rows merged into it and of user rows it then has, as the
    job leaves them in a folder of its own."""
    folder = _new_folder(spark, "merged")
    merged = run_merge_duplicates(spark, tables_dir, folder)
    t = read_tables(spark, folder, "stories", "user_stories")
    readers = t["user_stories"].groupBy("story_id").agg(F.count("*").alias("readers"))
    return t["stories"].join(merged, "story_id", "left").join(readers, "story_id", "left").select(
        *t["stories"].columns, F.coalesce("merged", F.lit(1)).alias("merged"), F.coalesce("readers", F.lit(0)).alias("readers")
    )


def run_reparse(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = ScanSettings.as_of, snippet_limit: int = 200) -> DataFrame:
    """Write the stories table's next state under ``out_dir``. Returns it with ``refreshed``."""
    t = load(spark, tables_dir, "stories", "source_tags", "tag_defs", "crawl_pages")
    # Computed once: it is both written and returned.
    rows, _ = materialize(reparse(t["stories"], t["source_tags"], t["tag_defs"], t["crawl_pages"], as_of, snippet_limit))
    write_table(rows, out_dir, "stories")
    return rows


def reparse_stories(spark: SparkSession, tables_dir: str, as_of: str = ScanSettings.as_of) -> DataFrame:
    """All stories after those with a crawled page and rules were read again."""
    return run_reparse(spark, tables_dir, _new_folder(spark, "reparsed"), as_of)


def _page_key(url: str) -> Column:
    return ascii_fold(fetch_key(F.col(url)))


def crawled_stories(t: dict[str, DataFrame], as_of: str, seed: int = 42, snippet_limit: int = 200) -> DataFrame:
    """Story rows for all live articles in the crawl that no active source has stored yet.

    URLs are compared without fragment and final slash, folded to ASCII; home pages are left out.
    Of several pages with one URL the latest gives the text, and the first fetch the dates. Ids go
    on from the highest stored one, by source and URL; scores are those of a rerank.
    """
    active = t["news_sources"].where(is_active(F.col("active"))).select("source_id")
    parsed = finish_story_fields(article_fields(t["crawl_pages"], t["news_sources"], t["source_tags"], t["tag_defs"]), snippet_limit)
    live = parsed.where("active").withColumn("url", fetch_key(F.col("url"))).join(active, "source_id", "left_semi")
    homes = reduce(DataFrame.union, [t["news_sources"].select(_page_key(url).alias("url")) for url in ("home_url", "base_url")])
    stored = t["stories"].select("source_id", "url").union(t["stories_archive"].select("source_id", "url"))
    missing, _ = materialize(
        live.join(homes.where("url is not null").distinct(), "url", "left_anti")
        .join(stored.select("source_id", _page_key("url").alias("url")), ["source_id", "url"], "left_anti")
        .select("source_id", "url", "page_id", "title", "author", "snippet", "active")
    )
    fetched = missing.select("page_id").distinct().join(t["crawl_pages"].select("page_id", "fetched_at"), "page_id").distinct()
    once = (
        missing.join(fetched, "page_id")
        .groupBy("source_id", "url")
        .agg(F.max_by(F.struct("title", "author", "snippet", "active"), "page_id").alias("_new"), F.min("fetched_at").alias("date_created"))
        .select("source_id", "url", "_new.*", "date_created", F.col("date_created").alias("date_updated"))
    )
    rows = number_rows(once, [F.col("source_id"), F.col("url")], "story_id", max_story_id(t["stories"], t["stories_archive"]) + 1)
    blank = {"up_votes": 0, "down_votes": 0, "rating": 0, "rand_mod": 0, "position": 0}
    rows = rows.withColumns({name: F.lit(value).cast("long") for name, value in blank.items()})
    return rerank(rows, RankSettings(as_of=as_of, seed=seed)).select(STORY_COLUMNS)


def run_backfill(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = ScanSettings.as_of, seed: int = 42) -> DataFrame:
    """Write the stories table's next state with all crawled stories added and every row reranked.
    Returns the added rows."""
    t = load(spark, tables_dir, "news_sources", "source_tags", "tag_defs", "crawl_pages", "stories", "stories_archive")
    added, _ = materialize(crawled_stories(t, as_of, seed))
    write_table(rerank(t["stories"], RankSettings(as_of=as_of, seed=seed)).unionByName(added), out_dir, "stories")
    return added


def backfill_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stories that importing the whole crawl adds."""
    return run_backfill(spark, tables_dir, _new_folder(spark, "backfilled"))


def rule_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each site that mostly parses to dead stories, the known rules that read it best."""
    t = load(spark, tables_dir, "crawl_pages", "news_sources", "source_tags", "tag_defs")
    return repair(t["crawl_pages"], t["news_sources"], t["source_tags"], t["tag_defs"])
