"""Crawl ingestion: load raw crawl files under an explicit schema, validate them, drop repeated
deliveries and set unusable rows aside with a reason."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.functions.links import fetch_key, key_bucket
from storyloom.operators.extract import collapse_copies
from storyloom.schemas import CRAWL_PAGES, TABLES
from storyloom.sources.runs import complete_run, write_state
from storyloom.sources.tables import read_table, table_path, write_once

CLEAN_COLUMNS = [f.name for f in CRAWL_PAGES.fields] + ["fetch_key"]


def read_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Read crawl files (Parquet) under the declared crawl schema."""
    return spark.read.schema(CRAWL_PAGES).parquet(path)


def _reason() -> F.Column:
    url_ok = F.lower(F.col("url")).startswith("http://") | F.lower(F.col("url")).startswith("https://")
    html_ok = F.col("html").isNotNull() & F.col("html").rlike(r"\S")
    return (
        F.when(F.col("page_id").isNull(), F.lit("missing page_id"))
        .when(~F.coalesce(url_ok, F.lit(False)), F.lit("url is not http(s)"))
        .when(~html_ok, F.lit("empty html"))
    )


def validate_crawl(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split crawl rows into ``(clean, quarantine)``.

    Rows identical in every column count once. A row is usable when its URL starts with
    ``http://`` or ``https://`` (any case) and its HTML is not empty after trimming; HTTP status
    is kept but not judged. Clean rows get their ``fetch_key`` and are unique per ``page_id``;
    quarantined rows carry a ``reason``.
    """
    tagged = raw.withColumn("reason", _reason())
    # Rows sharing a page_id are copies of one delivery: only repeated ids are collapsed, so
    # the text of pages delivered once is written where it was read, without a shuffle.
    usable = tagged.filter(F.col("reason").isNull()).drop("reason")
    clean = (
        collapse_copies(usable, "page_id")
        .withColumn("fetch_key", fetch_key(F.col("url")))
        .select(CLEAN_COLUMNS)
    )
    quarantine = tagged.filter(F.col("reason").isNotNull()).dropDuplicates()
    return clean, quarantine


def ingest_crawl(spark: SparkSession, raw_path: str, out_dir: str) -> dict[str, str]:
    """Read raw crawl files, write the clean pages and the quarantined rows under ``out_dir``."""
    clean, quarantine = validate_crawl(read_crawl(spark, raw_path))
    clean_path = os.path.join(out_dir, "crawl_pages_clean.parquet")
    q_path = os.path.join(out_dir, "crawl_pages_quarantine.parquet")
    written = [write_once(clean, clean_path), write_once(quarantine, q_path)]
    if not any(written):
        raise FileExistsError(f"{out_dir} already holds an ingested crawl; ingest into a new folder")
    return {"clean": clean_path, "quarantine": q_path}


def cluster_crawl(spark: SparkSession, tables_dir: str, out_dir: str, digits: int = 2) -> str:
    """Write the crawl's next state with pages in ``16**digits`` folders by their fetch key.

    Lookups then read only the folders of the keys that they ask for (see
    ``operators.links.folders_of``). Folders of one or two GB are right: three digits for a crawl of
    a few TB, four for one of 100 TB. All rows are kept. This shuffles page text, once.
    """
    run_id = f"cluster-{uuid.uuid4().hex[:12]}"
    key = fetch_key(F.col("url"))
    pages = read_table(spark, tables_dir, "crawl_pages").withColumn("key_bucket", key_bucket(key, digits))
    ordered = pages.repartition("key_bucket").sortWithinPartitions("key_bucket", key)
    path = write_state(ordered, out_dir, run_id, "crawl_pages", "key_bucket")
    complete_run(spark, out_dir, run_id)
    return path


def crawl_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean crawl pages of ``<tables_dir>/crawl_pages.parquet``."""
    clean, _ = validate_crawl(read_crawl(spark, table_path(tables_dir, "crawl_pages")))
    return clean


def table_scan(spark: SparkSession, tables_dir: str, name: str = "stories") -> DataFrame:
    """Any of the scraper's tables read as typed rows under its declared schema."""
    df = read_table(spark, tables_dir, name)
    if name in ("stories", "stories_archive"):
        return df.select(
            "story_id", "source_id", "url", "title", "author", "snippet", "active", "date_created",
            "date_updated", "up_votes", "down_votes", "rating", "rand_mod", "position",
        )
    return df.select(TABLES[name].names)


# -- the same results stated in DuckDB SQL, for the tests -----------------------------------

CRAWL_INGEST_SQL = """SELECT DISTINCT page_id, url, fetched_at, status, html,
    regexp_replace(split_part(url, '#', 1), '/$', '') AS fetch_key
FROM crawl_pages
WHERE (lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%')
  AND html IS NOT NULL AND regexp_matches(html, '\\S')"""

TABLE_SCAN_SQL = """SELECT story_id, source_id, url, title, author, snippet, active, date_created,
    date_updated, up_votes, down_votes, rating, rand_mod, position FROM stories"""
