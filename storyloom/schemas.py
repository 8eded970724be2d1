"""Declared schemas of the scraper's tables.

Every table is read under one of these explicit schemas, never an inferred one, so a file
written with a different column type fails loudly instead of changing results downstream.
Timestamps are ``timestamp_ntz``: the tables store wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, TS = StringType(), LongType(), TimestampNTZType()

# The twelve selector roles of a source, in the order extraction applies them.
ROLES = (
    "main_page_container",
    "first_headline_container",
    "first_headline",
    "headline_container",
    "headline",
    "article_page_container",
    "article_title_container",
    "article_title",
    "article_author_container",
    "article_author",
    "article_body_container",
    "article_body",
)

# Container roles whose missing tag means "search the whole scope".
SCOPE_FALLBACK_ROLES = (
    "article_title_container",
    "article_author_container",
    "article_body_container",
)

NEWS_SOURCES = _struct(
    ("source_id", L), ("name", S), ("base_url", S), ("home_url", S), ("active", S)
)

SCAN_QUEUE = _struct(
    ("scan_record_id", L),
    ("source_id", L),
    ("daily_scan_frequency", L),
    ("scanned_today_count", L),
    ("last_scan_result", S),
    ("last_scanned", TS),
)

TAG_DEFS = _struct(
    ("parsing_tag_id", L),
    ("type", S),
    ("class", S),
    ("element_id", S),
    ("data_attribute_name", S),
    ("extra_attribute_1_name", S),
    ("extra_attribute_1_value", S),
    ("extra_attribute_2_name", S),
    ("extra_attribute_2_value", S),
)

SOURCE_TAGS = _struct(("source_id", L), *[(f"{role}_id", L) for role in ROLES])

CRAWL_PAGES = _struct(
    ("page_id", L), ("url", S), ("fetched_at", TS), ("status", IntegerType()), ("html", S)
)

STORIES = _struct(
    ("story_id", L),
    ("url", S),
    ("title", S),
    ("author", S),
    ("snippet", S),
    ("source_id", L),
    ("active", BooleanType()),
    ("date_created", TS),
    ("date_updated", TS),
    ("up_votes", L),
    ("down_votes", L),
    ("rating", L),
    ("rand_mod", L),
    ("position", L),
)

USER_STORIES = _struct(("user_id", L), ("story_id", L))

SCAN_LOG = _struct(
    ("scan_record_id", L),
    ("stories_found", L),
    ("new_stories", L),
    ("dead_links", L),
    ("scan_time_ms", DoubleType()),
    ("errors", S),
    ("last_logged", TS),
)

RUN_LOG = _struct(("records_scanned", L), ("records", S), ("run_time_sec", DoubleType()))

ARCHIVE_LOG = _struct(
    ("table_name", S), ("records_found", L), ("records_archived", L), ("records_deleted", L)
)

TABLES: dict[str, StructType] = {
    "news_sources": NEWS_SOURCES,
    "scan_queue": SCAN_QUEUE,
    "tag_defs": TAG_DEFS,
    "source_tags": SOURCE_TAGS,
    "crawl_pages": CRAWL_PAGES,
    "stories": STORIES,
    "stories_archive": STORIES,
    "user_stories": USER_STORIES,
    "user_stories_archive": USER_STORIES,
    "scan_log": SCAN_LOG,
    "run_log": RUN_LOG,
    "archive_log": ARCHIVE_LOG,
}

# Tables that runs only append to.
LOGS = ("scan_log", "run_log", "archive_log")

STORY_COLUMNS = [f.name for f in STORIES.fields]
