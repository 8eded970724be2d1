"""Streaming article extraction: parse crawled pages as they arrive.

The crawl is read as a file stream; sources and rules are static and joined to each
micro-batch. Pages are parsed as they arrive and only the small parsed rows are deduplicated
on ``(page_id, source_id)`` in the state store, so a page delivered twice is emitted once and
page text is never shuffled. The state holds one key per page and source and has no
watermark, because late deliveries must still be deduplicated; on a cluster it lives in the
RocksDB state store (see ``storyloom.session.cluster_settings``). The Parquet sink and the
checkpoint make the output exactly-once across restarts: a restarted query resumes from the
last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.functions.links import url_host
from storyloom.operators import extract as X
from storyloom.operators.stories import finish_story_fields
from storyloom.plans.common import load
from storyloom.schemas import CRAWL_PAGES
from storyloom.session import bounded_broadcast
from storyloom.sources.tables import table_path
from storyloom.streaming.common import stream_glob, work_dir

OUTPUT_COLUMNS = ["page_id", "source_id", "url", "title", "author", "snippet", "active"]


def parsed_story_stream(
    pages: DataFrame,
    news_sources: DataFrame,
    source_tags: DataFrame,
    tag_defs: DataFrame,
    snippet_limit: int = 200,
) -> DataFrame:
    """Turn a stream of crawl rows into a stream of parsed stories, one per page and source."""
    srcs = bounded_broadcast(
        X.sources_with_rules(news_sources, source_tags, tag_defs).filter(F.col("host").isNotNull()),
        X.MAX_BROADCAST_SOURCES,
    )
    pairs = (
        pages.select("page_id", "url", "html")
        .withColumn("host", url_host(F.col("url")))
        .join(srcs.select("source_id", "host", "rules"), "host", "inner")
        .select("page_id", "source_id", "url", "html", "rules")
    )
    parsed = X.run_parser(pairs, "article").select("page_id", "source_id", "url", "title", "author", "body")
    stories = finish_story_fields(parsed, snippet_limit).select(OUTPUT_COLUMNS)
    return stories.dropDuplicates(["page_id", "source_id"])


def start_article_stream(
    spark: SparkSession,
    crawl_path: str,
    tables_dir: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start the extraction stream from the crawl files at ``crawl_path`` into Parquet files
    at ``out_path``. With ``available_now`` it processes what has arrived and stops."""
    t = load(spark, tables_dir, "news_sources", "source_tags", "tag_defs")
    pages = spark.readStream.schema(CRAWL_PAGES).option("maxFilesPerTrigger", 64).parquet(stream_glob(crawl_path))
    out = parsed_story_stream(pages, t["news_sources"], t["source_tags"], t["tag_defs"])
    writer = (
        out.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_article_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the extraction stream over the crawl until all of it has arrived, then read the
    stream's output table."""
    base = work_dir(spark, "article-stream")
    out_path = os.path.join(base, "out")
    q = start_article_stream(spark, table_path(tables_dir, "crawl_pages"), tables_dir, out_path, os.path.join(base, "ckpt"))
    q.awaitTermination()
    return spark.read.parquet(out_path).select(OUTPUT_COLUMNS)
