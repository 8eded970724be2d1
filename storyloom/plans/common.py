"""Loading a run's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyloom.sources.tables import read_tables

SCAN_TABLES = (
    "news_sources",
    "scan_queue",
    "source_tags",
    "tag_defs",
    "crawl_pages",
    "stories",
    "stories_archive",
)


def load(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read the named tables from ``tables_dir`` under their declared schemas."""
    return read_tables(spark, tables_dir, *names)
