"""Continuous scanning: scan the due sources again whenever crawled pages arrive.

Each micro-batch is a scan run over the crawl as it stands then: links of the due entries' latest
home pages are extracted, deduplicated against the stored stories plus everything earlier batches
appended, looked up, parsed and appended. A link whose page has not arrived yet is not stored, so
a later batch finds it again. A batch's stories are written and recorded once, so a restart from
the checkpoint neither loses nor repeats stories. Story ids continue above every id so far.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storyloom.plans.common import SCAN_TABLES, load
from storyloom.plans.scan import ScanRun
from storyloom.schemas import CRAWL_PAGES, STORIES, STORY_COLUMNS
from storyloom.settings import ScanSettings
from storyloom.sources.tables import table_path
from storyloom.streaming.common import read_batches, stream_glob, work_dir, write_batch

OUTPUT_COLUMNS = [
    "story_id", "scan_record_id", "source_id", "url", "title", "author", "snippet", "active",
    "date_created", "date_updated", "up_votes", "down_votes", "rating", "rand_mod", "position",
]


def _appended_so_far(spark: SparkSession, out_path: str) -> DataFrame | None:
    """Stories appended by earlier batches, or None before the first batch wrote any."""
    written = read_batches(spark, out_path)
    return None if written is None else written.select(STORY_COLUMNS)


def _batch_scanner(tables_dir: str, crawl_path: str, out_path: str, settings: ScanSettings, clock: Callable[[], str] | None):
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # Tables are listed again for each batch: the crawl grows, and other jobs may have run.
        tables = load(spark, tables_dir, *[t for t in SCAN_TABLES if t != "crawl_pages"])
        tables["crawl_pages"] = spark.read.schema(CRAWL_PAGES).parquet(stream_glob(crawl_path))
        appended = _appended_so_far(spark, out_path)
        if appended is not None:
            tables["stories"] = tables["stories"].unionByName(appended)
        run = ScanRun(tables, settings.with_(as_of=clock()) if clock else settings)
        write_batch(run.new_stories.select(OUTPUT_COLUMNS), out_path, epoch)

    return process


def start_home_scan(
    spark: SparkSession,
    crawl_path: str,
    tables_dir: str,
    out_path: str,
    checkpoint_path: str,
    settings: ScanSettings = ScanSettings(),
    available_now: bool = True,
    clock: Callable[[], str] | None = None,
):
    """Start the stream. ``clock`` gives each batch's time as 'YYYY-MM-DD HH:MM:SS'; without it,
    all batches run as of ``settings.as_of``, which suits replays."""
    stream = spark.readStream.schema(CRAWL_PAGES).option("maxFilesPerTrigger", 64).parquet(stream_glob(crawl_path))
    # Arrivals only start a batch, so their text is not read.
    w = stream.select("page_id").writeStream.foreachBatch(
        _batch_scanner(tables_dir, crawl_path, out_path, settings, clock)
    ).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_home_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan continuously over the whole crawl as it arrives, then read the appended stories."""
    base = work_dir(spark, "home-scan")
    out_path = os.path.join(base, "stories")
    q = start_home_scan(spark, table_path(tables_dir, "crawl_pages"), tables_dir, out_path, os.path.join(base, "ckpt"))
    q.awaitTermination()
    appended = read_batches(spark, out_path)
    if appended is None:
        empty = StructType([StructField("scan_record_id", LongType())] + list(STORIES.fields))
        return spark.createDataFrame([], empty).select(*OUTPUT_COLUMNS).withColumn("epoch", F.lit(None).cast("long"))
    return appended.select(*OUTPUT_COLUMNS, "epoch")
