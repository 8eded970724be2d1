"""Streaming scan health: per queue entry and day, runs, failed scans and scans with errors,
kept up to date as scan log rows arrive, late and repeated ones included.

Repeated deliveries are dropped in the state store on a SHA-256 digest of the whole row, so
state holds 32 bytes per distinct row rather than the row. Counts are a stateful aggregation
in update mode; each micro-batch's changed rows are written and recorded once, so a restart never double-counts. The table's current state is
the latest written row of each key. No watermark drops late rows: the state is kept, in a
RocksDB store when the session is configured with one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyloom.schemas import SCAN_LOG
from storyloom.sources.tables import log_files
from storyloom.streaming.common import read_batches, stream_glob, work_dir, write_batch

KEY = ["scan_record_id", "day"]


def health_updates(log_stream: DataFrame) -> DataFrame:
    """Aggregate a scan log stream to ``(scan_record_id, day, runs, failed, errors_seen)``."""
    cols = [F.coalesce(F.col(f.name).cast("string"), F.lit("\u0000")) for f in SCAN_LOG.fields]
    digest = F.sha2(F.concat_ws("\u0001", *cols), 256)
    once = log_stream.withColumn("_row", digest).dropDuplicates(["_row"])
    return once.groupBy("scan_record_id", F.to_date("last_logged").alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("stories_found") == 0).alias("failed"),
        F.count_if(F.col("errors") != "").alias("errors_seen"),
    )


def _writer(out_path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        write_batch(batch, out_path, epoch)

    return write


def start_scan_health(spark: SparkSession, log_path: str, out_path: str, checkpoint_path: str, available_now: bool = True):
    stream = spark.readStream.schema(SCAN_LOG).parquet(stream_glob(log_path))
    w = (
        health_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_writer(out_path))
        .option("checkpointLocation", checkpoint_path)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_health(spark: SparkSession, out_path: str) -> DataFrame:
    """The result table: for each key, its row from the latest micro-batch that changed it."""
    updates = read_batches(spark, out_path)
    if updates is None:
        return spark.createDataFrame([], "scan_record_id long, day date, runs long, failed long, errors_seen long")
    w = Window.partitionBy(*KEY).orderBy(F.col("epoch").desc())
    return (
        updates.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("scan_record_id", "day", "runs", "failed", "errors_seen")
    )


def stream_scan_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the health stream over the whole scan log, then read the current result table."""
    base = work_dir(spark, "scan-health")
    out_path = os.path.join(base, "updates")
    q = start_scan_health(spark, log_files(tables_dir, "scan_log"), out_path, os.path.join(base, "ckpt"))
    q.awaitTermination()
    return current_health(spark, out_path)
