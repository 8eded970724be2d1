"""Shared pieces of the streaming jobs: where they keep checkpoints and outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.session import checkpoint_root
from storyloom.sources.runs import commits, write_state


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming run's checkpoint and output.

    It lies under the shared folder named by ``spark.checkpoint.dir``. Only a local session
    without that setting gets a temporary folder of its own, which is then recorded as the
    session's checkpoint folder.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")

def write_batch(rows: DataFrame, out_path: str, epoch: int) -> None:
    """Write a micro-batch's rows once. Each attempt has its own folder; the first that is
    complete counts, and a replayed batch keeps it."""
    write_state(rows.withColumn("epoch", F.lit(epoch).cast("long")), out_path, f"epoch-{epoch}", "rows")


def read_batches(spark: SparkSession, out_path: str) -> DataFrame | None:
    """The rows of all complete micro-batches with their ``epoch``, or None before the first."""
    paths = [os.path.join(out_path, r["value"]) for r in commits(spark, out_path) if r["name"] == "rows"]
    return spark.read.parquet(*paths) if paths else None


def stream_glob(path: str) -> str:
    """Source path for a file stream over a table stored as one file or as a folder of files.

    The last character is written as a one-character glob: a globbed path names the matching
    file, or the files inside the matching folder, on any Hadoop filesystem, without a check
    of what the path is.
    """
    if any(c in path for c in "*?[{"):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
