"""Session helpers shared by the jobs: shipping the package to executors, size-checked
broadcasts and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``storyloom`` importable in the Python workers of this application.

    The HTML operators run Python on the executors; a zip of the package is added once per
    application with ``addPyFile``, which is how Spark distributes Python code to a cluster.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="storyloom-pkg-")
        zip_path = os.path.join(out_dir, "storyloom.zip")
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for fname in files:
                    if fname.endswith(".py") or fname.endswith(".sql"):
                        full = os.path.join(base, fname)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(zip_path)
        _shipped.add(app)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unchanged and the join falls back to a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages by writing there. A local session without the setting gets a
    temporary folder of its own, recorded in the setting; a cluster session never does, as a
    machine-local folder would not survive the loss of an executor. Without the setting on a
    cluster this raises.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="storyloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once and return it with its row count.

    Used for the outputs of the Python parsers, which several results share. The rows are
    written once as a Parquet table in a new folder under the shared checkpoint folder and
    read back, which cuts the lineage: later joins of results derived from the same rows read
    them as independent inputs instead of re-deriving them, and the rows survive the loss of
    the executors that computed them. The count is observed during that single write.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    obs = Observation("materialized")
    path = f"{root.rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), int(obs.get["rows"])


def broadcast_if(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when its known row count is within ``max_rows``."""
    return F.broadcast(df) if n_rows <= max_rows else df


def cluster_settings(input_bytes: int, executor_cores_total: int) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of tables on a cluster with
    ``executor_cores_total`` cores.

    * Adaptive execution re-plans joins from run-time sizes, splits skewed join partitions and
      merges small ones toward 256 MB. Shuffles carry a fraction of the input (keys, parsed
      fields, page text only for chosen pages), so they start at one partition per GB of
      input, at least three per core and at most 100,000.
    * File splits of 256 MB keep scan tasks few and large.
    * Arrow batches of 1,000 rows bound the memory of the HTML step, whose rows carry whole
      pages.
    * Streams keep their deduplication and aggregation state in RocksDB, off the JVM heap.
    """
    partitions = min(max(3 * executor_cores_total, input_bytes // (1 << 30), 8), 100_000)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
