"""Reading and writing the scraper's tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files). Reads always
apply the declared schema from :mod:`storyloom.schemas`, so Parquet column pruning and filter
pushdown work and no type is guessed. Plain Parquet cannot be updated in place, so jobs write a
table's next state beside it (see :mod:`storyloom.sources.runs`), and reads find the latest.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from storyloom.schemas import LOGS, TABLES
from storyloom.sources.runs import adopt_tables, append_part, commits, complete_run, current_paths, path_exists, write_state


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table_files(spark: SparkSession, root: str, *names: str) -> dict[str, list[str]]:
    """The files or folders that hold the current states of the named tables: what the last complete
    runs left, or else ``<root>/<name>.parquet``, and all rows appended since. A log that no run
    has written yet has none."""
    records = commits(spark, root)
    out = {}
    for name in names:
        first = table_path(root, name)
        out[name] = current_paths(records, root, name, first)
        if name in LOGS and out[name][0] == first and not path_exists(spark, first):
            del out[name][0]
    return out


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read the current states of the named tables under ``root`` with their declared schemas."""
    return {
        name: spark.read.schema(TABLES[name]).parquet(*paths) if paths else spark.createDataFrame([], TABLES[name])
        for name, paths in table_files(spark, root, *names).items()
    }


def branch_tables(spark: SparkSession, root: str, new_root: str, *names: str) -> None:
    """Start the folder ``new_root`` from the current states of tables under ``root``, so that runs
    can be tried out: they read these tables, but write to the new folder alone."""
    full = root if "://" in root else os.path.abspath(root)
    adopt_tables(spark, new_root, table_files(spark, full, *names))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current state of one table; see :func:`read_tables`."""
    return read_tables(spark, root, name)[name]


def log_files(root: str, name: str) -> str:
    """A pattern that names all files of a log, those of later runs included, for a stream."""
    return os.path.join(root, f"{{{name}.parquet,runs/*/{name}-*.parquet}}")


def read_jdbc(
    spark: SparkSession, url: str, name: str, dbtable: str | None = None, **options: str
) -> DataFrame:
    """Read one of the scraper's tables from a database over JDBC, cast to its declared schema.

    ``options`` go to the JDBC source unchanged (user, password, partitionColumn, ...), so a
    large table can be read in parallel ranges of its key.
    """
    schema = TABLES[name]
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", dbtable or name)
        .options(**options)
        .load()
    )
    cols = {c.lower(): c for c in df.columns}
    return df.select([df[cols[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a completed write is already there.

    A job's outputs are functions of its inputs, so a rerun after a stop keeps the outputs
    the first attempt completed (marked by ``_SUCCESS``) and writes the rest. Nothing is ever
    deleted or overwritten: a folder left half-written by a crash makes the write fail, and
    the caller reruns into a new folder. Returns whether it wrote.
    """
    spark = df.sparkSession
    if path_exists(spark, path.rstrip("/") + "/_SUCCESS"):
        return False
    if path_exists(spark, path):
        raise FileExistsError(f"{path} holds an incomplete earlier write; rerun into a new folder")
    df.write.mode("errorifexists").parquet(path)
    return True


def write_table(df: DataFrame, root: str, name: str, run_id: str | None = None) -> str:
    """Write ``df`` as the next state of table ``name`` under ``root``, with the declared column
    order and types. It becomes current when run ``run_id`` completes; without one, at once."""
    out = df.select([df[f.name].cast(f.dataType) for f in TABLES[name].fields])
    if run_id is not None:
        return write_state(out, root, run_id, name)
    run_id = f"{name}-{uuid.uuid4().hex[:12]}"
    path = write_state(out, root, run_id, name)
    complete_run(df.sparkSession, root, run_id)
    return path


def append_run_rows(df: DataFrame, root: str, name: str, run_id: str) -> None:
    """Append a run's rows to a log, once per run. Readers see them when the run completes,
    together with all rows that were there before."""
    out = df.select([df[f.name].cast(f.dataType) for f in TABLES[name].fields])
    append_part(out.repartition(1), root, run_id, name)
