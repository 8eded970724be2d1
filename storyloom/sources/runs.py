"""Successive runs of the jobs over one folder of tables.

A run never changes a table in place. It writes each table's next state to a folder of its own
and records it in the small table ``<root>/commits``. Once the run is recorded as complete,
readers of the folder see its states, all at once. An attempt that stops half-way leaves files
that no record names; the next attempt writes new ones beside them.

A table is a list of folders that are read as one: its latest state, and the parts that runs have
appended since. Logs only ever get parts, so that their history is neither copied nor changed.
"""

from __future__ import annotations

import posixpath
import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

COMMIT_SCHEMA = "run_id string, name string, value string, at long"

#: Names of the records that are not about a table.
AS_OF, COMPLETE = "#as_of", "#complete"

#: Begins the names of records about rows that were appended to a table.
PART = "+"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any filesystem that Spark can read. No job runs for it."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(file)


def commits(spark: SparkSession, root: str) -> list[Row]:
    """The folder's records, oldest first: a few per run."""
    path = posixpath.join(root, "commits")
    if not path_exists(spark, path):
        return []
    return sorted(spark.read.schema(COMMIT_SCHEMA).parquet(path).collect(), key=lambda r: r["at"])


def record(spark: SparkSession, root: str, run_id: str, name: str, value: str) -> None:
    record_all(spark, root, [(run_id, name, value)])


def record_all(spark: SparkSession, root: str, records: list[tuple[str, str, str]]) -> None:
    # They go to one file, which appears whole or not at all.
    now = time.time_ns()
    run_ids, names, values = zip(*records, strict=True)
    rows = pa.table({"run_id": run_ids, "name": names, "value": values, "at": range(now, now + len(records))})
    spark.createDataFrame(rows).coalesce(1).write.mode("append").parquet(posixpath.join(root, "commits"))


def recorded(spark: SparkSession, root: str, run_id: str, name: str) -> str | None:
    return next((r["value"] for r in commits(spark, root) if (r["run_id"], r["name"]) == (run_id, name)), None)


def begin_run(spark: SparkSession, root: str, run_id: str, as_of: str) -> str | None:
    """Start or resume a run and return its time: that of its first attempt, if there was one.
    None means that the run is complete and nothing is left to write."""
    if recorded(spark, root, run_id, COMPLETE) is not None:
        return None
    first = recorded(spark, root, run_id, AS_OF)
    if first is None:
        record(spark, root, run_id, AS_OF, as_of)
    return first or as_of


def write_state(df: DataFrame, root: str, run_id: str, name: str, folders_by: str | None = None) -> str:
    """Write ``df`` as the run's state of ``name``, unless an earlier attempt at the run has. With
    ``folders_by``, each value of that column gets a folder of its own."""
    spark = df.sparkSession
    done = recorded(spark, root, run_id, name)
    if done is None:
        done = posixpath.join("runs", run_id, f"{name.removeprefix(PART)}-{uuid.uuid4().hex[:12]}.parquet")
        df.write.mode("errorifexists").parquet(posixpath.join(root, done), partitionBy=folders_by)
        record(spark, root, run_id, name, done)
    return _resolve(root, done)


def complete_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Make the run's states the current ones."""
    record(spark, root, run_id, COMPLETE, "")


def append_part(df: DataFrame, root: str, run_id: str, name: str) -> None:
    """Write ``df`` as rows that the run adds to ``name``, unless an earlier attempt at it has."""
    write_state(df, root, run_id, PART + name)


def adopt_tables(spark: SparkSession, root: str, tables: dict[str, list[str]]) -> None:
    """Start a folder of tables from states that lie elsewhere, given by the full paths of their
    parts. Nothing is copied, and runs over the folder leave those files as they are."""
    run_id = f"adopted-{uuid.uuid4().hex[:12]}"
    records = []
    for name, paths in tables.items():
        for i, path in enumerate(paths):
            part = f"{run_id}-{i}"
            records += [(part, PART + name if i else name, path)]
    parts = dict.fromkeys(run for run, _, _ in records)
    record_all(spark, root, records + [(part, COMPLETE, "") for part in parts])


def current_paths(rows: list[Row], root: str, name: str, first: str | None = None) -> list[str]:
    """What a reader of ``name`` reads: the state that the last complete run left and all parts
    appended to it, by the folder's records ``rows``. ``first`` is its state before any run."""
    values = {(r["run_id"], r["name"]): _resolve(root, r["value"]) for r in rows}
    paths = [first] if first else []
    for run in (r["run_id"] for r in rows if r["name"] == COMPLETE):
        if (run, name) in values:
            paths = [values[run, name]]
        if (run, PART + name) in values:
            paths.append(values[run, PART + name])
    return paths


def current_state(spark: SparkSession, root: str, name: str) -> str | None:
    """Where the last complete run that wrote ``name`` put it, or None if there is none."""
    return next(iter(current_paths(commits(spark, root), root, name)), None)


def _resolve(root: str, value: str) -> str:
    return value if "://" in value else posixpath.join(root, value)
