"""The archive job and its steps as queries over the tables.

Stories not updated within the retention interval move to ``stories_archive`` and their user
rows to ``user_stories_archive``; each table's counts are logged. The archive copy is written
before the live tables are pruned, so a stop between the two leaves rows in both places, which
a rerun absorbs (the copy skips keys already archived), rather than losing rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.operators import archive as A
from storyloom.plans.common import load
from storyloom.schemas import STORY_COLUMNS
from storyloom.settings import ArchiveSettings
from storyloom.sources.runs import begin_run, complete_run
from storyloom.sources.tables import append_run_rows, write_table

ARCHIVE_TABLES = ("stories", "stories_archive", "user_stories", "user_stories_archive")


class ArchiveRun:
    def __init__(self, tables: dict[str, DataFrame], settings: ArchiveSettings = ArchiveSettings()):
        self.t = tables
        self.s = settings

    @property
    def _interval(self):
        return self.s.as_of, self.s.interval_num, self.s.interval_type

    @property
    def expired(self) -> DataFrame:
        return A.expired_stories(self.t["stories"], *self._interval)

    @property
    def expired_users(self) -> DataFrame:
        return A.expired_user_stories(self.t["user_stories"], self.expired)

    @property
    def stories_archive_copy(self) -> tuple[DataFrame, DataFrame]:
        # story_id is the stories table's key, so expired rows are already unique on it.
        return A.archive_copy(self.t["stories_archive"], self.expired, ["story_id"], key_unique=True)

    @property
    def user_archive_copy(self) -> tuple[DataFrame, DataFrame]:
        return A.archive_copy(self.t["user_stories_archive"], self.expired_users, list(self.s.user_key))

    @property
    def stories_purged(self) -> DataFrame:
        return A.archive_purge_stories(self.t["stories"], *self._interval)

    @property
    def user_stories_purged(self) -> DataFrame:
        return A.archive_purge_user_stories(self.t["user_stories"], self.expired)

    def log(self) -> DataFrame:
        """Two rows, ``stories`` then ``user_stories``: rows found expired, added to the
        archive and deleted from the live table. One aggregation over tagged rows, seeded with
        a zero row per table so an empty run still logs both."""
        spark = self.t["stories"].sparkSession

        def tagged(df: DataFrame, table: str, found: int, added: int) -> DataFrame:
            return df.select(
                F.lit(table).alias("table_name"), F.lit(found).alias("f"), F.lit(added).alias("a")
            )

        seed = spark.createDataFrame([("stories", 0, 0), ("user_stories", 0, 0)], "table_name string, f int, a int")
        rows = (
            seed.unionByName(tagged(self.expired, "stories", 1, 0))
            .unionByName(tagged(self.stories_archive_copy[1], "stories", 0, 1))
            .unionByName(tagged(self.expired_users, "user_stories", 1, 0))
            .unionByName(tagged(self.user_archive_copy[1], "user_stories", 0, 1))
        )
        g = rows.groupBy("table_name").agg(
            F.sum("f").cast("long").alias("records_found"), F.sum("a").cast("long").alias("records_archived")
        )
        return g.select(
            "table_name", "records_found", "records_archived", F.col("records_found").alias("records_deleted")
        ).orderBy("table_name")


def run_archive(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    run_id: str | None = None,
) -> dict:
    """Run the archive job from ``tables_dir`` into ``out_dir``.

    Order of writes: both archive tables, then both pruned live tables, then the log rows.
    The log counts are computed before anything is written, from the inputs. The tables' new
    states become current together when the run completes; a rerun after a stop, under the same
    ``run_id``, keeps the first attempt's time and tables. A complete run is left as it is, and
    the result says ``already_complete``.
    """
    run_id = run_id or "archive-" + settings.as_of.replace(" ", "T").replace(":", "")
    as_of = begin_run(spark, out_dir, run_id, settings.as_of)
    if as_of is None:
        return {"run_id": run_id, "already_complete": True, "log": []}
    run = ArchiveRun(load(spark, tables_dir, *ARCHIVE_TABLES), replace(settings, as_of=as_of))
    log_rows = run.log().collect()  # two rows
    write_table(run.stories_archive_copy[0], out_dir, "stories_archive", run_id)
    write_table(run.user_archive_copy[0], out_dir, "user_stories_archive", run_id)
    write_table(run.stories_purged, out_dir, "stories", run_id)
    write_table(run.user_stories_purged, out_dir, "user_stories", run_id)
    append_run_rows(spark.createDataFrame(log_rows, run.log().schema), out_dir, "archive_log", run_id)
    complete_run(spark, out_dir, run_id)
    return {"run_id": run_id, "log": [r.asDict() for r in log_rows]}


# -- queries ---------------------------------------------------------------------------------


def _run(spark, tables_dir, as_of):
    return ArchiveRun(load(spark, tables_dir, *ARCHIVE_TABLES), ArchiveSettings(as_of=as_of))


def expired_stories(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """Live stories not updated since the retention cutoff."""
    return _run(spark, tables_dir, as_of).expired.select(STORY_COLUMNS)


def expired_user_stories(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """User rows of expired stories, repeats kept."""
    return _run(spark, tables_dir, as_of).expired_users


def archive_copy_stories(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """Next state of the story archive."""
    return _run(spark, tables_dir, as_of).stories_archive_copy[0].select(STORY_COLUMNS)


def archive_copy_user_stories(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """Next state of the user-row archive."""
    return _run(spark, tables_dir, as_of).user_archive_copy[0].select("user_id", "story_id")


def archive_purge_stories(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """Next state of the live stories table."""
    return _run(spark, tables_dir, as_of).stories_purged.select(STORY_COLUMNS)


def archive_purge_user_stories(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """Next state of the live user rows."""
    return _run(spark, tables_dir, as_of).user_stories_purged


def archive_log(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """The archive run's per-table counts."""
    return _run(spark, tables_dir, as_of).log()


def archive_stories(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """The archive run as a query: its log rows, computed from the inputs without writing."""
    return _run(spark, tables_dir, as_of).log()


def archive_key_clashes(spark: SparkSession, tables_dir: str, as_of: str = ArchiveSettings.as_of) -> DataFrame:
    """Stories both live and archived, as an interrupted archive run leaves them."""
    t = load(spark, tables_dir, "stories", "stories_archive")
    s = ArchiveSettings(as_of=as_of)
    return A.key_clashes(t["stories"], t["stories_archive"], s.as_of, s.interval_num, s.interval_type)


# -- the same results stated in DuckDB SQL, for the tests; default settings: as_of
# 2026-01-01 12:00:00, 30 days.

_EXPIRED_CTE = """expired AS (
    SELECT * FROM stories WHERE date_updated < TIMESTAMP '2025-12-02 00:00:00'
), expired_users AS (
    SELECT u.user_id, u.story_id FROM user_stories u
    WHERE u.story_id IN (SELECT story_id FROM expired)
)"""

_STORY_COLS = (
    "story_id, url, title, author, snippet, source_id, active, date_created, date_updated, "
    "up_votes, down_votes, rating, rand_mod, position"
)

EXPIRED_STORIES_SQL = f"WITH {_EXPIRED_CTE} SELECT {_STORY_COLS} FROM expired"

EXPIRED_USER_STORIES_SQL = f"WITH {_EXPIRED_CTE} SELECT user_id, story_id FROM expired_users"

ARCHIVE_COPY_STORIES_SQL = f"""WITH {_EXPIRED_CTE}
SELECT {_STORY_COLS} FROM stories_archive
UNION ALL
SELECT {_STORY_COLS} FROM expired e
WHERE NOT EXISTS (SELECT 1 FROM stories_archive a WHERE a.story_id = e.story_id)"""

ARCHIVE_COPY_USER_STORIES_SQL = f"""WITH {_EXPIRED_CTE}
SELECT user_id, story_id FROM user_stories_archive
UNION ALL
SELECT DISTINCT user_id, story_id FROM expired_users e
WHERE NOT EXISTS (
    SELECT 1 FROM user_stories_archive a WHERE a.user_id = e.user_id AND a.story_id = e.story_id
)"""

ARCHIVE_PURGE_STORIES_SQL = f"""SELECT {_STORY_COLS} FROM stories
WHERE date_updated IS NULL OR date_updated >= TIMESTAMP '2025-12-02 00:00:00'"""

ARCHIVE_PURGE_USER_STORIES_SQL = f"""WITH {_EXPIRED_CTE}
SELECT user_id, story_id FROM user_stories
WHERE story_id NOT IN (SELECT story_id FROM expired)"""

ARCHIVE_LOG_SQL = f"""WITH {_EXPIRED_CTE},
added_stories AS (
    SELECT count(*) AS n FROM expired e
    WHERE NOT EXISTS (SELECT 1 FROM stories_archive a WHERE a.story_id = e.story_id)
), added_users AS (
    SELECT count(*) AS n FROM (
        SELECT DISTINCT user_id, story_id FROM expired_users e
        WHERE NOT EXISTS (
            SELECT 1 FROM user_stories_archive a
            WHERE a.user_id = e.user_id AND a.story_id = e.story_id
        )
    )
)
SELECT 'stories' AS table_name, (SELECT count(*) FROM expired) AS records_found,
       (SELECT n FROM added_stories) AS records_archived,
       (SELECT count(*) FROM expired) AS records_deleted
UNION ALL
SELECT 'user_stories', (SELECT count(*) FROM expired_users), (SELECT n FROM added_users),
       (SELECT count(*) FROM expired_users)"""

ARCHIVE_KEY_CLASHES_SQL = """SELECT s.story_id,
    (s.url IS NOT DISTINCT FROM a.url AND s.title IS NOT DISTINCT FROM a.title
     AND s.author IS NOT DISTINCT FROM a.author AND s.snippet IS NOT DISTINCT FROM a.snippet
     AND s.source_id IS NOT DISTINCT FROM a.source_id AND s.active IS NOT DISTINCT FROM a.active
     AND s.date_created IS NOT DISTINCT FROM a.date_created
     AND s.date_updated IS NOT DISTINCT FROM a.date_updated
     AND s.up_votes IS NOT DISTINCT FROM a.up_votes AND s.down_votes IS NOT DISTINCT FROM a.down_votes
     AND s.rating IS NOT DISTINCT FROM a.rating AND s.rand_mod IS NOT DISTINCT FROM a.rand_mod
     AND s.position IS NOT DISTINCT FROM a.position) AS same,
    coalesce(s.date_updated < TIMESTAMP '2025-12-02 00:00:00', false) AS live_expired
FROM stories s JOIN stories_archive a ON a.story_id = s.story_id"""
