"""Archive operators: find expired stories and their user rows, copy them to the archive
tables skipping keys already there, remove them from the live tables, and count each step.

Every step is a join or a filter. Expired story ids are never collected: user rows follow
them through a semi-join, which shuffles on ``story_id`` and so spreads a heavy user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.functions.dates import day_cutoff
from storyloom.schemas import STORY_COLUMNS


def expired_stories(stories: DataFrame, as_of: str, interval_num: int = 30, interval_type: str = "DAY") -> DataFrame:
    """Stories whose ``date_updated`` is strictly before midnight of ``as_of`` minus the
    interval. NULL never expires."""
    return stories.filter(F.col("date_updated") < day_cutoff(as_of, interval_num, interval_type))


def expired_user_stories(user_stories: DataFrame, expired: DataFrame) -> DataFrame:
    """User rows, repeats kept, whose ``story_id`` is an expired story's."""
    return user_stories.join(expired.select("story_id"), "story_id", "left_semi").select(
        "user_id", "story_id"
    )


def archive_copy(
    archive: DataFrame, rows: DataFrame, key: list[str], key_unique: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Copy ``rows`` into ``archive`` unless their key is already there; the archive's row
    wins a clash. Rows are first made distinct on the key, unless ``key_unique`` says the
    source table already guarantees it (which saves a shuffle of whole rows). Returns
    ``(next_state, added)``."""
    once = rows if key_unique else rows.dropDuplicates(key)
    added = once.join(archive.select(*key), key, "left_anti")
    return archive.unionByName(added.select(archive.columns)), added


def archive_purge_stories(stories: DataFrame, as_of: str, interval_num: int = 30, interval_type: str = "DAY") -> DataFrame:
    """Live stories without the expired ones; rows with NULL ``date_updated`` stay."""
    cutoff = day_cutoff(as_of, interval_num, interval_type)
    return stories.filter(~F.coalesce(F.col("date_updated") < cutoff, F.lit(False)))


def archive_purge_user_stories(user_stories: DataFrame, expired: DataFrame) -> DataFrame:
    """Live user rows without those of expired stories; rows of missing stories stay."""
    return user_stories.join(expired.select("story_id"), "story_id", "left_anti").select(
        "user_id", "story_id"
    )


def key_clashes(
    stories: DataFrame,
    stories_archive: DataFrame,
    as_of: str,
    interval_num: int = 30,
    interval_type: str = "DAY",
) -> DataFrame:
    """Stories present both live and archived: whether all columns are equal (NULL equal to
    NULL) and whether the live row is expired."""
    a = stories_archive.select([F.col(c).alias(f"a_{c}") for c in STORY_COLUMNS])
    j = stories.join(a, stories["story_id"] == a["a_story_id"], "inner")
    same = F.lit(True)
    for c in STORY_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"a_{c}"))
    cutoff = day_cutoff(as_of, interval_num, interval_type)
    return j.select(
        "story_id",
        same.alias("same"),
        F.coalesce(F.col("date_updated") < cutoff, F.lit(False)).alias("live_expired"),
    )
