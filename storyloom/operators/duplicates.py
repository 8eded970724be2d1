"""Merging stories that are stored more than once under one source and URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.schemas import STORY_COLUMNS
from storyloom.session import broadcast_if, materialize

# Merged stories whose ids are shipped to every task that reads stories or user rows.
MAX_BROADCAST_STORIES = 5_000_000


def merge_duplicates(stories: DataFrame, user_stories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one row per ``(source_id, url)``, compared exactly, and point user rows at it.

    The survivor is the oldest id among the live rows, or among all if none is live. It gets the
    sums of the known votes. Returns the next states of both tables, stories with the number of
    rows ``merged`` into each; equal user rows are kept once.

    Groups are found from ids and votes alone. Only those of two or more rows are kept, so the
    wide tables are filtered where they are read, as long as the merged ids can be broadcast.
    """
    pair = ["source_id", "url"]
    best = F.min(F.struct(~F.coalesce("active", F.lit(False)), "story_id"))["story_id"]
    groups, n_groups = materialize(
        stories.groupBy(pair)
        .agg(best.alias("survivor"), F.sum("up_votes").alias("_up"), F.sum("down_votes").alias("_down"), F.count("*").alias("merged"))
        .where("merged > 1")
    )
    members = stories.select(*pair, "story_id").join(
        broadcast_if(groups.select(*pair, "survivor"), n_groups, MAX_BROADCAST_STORIES), pair
    )
    gone, n_gone = materialize(members.where("story_id != survivor").select("story_id", "survivor"))
    gone = broadcast_if(gone, n_gone, MAX_BROADCAST_STORIES)
    votes = groups.select(F.col("survivor").alias("story_id"), "_up", "_down", "merged")
    kept = stories.join(gone, "story_id", "left_anti").join(broadcast_if(votes, n_groups, MAX_BROADCAST_STORIES), "story_id", "left")
    several = F.col("merged").isNotNull()
    next_stories = kept.withColumns(
        {
            "up_votes": F.when(several, F.col("_up")).otherwise(F.col("up_votes")),
            "down_votes": F.when(several, F.col("_down")).otherwise(F.col("down_votes")),
            "merged": F.coalesce("merged", F.lit(1)),
        }
    ).select(*STORY_COLUMNS, "merged")
    next_users = user_stories.join(gone, "story_id", "left").select(
        "user_id", F.coalesce("survivor", "story_id").alias("story_id")
    ).distinct()
    return next_stories, next_users
