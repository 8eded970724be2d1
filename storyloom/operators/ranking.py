"""Ranking operators: rescoring stories and the front-page lists built from the scores.

A rerank is a row-wise projection of the stories table (no shuffle): every row gets a new
random term, rating and position computed from its own columns and the run's ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyloom.functions import ranking as R
from storyloom.settings import RankSettings


def scores(stories: DataFrame, s: RankSettings = RankSettings()) -> DataFrame:
    """Adds ``age_sec``, ``new_rating``, ``new_rand_mod`` and ``new_position``."""
    return stories.withColumns(
        {
            "age_sec": R.age_seconds(F.col("date_created"), s.as_of),
            "new_rating": R.vote_rating(F.col("up_votes"), F.col("down_votes")),
            "new_rand_mod": R.rank_jitter(F.col("story_id"), s.seed, s.jitter_ceiling),
        }
    ).withColumn(
        "new_position",
        R.story_position(
            F.col("age_sec"),
            F.col("new_rating"),
            F.col("new_rand_mod"),
            s.horizon_hours,
            s.rating_offset,
            s.rating_divisor,
        ),
    )


def rerank(stories: DataFrame, s: RankSettings = RankSettings(), formula: str = "ceil") -> DataFrame:
    """Recompute ``rand_mod``, ``rating`` and ``position`` of every row, dead stories too.

    The scores are assigned in order, random term, then rating, then position, so the
    position uses the new random term and rating. ``formula='alt'`` uses the alternative
    score that adds the random term before weighting. Other columns, ``date_updated``
    included, are unchanged.
    """
    cols = stories.columns
    scored = scores(stories, s)
    if formula == "alt":
        pos = R.story_position_alt(
            F.col("age_sec"), F.col("new_rating"), F.col("new_rand_mod"),
            s.horizon_hours, s.rating_offset, s.rating_divisor,
        )
    elif formula == "ceil":
        pos = F.col("new_position")
    else:
        raise ValueError(f"unknown formula {formula!r}")
    return scored.withColumns(
        {"rand_mod": F.col("new_rand_mod"), "rating": F.col("new_rating"), "position": pos}
    ).select(cols)


def front_page(stories: DataFrame, k: int = 30, s: RankSettings = RankSettings()) -> DataFrame:
    """The top ``k`` live stories by computed position (ties by ``story_id``), numbered 1..k.
    A top-k: each partition keeps its best ``k`` before one task merges them."""
    cand = scores(stories.filter(F.col("active")), s).filter(F.col("new_position").isNotNull())
    order = [F.col("new_position").desc(), F.col("story_id").asc()]
    top = cand.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("list_rank"),
        "story_id",
        "source_id",
        "url",
        "title",
        F.col("new_position").alias("position"),
    )


def source_front_page(stories: DataFrame, n: int = 5, s: RankSettings = RankSettings()) -> DataFrame:
    """The top ``n`` live stories of each source by computed position.

    The per-source limit is applied inside each partition before the shuffle as well as
    after it, so a hot source sends only its best ``n`` rows per partition to one task.
    """
    cand = scores(stories.filter(F.col("active")), s).filter(F.col("new_position").isNotNull())
    w = Window.partitionBy("source_id").orderBy(F.col("new_position").desc(), F.col("story_id").asc())
    ranked = cand.withColumn("list_rank", F.row_number().over(w)).filter(F.col("list_rank") <= n)
    return ranked.select(
        "source_id", F.col("list_rank").cast("int"), "story_id", F.col("new_position").alias("position")
    )
