"""Story operators: from parsed fields to story rows, and saving them by append or upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyloom.functions.dates import ts_literal
from storyloom.functions.text import ascii_fold, is_live, snippet
from storyloom.schemas import STORY_COLUMNS, STORIES
from storyloom.session import bounded_broadcast, materialize

# Upsert keys shipped to every task that reads the stories table.
MAX_BROADCAST_KEYS = 2_000_000


def finish_story_fields(
    fields: DataFrame, snippet_limit: int = 200, ascii_only: bool = True
) -> DataFrame:
    """Turn parsed ``title, author, body`` into stored story fields, in this order:
    snippet from the body, then liveness and the empty-author rule, and last the ASCII fold
    of url, title, author and snippet. ``body`` is replaced by ``snippet``."""
    out = (
        fields.withColumn("snippet", snippet(F.col("body"), snippet_limit))
        .withColumn("active", is_live(F.col("title"), F.col("body")))
        .withColumn("author", F.coalesce(F.col("author"), F.lit("")))
        .drop("body")
    )
    if ascii_only:
        out = out.withColumns({c: ascii_fold(F.col(c)) for c in ("url", "title", "author", "snippet")})
    return out


def story_conform(parsed: DataFrame) -> DataFrame:
    """Add the story model's defaults to parsed stories: votes 0, rating 100, position 0;
    ``story_id``, ``rand_mod`` and both dates stay NULL until the story is saved."""
    return parsed.withColumns(
        {
            "up_votes": F.lit(0).cast("long"),
            "down_votes": F.lit(0).cast("long"),
            "rating": F.lit(100).cast("long"),
            "position": F.lit(0).cast("long"),
            "story_id": F.lit(None).cast("long"),
            "rand_mod": F.lit(None).cast("long"),
            "date_created": F.lit(None).cast("timestamp_ntz"),
            "date_updated": F.lit(None).cast("timestamp_ntz"),
        }
    ).withColumn("source_id", F.col("source_id").cast("long"))


def max_story_id(stories: DataFrame, stories_archive: DataFrame) -> int:
    """The highest story id in the live and archive tables, 0 if none. One global aggregate
    with map-side partial maxima over the id column only; one number reaches the driver."""
    ids = stories.select("story_id").unionByName(stories_archive.select("story_id"))
    top = ids.agg(F.max("story_id")).first()[0]
    return top or 0


def assign_story_ids(new_rows: DataFrame, stories: DataFrame, stories_archive: DataFrame) -> DataFrame:
    """Number new story rows without gaps from one above every existing id, by ``queue_order``, then
    ``link_pos``.

    No global sort: each queue entry (at most ``k`` of them) gets a block of ids as long as its
    rows are many, starting at a running sum over the entries, and numbers its own rows, which are
    links of one page. The numbers follow from the rows alone, so a recomputed task gives the same.
    """
    w = Window.orderBy("queue_order").rowsBetween(Window.unboundedPreceding, -1)
    blocks = new_rows.groupBy("queue_order").count().select(
        "queue_order", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("block_start")
    )
    base = max_story_id(stories, stories_archive)
    place = F.row_number().over(Window.partitionBy("queue_order").orderBy("link_pos"))
    return (
        new_rows.withColumn("_place", place)
        .join(F.broadcast(blocks), "queue_order")
        .withColumn("story_id", F.lit(base) + F.col("block_start") + F.col("_place"))
        .drop("block_start", "_place")
    )


def new_story_rows(saved: DataFrame, as_of: str) -> DataFrame:
    """Story rows as an insert creates them: parsed fields, dates ``as_of``, votes 0, the
    table's defaults for the scores (rating 100, position 0, no random term)."""
    now = ts_literal(as_of)
    return saved.withColumns(
        {
            "date_created": now,
            "date_updated": now,
            "up_votes": F.lit(0).cast("long"),
            "down_votes": F.lit(0).cast("long"),
            "rating": F.lit(100).cast("long"),
            "rand_mod": F.lit(None).cast("long"),
            "position": F.lit(0).cast("long"),
        }
    )


def to_story_table(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType) for f in STORIES.fields])


def story_append(stories: DataFrame, inserted: DataFrame) -> DataFrame:
    """Next state of the stories table after an append: every stored row untouched plus the
    inserted rows, repeated links included."""
    return to_story_table(stories).unionByName(to_story_table(inserted))


def story_upsert(
    stories: DataFrame, parsed: DataFrame, as_of: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Save parsed links by upsert on ``(source_id, url)``.

    ``parsed`` rows carry ``apply_order`` (entry then link order). For each pair the last
    occurrence wins. Stored rows with the pair get its title, author, snippet and active and
    ``date_updated = as_of``; a new pair yields one insert candidate. Returns
    ``(next_state_without_inserts, updated_rows, insert_candidates)``; the caller assigns ids
    to the insert candidates and unions them in.
    """
    w = Window.partitionBy("source_id", "url").orderBy(F.col("apply_order").desc())
    last = (
        parsed.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )
    pair = ["source_id", "url"]
    parsed_fields = ["title", "author", "snippet", "active"]
    # The pairs are bounded by the run's links; broadcast without their text when they are few,
    # so that stories are sorted out where they are read. The few that match are kept aside once.
    pairs = bounded_broadcast(last.select(pair), MAX_BROADCAST_KEYS)
    stored, _ = materialize(stories.join(pairs, pair, "left_semi").drop(*parsed_fields, "date_updated"))
    updated = (
        stored.join(last.select(*pair, *parsed_fields), pair)
        .withColumn("date_updated", ts_literal(as_of))
        .select(STORY_COLUMNS)
    )
    untouched = stories.join(pairs, pair, "left_anti").select(STORY_COLUMNS)
    inserts = last.join(stored.select(pair).distinct(), pair, "left_anti")
    return untouched.unionByName(updated), updated, inserts
