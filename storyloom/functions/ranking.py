"""Column functions of the story ranking, in exact integer arithmetic.

Doubles are not used for the scores: ``ceil(100 * (7 / 100))`` is 8 in floating point and 7
exactly. Divisions below divide a multiple of the divisor, so the quotient is an exact integer
as long as the operands stay below 2**53, which the score's ranges guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storyloom.functions.dates import ts_literal


def floor_div(a: Column, b: Column | int) -> Column:
    """Exact ``floor(a / b)`` for a positive divisor."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("long")


def ceil_div(a: Column, b: Column | int) -> Column:
    """Exact ``ceil(a / b)`` for a positive divisor."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a + F.pmod(-a, b)) / b).cast("long")


def round_half_away_div(a: Column, b: int) -> Column:
    """Exact ``a / b`` rounded half away from zero, for a positive divisor."""
    mag = floor_div(F.abs(a) * 2 + F.lit(b), 2 * b)
    return F.when(a < 0, -mag).otherwise(mag)


def vote_rating(up_votes: Column, down_votes: Column) -> Column:
    """Percentage of up-votes, rounded up; 0 without votes; NULL with a NULL vote."""
    total = up_votes + down_votes
    divisor = F.when(total == 0, F.lit(1)).otherwise(total)
    return ceil_div(up_votes * 100, divisor)


def rank_jitter(story_id: Column, seed: int = 42, ceiling: int = 50) -> Column:
    """Seeded term in ``1..ceiling``: the first 8 hex digits of ``md5('<story_id>:<seed>')``
    read as an unsigned integer, modulo ``ceiling``, plus one."""
    digest = F.md5(F.concat(story_id.cast("string"), F.lit(f":{seed}")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(ceiling)) + 1


# Longest age span a score uses, 838:59:59 in seconds; older and newer ages are clamped to it.
AGE_CLAMP_SECONDS = 838 * 3600 + 59 * 60 + 59


def age_seconds(date_created: Column, as_of: str, clamp: int = AGE_CLAMP_SECONDS) -> Column:
    """Whole seconds from ``date_created`` to ``as_of`` (negative if later), clamped to
    ``-clamp..clamp``. NULL stays NULL."""
    age = F.timestamp_diff("SECOND", date_created, ts_literal(as_of))
    return F.when(age.isNotNull(), F.least(F.greatest(age, F.lit(-clamp)), F.lit(clamp)))


def story_position(
    age: Column,
    rating: Column,
    rand_mod: Column,
    horizon_hours: int = 720,
    rating_offset: int = 300,
    rating_divisor: int = 30,
) -> Column:
    """Freshness times rating weight plus the random term, rounded up."""
    horizon = horizon_hours * 3600
    weighted = (F.lit(horizon) - age) * (rating + rating_offset)
    return ceil_div(weighted, 3600 * rating_divisor) + rand_mod


def story_position_alt(
    age: Column,
    rating: Column,
    rand_mod: Column,
    horizon_hours: int = 720,
    rating_offset: int = 300,
    rating_divisor: int = 30,
) -> Column:
    """The alternative score: the random term (in hours) is added to freshness before
    weighting, with no ceiling; rounded half away from zero."""
    horizon = horizon_hours * 3600
    weighted = (F.lit(horizon) - age + rand_mod * 3600) * (rating + rating_offset)
    return round_half_away_div(weighted, 3600 * rating_divisor)
