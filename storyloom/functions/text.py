"""Column functions for stored text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_fold(col: Column) -> Column:
    """Replace every character above code 127 with one space.

    Java regular expressions match by code point, so an emoji or any other character outside
    the Basic Multilingual Plane becomes exactly one space. NULL stays NULL.
    """
    return F.regexp_replace(col, r"[^\x00-\x7F]", " ")


def snippet(body: Column, limit: int = 200) -> Column:
    """The first ``limit - 3`` characters of a non-empty body followed by ``...``.

    The ellipsis is added even when the body is shorter than the limit; NULL and ``''`` pass
    through unchanged. Characters are code points.
    """
    if limit < 3:
        raise ValueError("snippet limit must be at least 3")
    return F.when(
        F.length(body) > 0, F.concat(F.substring(body, 1, limit - 3), F.lit("..."))
    ).otherwise(body)


def is_live(title: Column, body: Column) -> Column:
    """A parsed story is live when both title and body have content (never NULL)."""
    return F.coalesce((F.length(title) > 0) & (F.length(body) > 0), F.lit(False))
