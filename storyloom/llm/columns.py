"""Columns of tables whose names aren't known beforehand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots and other signs."""
    return F.col("`" + name.replace("`", "``") + "`")
