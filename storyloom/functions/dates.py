"""Column functions for the run's time (``as_of``) and cutoffs counted from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"SECOND", "MINUTE", "HOUR", "DAY", "WEEK", "MONTH", "QUARTER", "YEAR"}


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal, e.g. ``'2026-01-01 12:00:00'``."""
    return F.lit(value).cast("timestamp_ntz")


def day_cutoff(as_of: str, n: int, unit: str = "DAY") -> Column:
    """Midnight of ``as_of`` minus ``n`` units, as ``timestamp_ntz``."""
    unit = unit.upper()
    if unit not in _UNITS:
        raise ValueError(f"unknown interval unit {unit!r}")
    midnight = F.to_date(ts_literal(as_of)).cast("timestamp_ntz")
    return F.timestamp_add(unit, F.lit(-n), midnight)
