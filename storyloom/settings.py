"""Run settings of the scan, rank and archive jobs.

One frozen value object holds a run's options. ``as_of`` stands in for every
"now" and "today" of a run and ``seed`` for its random draws, so a run is repeatable: the same
inputs and settings give the same tables. Production callers pass the run's start time.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Run time used when a caller does not give one.
DEFAULT_AS_OF = "2026-01-01 12:00:00"


@dataclass(frozen=True)
class ScanSettings:
    as_of: str = DEFAULT_AS_OF
    seed: int = 42
    # Most queue entries one run scans.
    scan_record_limit: int = 1000
    # Days of story history that block a link from being scanned again.
    stored_links_age: int = 25
    # Characters kept from an article body, the three-dot ellipsis included.
    snippet_char_limit: int = 200
    # Re-read every link and upsert stories instead of appending new ones.
    update_stories: bool = False
    # Let links whose stored story is dead be scanned again, and upsert the results.
    retry_dead_links: bool = False
    # Parse at most this many new links per queue entry (a trial run); None parses all.
    link_limit: int | None = None
    # Scan only this source's entries, whatever their daily quota.
    source_id: int | None = None
    # Headers sent with every home-page request, and the referers drawn from.
    http_headers: tuple[tuple[str, str], ...] = ()
    referers: tuple[str, ...] = ("https://ref-a.example/", "https://ref-b.example/")
    # Fold stored text to ASCII: every character above code 127 becomes one space.
    ascii_only: bool = True

    def with_(self, **changes) -> "ScanSettings":
        return replace(self, **changes)

    @property
    def upsert(self) -> bool:
        return self.update_stories or self.retry_dead_links


@dataclass(frozen=True)
class RankSettings:
    as_of: str = DEFAULT_AS_OF
    seed: int = 42
    # Freshness horizon in hours; past it the freshness term turns negative.
    horizon_hours: int = 720
    rating_offset: int = 300
    rating_divisor: int = 30
    # The random term lies in 1..jitter_ceiling.
    jitter_ceiling: int = 50


@dataclass(frozen=True)
class ArchiveSettings:
    as_of: str = DEFAULT_AS_OF
    interval_num: int = 30
    interval_type: str = "DAY"
    # Columns that identify a user row; the whole row by default.
    user_key: tuple[str, ...] = field(default=("user_id", "story_id"))
