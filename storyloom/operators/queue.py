"""Scan-queue operators: daily quota reset, eligibility, the run's top-k entries, the rules
attached to each entry, and the queue's next state after a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyloom.functions.dates import ts_literal
from storyloom.functions.links import site_host
from storyloom.operators.extract import source_rules_long
from storyloom.operators.numbering import number_rows
from storyloom.schemas import ROLES, SCOPE_FALLBACK_ROLES, TAG_DEFS

QUEUE_COLUMNS = [
    "scan_record_id",
    "source_id",
    "daily_scan_frequency",
    "scanned_today_count",
    "last_scan_result",
    "last_scanned",
]

# The registry, rules and selector tables are small dimension tables. Joins against them are
# left to the planner, which broadcasts them under spark.sql.autoBroadcastJoinThreshold (sized
# from file statistics, re-checked at run time by adaptive execution) and shuffles otherwise.


def is_active(active):
    """A source flag is on when, upper-cased, it is exactly ``Y`` (``' Y'`` and NULL are off)."""
    return F.coalesce(F.upper(active) == "Y", F.lit(False))


def quota_reset(scan_queue: DataFrame, as_of: str) -> DataFrame:
    """Zero the daily count of entries last scanned on a date before the date of ``as_of``.
    A NULL ``last_scanned`` leaves the count alone."""
    before_today = F.to_date("last_scanned") < F.to_date(ts_literal(as_of))
    return scan_queue.withColumn(
        "scanned_today_count",
        F.when(before_today, F.lit(0).cast("long")).otherwise(F.col("scanned_today_count")),
    ).select(QUEUE_COLUMNS)


def source_filter(
    queue: DataFrame, news_sources: DataFrame, source_id: int | None = None
) -> DataFrame:
    """Queue entries eligible for scanning, with the source's name and URLs.

    The source must be registered and active. Without ``source_id`` the entry must be under
    its daily quota (NULL on either side is not); with it, the entry must belong to that
    source, whatever its counts.
    """
    srcs = news_sources.filter(is_active(F.col("active"))).select(
        "source_id", "name", "base_url", "home_url"
    )
    if source_id is None:
        q = queue.filter(F.col("scanned_today_count") < F.col("daily_scan_frequency"))
    else:
        q = queue.filter(F.col("source_id") == F.lit(int(source_id)).cast("long"))
    return q.join(srcs, "source_id", "inner").select(*QUEUE_COLUMNS, "name", "base_url", "home_url")


def due_sources(eligible: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` eligible entries scanned longest ago, never-scanned ones first, ties by
    ``scan_record_id``; ``queue_order`` numbers them in that order (the run's scan order).

    A top-k: each partition keeps its best ``k`` and one task merges them, so at most ``k``
    rows ever meet in one place.
    """
    top = eligible.orderBy(F.asc_nulls_first("last_scanned"), F.asc("scan_record_id")).limit(k)
    w = Window.orderBy(F.asc_nulls_first("last_scanned"), F.asc("scan_record_id"))
    return top.withColumn("queue_order", F.row_number().over(w))


def source_rules(
    scan_queue: DataFrame, source_tags: DataFrame, tag_defs: DataFrame
) -> DataFrame:
    """One row per queue entry and role with the selector definition attached, as stored;
    all selector fields NULL when the source has no rules row or the id is unknown."""
    entries = scan_queue.select(
        "scan_record_id", "source_id", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role")
    )
    long = source_rules_long(source_tags)
    out = entries.join(long, ["source_id", "role"], "left").join(tag_defs, "parsing_tag_id", "left")
    return out.select(
        "scan_record_id",
        "source_id",
        "role",
        "parsing_tag_id",
        *[f.name for f in TAG_DEFS.fields if f.name != "parsing_tag_id"],
    )


def rule_audit(
    scan_queue: DataFrame, news_sources: DataFrame, source_tags: DataFrame, tag_defs: DataFrame
) -> DataFrame:
    """Per queue entry, what would stop a scan from working fully: unknown or inactive source,
    no home URL, no rules row, and the roles whose selector is unset or unknown. Container
    roles of the article page whose selector is missing mean the whole page, so they are not
    reported."""
    srcs = news_sources.select(
        "source_id",
        F.lit(True).alias("_known"),
        is_active(F.col("active")).alias("_active"),
        (F.col("home_url").isNotNull() & (F.col("home_url") != "")).alias("_home"),
    )
    ids = tag_defs.select("parsing_tag_id", F.lit(True).alias("_def"))
    long = source_rules_long(source_tags).join(ids, "parsing_tag_id", "left")
    checked = [r for r in ROLES if r not in SCOPE_FALLBACK_ROLES]
    missing = long.filter(F.col("role").isin(checked) & F.col("_def").isNull())
    per_source = (
        source_tags.select("source_id")
        .join(
            missing.groupBy("source_id").agg(F.array_sort(F.collect_list("role")).alias("_missing")),
            "source_id",
            "left",
        )
        .select("source_id", F.lit(True).alias("_rules"), "_missing")
    )
    return (
        scan_queue.select("scan_record_id", "source_id")
        .join(srcs, "source_id", "left")
        .join(per_source, "source_id", "left")
        .select(
            "scan_record_id",
            "source_id",
            F.coalesce("_known", F.lit(False)).alias("source_known"),
            F.coalesce("_active", F.lit(False)).alias("active"),
            F.coalesce("_home", F.lit(False)).alias("has_home_url"),
            F.coalesce("_rules", F.lit(False)).alias("has_rules"),
            F.when(F.col("_rules").isNull(), F.array_sort(F.array(*[F.lit(r) for r in ROLES])))
            .otherwise(F.coalesce("_missing", F.array().cast("array<string>")))
            .alias("missing_roles"),
        )
    )


def fetch_requests(
    due: DataFrame,
    http_headers: tuple[tuple[str, str], ...] = (),
    referers: tuple[str, ...] = (),
    seed: int = 42,
) -> DataFrame:
    """Request rows for an outside crawler: each due entry's home page with the headers the
    request carries. ``Host`` is the source's own host; ``Referer`` is drawn per entry from
    ``referers`` by a seeded hash. ``headers`` is the full header map."""
    # Host and Referer are set per request and replace base headers of the same name.
    kept = [(k, v) for k, v in http_headers if k not in ("Host", "Referer")]
    base = F.create_map(*[F.lit(x) for kv in kept for x in kv]) if kept else None
    host = site_host(F.col("base_url"))
    if referers:
        idx = F.pmod(F.xxhash64(F.col("scan_record_id"), F.lit(seed)), F.lit(len(referers))) + 1
        referer = F.element_at(F.array(*[F.lit(r) for r in referers]), idx.cast("int"))
    else:
        referer = F.lit(None).cast("string")
    own = F.map_from_entries(
        F.filter(
            F.array(
                F.struct(F.lit("Host").alias("k"), host.alias("v")),
                F.struct(F.lit("Referer").alias("k"), referer.alias("v")),
            ),
            lambda e: e["v"].isNotNull(),
        )
    )
    headers = own if base is None else F.map_concat(base, own)
    return due.select(
        "scan_record_id",
        F.col("home_url").alias("url"),
        host.alias("host"),
        referer.alias("referer"),
        headers.alias("headers"),
    )


def queue_advance(queue_after_reset: DataFrame, scanned: DataFrame, as_of: str) -> DataFrame:
    """Next state of the queue: each scanned entry (failed ones too) counts one more scan and
    records its status and ``as_of``; other entries are as after the quota reset.
    ``scanned`` holds ``(scan_record_id, status)`` for the run's at most ``k`` entries."""
    s = F.broadcast(scanned.select("scan_record_id", F.col("status").alias("_status"), F.lit(True).alias("_hit")))
    hit = F.col("_hit").isNotNull()
    return (
        queue_after_reset.join(s, "scan_record_id", "left")
        .withColumns(
            {
                "scanned_today_count": F.when(hit, F.col("scanned_today_count") + 1).otherwise(
                    F.col("scanned_today_count")
                ),
                "last_scan_result": F.when(hit, F.col("_status")).otherwise(F.col("last_scan_result")),
                "last_scanned": F.when(hit, ts_literal(as_of)).otherwise(F.col("last_scanned")),
            }
        )
        .select(QUEUE_COLUMNS)
    )


def scan_priority(eligible: DataFrame, scan_log: DataFrame, as_of: str) -> DataFrame:
    """Number the entries that may be scanned by the new stories each should have by now.

    ``new_per_hour`` is what an entry's scans found after its first one, over the hours between its
    first and last scan; equal log rows count once, later ones than ``as_of`` not at all. It is NULL
    without two scans at different times. ``expected_new`` carries it on from the last scan to
    ``as_of``. ``scan_order`` puts NULL first, then the highest, ties by ``scan_record_id``.
    """
    hours = lambda start, end: F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000)
    by_time = (
        scan_log.where(F.col("last_logged") <= ts_literal(as_of)).distinct()
        .groupBy("scan_record_id", "last_logged").agg(F.sum("new_stories").alias("new"))
    )
    history = by_time.groupBy("scan_record_id").agg(
        (F.sum("new") - F.min_by("new", "last_logged")).alias("new"), F.min("last_logged").alias("first"), F.max("last_logged").alias("last")
    )
    rated = eligible.join(history, "scan_record_id", "left").select(
        "scan_record_id",
        "source_id",
        F.when(F.col("last") > F.col("first"), F.col("new") / hours(F.col("first"), F.col("last"))).alias("new_per_hour"),
        "last",
    )
    expected = rated.withColumn("expected_new", F.col("new_per_hour") * hours(F.col("last"), ts_literal(as_of))).drop("last")
    numbered = number_rows(expected, [F.desc_nulls_first("expected_new"), F.asc("scan_record_id")], "scan_order")
    return numbered.withColumn("scan_order", F.col("scan_order").cast("int"))
