"""Command line: run one job over a folder of tables.

    python -m storyloom scan    --tables IN --out OUT [--as-of TS] [--run-id ID] [--source-id ID]
        [--update-stories] [--retry-dead-links] [--link-limit N] [--limit K]
    python -m storyloom archive --tables IN --out OUT [--as-of TS] [--run-id ID] [--days N]
    python -m storyloom rerank  --tables IN --out OUT [--as-of TS] [--seed S]
    python -m storyloom ingest  --raw RAW_CRAWL_FILES --out OUT
    python -m storyloom cluster  --tables IN --out OUT [--digits N]
    python -m storyloom merge    --tables IN --out OUT
    python -m storyloom reparse  --tables IN --out OUT [--as-of TS]
    python -m storyloom backfill --tables IN --out OUT [--as-of TS] [--seed S]

On a cluster: ``spark-submit --py-files storyloom.zip storyloom/__main__.py scan ...``.

Each job writes the next states of the tables it changes and its log rows under ``--out``;
see the README for what each writes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession


def _now() -> str:
    return dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def main(argv: list[str] | None = None) -> dict:
    p = argparse.ArgumentParser(prog="storyloom")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("scan", "archive", "rerank", "cluster", "merge", "reparse", "backfill"):
        j = sub.add_parser(name)
        j.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        j.add_argument("--out", required=True, help="folder for the outputs of this run")
        j.add_argument("--as-of", default=None, help="run time, 'YYYY-MM-DD HH:MM:SS' (default: now)")
        j.add_argument("--seed", type=int, default=42)
        if name in ("scan", "archive"):
            j.add_argument("--run-id", default=None, help="name of this run; give the same one to resume it after a stop")
    scan = sub.choices["scan"]
    scan.add_argument("--source-id", type=int, default=None)
    scan.add_argument("--update-stories", action="store_true")
    scan.add_argument("--retry-dead-links", action="store_true")
    scan.add_argument("--link-limit", type=int, default=None)
    scan.add_argument("--limit", type=int, default=1000, help="most queue entries per run")
    sub.choices["archive"].add_argument("--days", type=int, default=30)
    sub.choices["cluster"].add_argument("--digits", type=int, default=2, help="the crawl gets 16 to this power folders")
    ingest = sub.add_parser("ingest")
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"storyloom-{args.job}").getOrCreate()
    if args.job == "ingest":
        from storyloom.sources.crawl import ingest_crawl

        return ingest_crawl(spark, args.raw, args.out)
    as_of = args.as_of or _now()
    if args.job == "cluster":
        from storyloom.sources.crawl import cluster_crawl

        return {"crawl_pages": cluster_crawl(spark, args.tables, args.out, args.digits)}
    if args.job in ("merge", "reparse", "backfill"):
        from storyloom.plans import upkeep

        if args.job == "merge":
            return {"merged": upkeep.run_merge_duplicates(spark, args.tables, args.out).count()}
        if args.job == "reparse":
            return {"refreshed": upkeep.run_reparse(spark, args.tables, args.out, as_of).where("refreshed").count()}
        return {"added": upkeep.run_backfill(spark, args.tables, args.out, as_of, args.seed).count()}
    if args.job == "scan":
        from storyloom.plans.common import SCAN_TABLES, load
        from storyloom.plans.scan import run_scan
        from storyloom.settings import ScanSettings

        settings = ScanSettings(
            as_of=as_of,
            seed=args.seed,
            scan_record_limit=args.limit,
            source_id=args.source_id,
            update_stories=args.update_stories,
            retry_dead_links=args.retry_dead_links,
            link_limit=args.link_limit,
        )
        return run_scan(load(spark, args.tables, *SCAN_TABLES), args.out, settings, args.run_id)
    if args.job == "archive":
        from storyloom.plans.archive import run_archive
        from storyloom.settings import ArchiveSettings

        return run_archive(spark, args.tables, args.out, ArchiveSettings(as_of=as_of, interval_num=args.days), args.run_id)
    from storyloom.plans.rank import run_rerank
    from storyloom.settings import RankSettings

    return {"stories": run_rerank(spark, args.tables, args.out, RankSettings(as_of=as_of, seed=args.seed))}


if __name__ == "__main__":
    print(json.dumps(main(), default=str))
