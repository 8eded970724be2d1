"""A crawl clustered by fetch key gives the same pages, from a few of its folders."""

from pyspark.sql import functions as F

from storyloom.functions.links import fetch_key
from storyloom.operators.links import folders_of, lookup_pages
from storyloom.plans.common import SCAN_TABLES
from storyloom.plans.scan import page_lookup, scan_one_source
from storyloom.sources.crawl import cluster_crawl, table_scan
from storyloom.sources.tables import branch_tables, read_table


def test_lookups_read_only_the_folders_of_their_keys(spark, mid_dir, scratch, capsys):
    branch_tables(spark, mid_dir, scratch, *SCAN_TABLES)
    cluster_crawl(spark, scratch, scratch)
    plain, clustered = (read_table(spark, folder, "crawl_pages") for folder in (mid_dir, scratch))
    assert clustered.drop("key_bucket").exceptAll(plain).count() == 0 == plain.exceptAll(clustered.drop("key_bucket")).count()
    assert table_scan(spark, scratch, "crawl_pages").columns == plain.columns

    homes = read_table(spark, scratch, "news_sources").where("home_url is not null").orderBy("source_id").limit(3)
    keys = homes.select(fetch_key(F.col("home_url")).alias("_fk"))
    part = folders_of(clustered, keys)
    part.explain()
    assert "PartitionFilters: [key_bucket" in capsys.readouterr().out
    size = lambda pages: pages.agg(F.sum(F.length("html"))).first()[0]
    assert 0 < size(part) < size(clustered) / 20
    found = [set(map(tuple, lookup_pages(homes, pages, "home_url").select("source_id", "page_id", "html").collect())) for pages in (plain, clustered)]
    assert found[0] == found[1] and any(page for _, page, _ in found[0])


def test_queries_agree_on_both_layouts(spark, small_dir, scratch):
    branch_tables(spark, small_dir, scratch, *SCAN_TABLES)
    cluster_crawl(spark, scratch, scratch, digits=1)
    for query in (page_lookup, scan_one_source):
        assert sorted(map(str, query(spark, small_dir).collect())) == sorted(map(str, query(spark, scratch).collect()))
