"""HTML extraction operators: selectors, scoping, and the home-page and article parsers.

Extraction rules are data. Each page row carries its source's rules as a map from role to
selector, and one ``mapInArrow`` pass parses the page once and reads every field from the same
tree, because a matched element is removed before it is read and so extraction order changes
results. Everything else — pairing pages with sources, deduplication, snippets, liveness and
folding — is built-in Spark expressions around that single Python step.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from storyloom.functions.links import source_host, url_host
from storyloom.operators import htmltree as ht
from storyloom.schemas import ROLES
from storyloom.session import bounded_broadcast, ship_package

SELECTOR_TYPE = StructType(
    [
        StructField("tag", StringType()),
        StructField("attrs", MapType(StringType(), StringType())),
        StructField("value_kind", StringType()),
        StructField("typed", BooleanType()),
    ]
)

# Sources whose rules are shipped to every task when pages are paired with them.
MAX_BROADCAST_SOURCES = 20_000
# Repeated page ids shipped to every scan task of the crawl to split off their copies.
MAX_BROADCAST_REPEATS = 5_000_000
# Page text, and pages, that a Python worker turns into objects at a time.
PIECE_BYTES = 1 << 20
PIECE_ROWS = 64


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def selector_attrs(tag_defs: DataFrame) -> DataFrame:
    """Turn each selector definition into a tag name and attribute tests.

    ``tag`` is NULL (any tag) when ``type`` is NULL or empty. ``attrs`` holds ``class``,
    ``id`` and the two extra pairs, each only when set; a later test of the same name replaces
    an earlier one. ``value_kind`` is ``text``, ``string`` or an attribute name. ``typed`` tells
    an empty type from a missing one, which makes a container the whole scope.
    """
    cand = F.array(
        F.struct(F.lit("class").alias("k"), F.col("class").alias("v")),
        F.struct(F.lit("id").alias("k"), F.col("element_id").alias("v")),
        F.struct(
            F.col("extra_attribute_1_name").alias("k"), F.col("extra_attribute_1_value").alias("v")
        ),
        F.struct(
            F.col("extra_attribute_2_name").alias("k"), F.col("extra_attribute_2_value").alias("v")
        ),
    )
    present = F.filter(cand, lambda e: _filled(e["k"]) & _filled(e["v"]))
    last_wins = F.filter(
        present,
        lambda e, i: ~F.exists(F.slice(present, i + 2, 4), lambda later: later["k"] == e["k"]),
    )
    return tag_defs.select(
        "parsing_tag_id",
        F.when(_filled(F.col("type")), F.col("type")).alias("tag"),
        F.map_from_entries(last_wins).alias("attrs"),
        F.col("data_attribute_name").alias("value_kind"),
        F.col("type").isNotNull().alias("typed"),
    )


def source_rules_long(source_tags: DataFrame) -> DataFrame:
    """One row per source and role: ``(source_id, role, parsing_tag_id)``."""
    return source_tags.unpivot(
        "source_id", [f"{r}_id" for r in ROLES], "role_col", "parsing_tag_id"
    ).select(
        "source_id",
        F.regexp_replace("role_col", "_id$", "").alias("role"),
        "parsing_tag_id",
    )


def rules_by_source(source_tags: DataFrame, tag_defs: DataFrame) -> DataFrame:
    """``(source_id, rules)`` with ``rules`` a map from each of the twelve roles to its
    selector; a role whose id is NULL or unknown maps to an all-NULL selector."""
    # Selector definitions are a small dimension table: the planner broadcasts them under its
    # size threshold (from file statistics) and falls back to a shuffle join beyond it.
    long = source_rules_long(source_tags).join(selector_attrs(tag_defs), "parsing_tag_id", "left")
    sel = F.struct(
        F.col("tag"), F.col("attrs"), F.col("value_kind"), F.col("typed")
    ).cast(SELECTOR_TYPE)
    return long.groupBy("source_id").agg(
        F.map_from_entries(F.collect_list(F.struct("role", sel))).alias("rules")
    )


# ---------------------------------------------------------------------------------------------
# Python side: one page, one tree, every field.


def _selector(rules: dict, role: str) -> ht.Selector:
    s = rules.get(role)
    if not s:
        return ht.Selector(None, None, None)
    attrs = s.get("attrs")
    return ht.Selector(s.get("tag"), dict(attrs) if attrs else None, s.get("value_kind"))


def _rules(raw) -> dict:
    return dict(raw) if raw else {}


def parse_home(html: str | None, rules: dict) -> list[str | None]:
    """Headline links of a home page: the lead link first (possibly None), then one value per
    headline container in document order, read after the lead was removed."""
    doc, _ = ht.scope(ht.parse(html), _selector(rules, "main_page_container"))
    lead_box = ht.find(doc, _selector(rules, "first_headline_container"))
    links = [ht.take_value(lead_box, _selector(rules, "first_headline"))]
    headline = _selector(rules, "headline")
    for box in ht.find_all(doc, _selector(rules, "headline_container")):
        links.append(ht.take_value(box, headline))
    return links


_ARTICLE_PARTS = (
    ("article_title_container", "article_title"),
    ("article_author_container", "article_author"),
    ("article_body_container", "article_body"),
)


def read_article(page: ht.Element, rules: dict, changes: ht.Changes | None = None) -> list[str | None]:
    """Title, author and body of a parsed article page, in that order, inside the page scope.
    A container whose selector has no type at all means the whole scope; an empty type matches
    any tag. Elements that are read leave the page; ``changes`` tells how to put them back."""
    doc, _ = ht.scope(page, _selector(rules, "article_page_container"), changes)
    out = []
    for box_role, value_role in _ARTICLE_PARTS:
        typed = (rules.get(box_role) or {}).get("typed")
        box = ht.find(doc, _selector(rules, box_role)) if typed else doc
        out.append(ht.take_value(box, _selector(rules, value_role), changes))
    return out


def parse_article(html: str | None, rules: dict) -> list[str | None]:
    """Title, author and body of an article page; see :func:`read_article`."""
    return read_article(ht.parse(html), rules)


def parse_scope(html: str | None, rules: dict) -> tuple[int, str]:
    """Number of kept subtrees under the article page scope, and their joined text."""
    doc, n = ht.scope(ht.parse(html), _selector(rules, "article_page_container"))
    return n, ht.text_of(doc)


def parse_title_field(html: str | None, rules: dict) -> str | None:
    """The article title read alone: the first ``article_title`` inside the first
    ``article_title_container`` of the page scope."""
    return parse_article(html, rules)[0]


_MODES = {
    "home": (parse_home, [("links", pa.list_(pa.string()))]),
    "article": (
        parse_article,
        [("title", pa.string()), ("author", pa.string()), ("body", pa.string())],
    ),
    "scope": (parse_scope, [("n_matches", pa.int64()), ("scope_text", pa.string())]),
    "field": (parse_title_field, [("value", pa.string())]),
}

_SPARK_TYPES = {
    "links": ArrayType(StringType()),
    "title": StringType(),
    "author": StringType(),
    "body": StringType(),
    "n_matches": LongType(),
    "scope_text": StringType(),
    "value": StringType(),
    "parse_error": StringType(),
}


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in order, a few at a time: a piece ends once it has ``PIECE_BYTES`` of page
    text or ``PIECE_ROWS`` rows.

    Pages and rules take many times their Arrow size as Python objects, so a worker that converts
    whole batches needs memory for the largest of them. Parsed trees hold cycles, and the collector
    that frees them counts objects, however long their text is; so it runs after each piece.
    """
    for batch in batches:
        begin = size = 0
        for end, length in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
            size += length or 0
            if size >= PIECE_BYTES or end - begin >= PIECE_ROWS or end == batch.num_rows:
                yield batch.slice(begin, end - begin)
                begin, size = end, 0
                gc.collect(1)


def _batch_parser(mode: str, keep: list[str]):
    fn, outs = _MODES[mode]
    n_out = len(outs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            htmls = batch.column("html").to_pylist()
            rules = batch.column("rules").to_pylist()
            cols: list[list] = [[] for _ in range(n_out)]
            errors: list[str | None] = []
            for html, raw in zip(htmls, rules):
                try:
                    res = fn(html, _rules(raw))
                    err = None
                except Exception as exc:  # a broken page must never fail the task
                    res, err = None, f"parse error: {type(exc).__name__}: {exc}"
                if n_out == 1:
                    cols[0].append(res)
                else:
                    for i in range(n_out):
                        cols[i].append(None if res is None else res[i])
                errors.append(err)
            arrays = [batch.column(k) for k in keep]
            arrays += [pa.array(c, type=t) for c, (_, t) in zip(cols, outs)]
            arrays.append(pa.array(errors, type=pa.string()))
            names = keep + [name for name, _ in outs] + ["parse_error"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def run_parser(df: DataFrame, mode: str) -> DataFrame:
    """Parse the ``html`` column of ``df`` under its ``rules`` column.

    All other columns pass through; ``html`` and ``rules`` are dropped and the mode's
    outputs plus ``parse_error`` are added. Filters and projections do not pass through the
    Python step, so callers select and filter before it.
    """
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c not in ("html", "rules")]
    by_name = {f.name: f for f in df.schema.fields}
    fields = [by_name[k] for k in keep]
    fields += [StructField(n, _SPARK_TYPES[n]) for n, _ in _MODES[mode][1]]
    fields.append(StructField("parse_error", StringType()))
    return df.mapInArrow(_batch_parser(mode, keep), StructType(fields))


# ---------------------------------------------------------------------------------------------
# Spark side: pairing pages with their sources' rules.


def collapse_copies(rows: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per ``key`` from rows whose repeats of a key are copies of one row.

    Repeated keys are found by a count over the key column alone. Rows of keys seen once
    pass through where they were read; only rows of repeated keys are collapsed, copies
    merging on the map side before the shuffle. So wide columns such as page text move only
    for repeated keys. When the repeated keys are too many to broadcast, all rows are
    collapsed in one pass.
    """
    repeated = rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    n_repeated = repeated.limit(MAX_BROADCAST_REPEATS + 1).count()
    if n_repeated > MAX_BROADCAST_REPEATS:
        return rows.dropDuplicates([key])
    if n_repeated == 0:
        return rows
    rep = F.broadcast(repeated)
    once = rows.join(rep, key, "left_anti")
    collapsed = rows.join(rep, key, "left_semi").dropDuplicates([key])
    return once.unionByName(collapsed)


def pages_to_parse(crawl_pages: DataFrame) -> DataFrame:
    """Crawl rows, one per ``page_id``, spread over the cluster for parsing.

    Copies are collapsed before parsing (see :func:`collapse_copies`), so parsed rows need no
    deduplication. A crawl that arrives as very few file splits is spread by ``page_id`` so
    parsing uses every core.
    """
    spark = crawl_pages.sparkSession
    pages = collapse_copies(crawl_pages.select("page_id", "url", "html"))
    cores = spark.sparkContext.defaultParallelism
    # The scan alone tells how many splits there are; the collapsed rows would have to be computed.
    if crawl_pages.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores, "page_id")
    return pages


def sources_with_rules(news_sources: DataFrame, source_tags: DataFrame, tag_defs: DataFrame) -> DataFrame:
    """Sources that have rules, with their host: ``(source_id, base_url, host, rules)``."""
    rules = rules_by_source(source_tags, tag_defs)
    return news_sources.select(
        "source_id", "base_url", source_host(F.col("base_url")).alias("host")
    ).join(rules, "source_id", "inner")


def page_source_pairs(
    crawl_pages: DataFrame, news_sources: DataFrame, source_tags: DataFrame, tag_defs: DataFrame
) -> DataFrame:
    """Each crawled page, once, paired with every source whose host it carries and that has
    rules: ``(page_id, source_id, url, html, rules)``, unique on ``(page_id, source_id)``."""
    pages = pages_to_parse(crawl_pages).withColumn("host", url_host(F.col("url")))
    srcs = bounded_broadcast(
        sources_with_rules(news_sources, source_tags, tag_defs).filter(F.col("host").isNotNull()),
        MAX_BROADCAST_SOURCES,
    )
    return pages.join(srcs.select("source_id", "host", "rules"), "host", "inner").select(
        "page_id", "source_id", "url", "html", "rules"
    )


def article_fields(
    crawl_pages: DataFrame, news_sources: DataFrame, source_tags: DataFrame, tag_defs: DataFrame
) -> DataFrame:
    """Title, author and body of every crawled page under the rules of each source whose host
    it carries: ``(page_id, source_id, url, title, author, body)``, untrimmed and unfolded."""
    pairs = page_source_pairs(crawl_pages, news_sources, source_tags, tag_defs)
    parsed = run_parser(pairs, "article")
    return parsed.select("page_id", "source_id", "url", "title", "author", "body")
