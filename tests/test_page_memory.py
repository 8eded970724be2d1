"""Workers that read pages hold few of them as Python objects at a time. All pages are made up for the tests."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from storyloom.operators.extract import _batch_parser
from storyloom.operators.reparse import _readable
from storyloom.schemas import ROLES

SELECTOR = pa.struct([("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())), ("value_kind", pa.string()), ("typed", pa.bool_())])


def pages(n: int, words: int = 800) -> pa.RecordBatch:
    """One batch of ``n`` pages with 5 bytes a word, all with the same rules."""
    tags = {"article_title": "h1", "article_author": "i", "article_body": "p"}
    rules = [(role, {"tag": tags.get(role), "attrs": [], "value_kind": "text", "typed": False}) for role in ROLES]
    return pa.RecordBatch.from_pydict(
        {
            "page_id": pa.array(range(n), pa.int64()),
            "html": [f"<h1>Title {i}</h1><p>{'word ' * words}</p>" for i in range(n)],
            "rules": pa.array([rules] * n, pa.map_(pa.string(), SELECTOR)),
        }
    )


def most_bytes(run, batch: pa.RecordBatch, seen) -> int:
    """Largest size of Python's objects while ``run`` goes through ``batch``; ``seen`` gets its results."""
    tracemalloc.start()
    try:
        for found in run(iter([batch])):
            seen(found)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("mode, column, want", [("article", "title", "Title {}"), ("scope", "n_matches", "2"), ("field", "value", "Title {}")])
def test_memory_does_not_grow_with_the_batch(mode, column, want):
    ids, values = [], []

    def seen(found):
        ids.extend(found["page_id"].to_pylist())
        values.extend(map(str, found[column].to_pylist()))

    assert most_bytes(_batch_parser(mode, ["page_id"]), pages(2000), seen) < 4 << 20
    assert ids == list(range(2000))
    assert values == [want.format(i) for i in range(2000)]


def test_memory_does_not_grow_with_the_number_of_large_pages():
    titles = []
    most = most_bytes(_batch_parser("article", []), pages(60, 40_000), lambda found: titles.extend(found["title"].to_pylist()))
    assert most < 6 << 20
    assert titles == [f"Title {i}" for i in range(60)]


def test_memory_does_not_grow_with_pages_that_have_no_text():
    batch = pages(2000)
    batch = batch.set_column(1, "html", pa.nulls(2000, pa.string()))
    titles = []
    assert most_bytes(_batch_parser("article", []), batch, lambda found: titles.extend(found["title"].to_pylist())) < 4 << 20
    assert titles == [None] * 2000


def test_memory_does_not_grow_with_the_batch_when_many_rules_are_tried():
    batch = pages(2000)
    rules = SimpleNamespace(value=[(7, dict(batch["rules"][0].as_py())), (8, {})])
    batch = batch.select(["page_id", "html"]).rename_columns(["source_id", "html"])
    live = []
    assert most_bytes(_readable(rules), batch, lambda found: live.extend(found["live"].to_pylist())) < 4 << 20
    assert live == [[7]] * 2000
