"""Repeated substrings, passages, lines and near copies against plain sequential versions."""

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from storyloom.llm.blocks import Block
from storyloom.llm.jaccard import Sets, _described, _sets_of, named_parts, similar_documents
from storyloom.llm.lines import remove_similar_lines, within_edits
from storyloom.llm.passages import remove_copied_passages
from storyloom.llm.substrings import remove_copied_substrings


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, with a NULL, an empty, a short and a very long one."""
    draw = random.Random(3)
    words = [a + b for a in "abcdé" for b in "xyz "]
    some = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [some(n) for n in (20, 30, 60, 90)]
    out = {i: "\n".join(draw.choice([draw.choice(shared), some(25)]) for _ in range(draw.randrange(1, 6))) for i in range(60)}
    whole = some(120)
    copies = {100 + i: whole.replace("ax", "new", i) for i in range(6)}
    return out | copies | {200: None, 201: "", 202: " ", 203: "one", 204: some(6_000), 205: whole, 206: whole}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, names int").repartition(5)


def test_substrings_match_a_sequential_search(docs, texts):
    found = {r.doc_id: r for r in remove_copied_substrings(docs, block_bytes=4_000, carry=("block",)).collect()}
    seen: dict[bytes, int] = {}
    for doc, text in texts.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], doc) < doc:
                gone[at : at + 50] = [True] * 50
        spans = [(at, next((e for e in range(at, len(data)) if not gone[e]), len(data))) for at in range(len(data)) if gone[at] and not (at and gone[at - 1])]
        assert found[doc].kept == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert [tuple(s) for s in found[doc].removed] == spans
        assert found[doc].row.block == "extra"


def test_whole_characters_stay(spark):
    shared = "é" * 40
    rows = [(1, "a" + shared), (2, shared + "è")]
    left = remove_copied_substrings(spark.createDataFrame(rows, "doc_id long, text string"), characters=True)
    assert {r.doc_id: r.kept.decode() for r in left.collect()} == {1: "a" + shared, 2: "è"}


def test_passages_match_a_sequential_search(docs, texts):
    found = {r.doc_id: r for r in remove_copied_passages(docs, block_bytes=4_000).collect()}
    seen: dict[tuple, int] = {}
    for doc, text in texts.items():
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), doc) < doc:
                gone[at : at + 13] = [True] * 13
        assert (found[doc].n_words, found[doc].n_removed) == (len(words), sum(gone))
        assert found[doc].text == " ".join(w for w, g in zip(words, gone, strict=True) if not g)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, texts, words, percent):
    found = {r.doc_id: r for r in similar_documents(docs, words=words, percent=percent, block_bytes=4_000).collect()}
    sets = {}
    for doc, text in texts.items():
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))}
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    assert {d: (r.n_shingles, r.component_id) for d, r in found.items()} == {d: (len(sets[d]), root[d]) for d in sets}
    assert max(Counter(root.values()).values()) > 2


def edit_distance(a: bytes, b: bytes) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


def changed(draw: random.Random, text: bytes, edits: int) -> bytes:
    out = bytearray(text)
    for _ in range(edits):
        at = draw.randrange(len(out) + 1)
        out[at : at + draw.randrange(2)] = draw.choice([b"", b"a", b"b"])
    return bytes(out)


def test_banded_distance():
    draw = random.Random(1)
    for _ in range(3_000):
        a = bytes(draw.choice(b"ab") for _ in range(draw.randrange(12)))
        b = changed(draw, a, draw.randrange(5))
        for most in range(4):
            assert within_edits(a, b, most) == (edit_distance(a, b) <= most)


def test_similar_lines_match_all_pairs(spark):
    draw = random.Random(2)
    pool = [bytes(draw.choice(b"abcdefgh ") for _ in range(size)) for size in [*range(1, 60, 2), *range(18, 24), *range(37, 44)]]
    made = {i: b"\n".join(changed(draw, draw.choice(pool), draw.randrange(5)) for _ in range(draw.randrange(8))).decode() for i in range(120)}
    docs = spark.createDataFrame([*made.items(), (190, None), (None, "")], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in remove_similar_lines(docs, block_bytes=1_500).collect()}
    earlier: dict[int, list[bytes]] = defaultdict(list)
    for doc, text in made.items():
        left = []
        for line in text.split("\n"):
            data = line.encode()
            others = [o for n in range(len(data) - 2, len(data) + 3) for o in earlier[n]]
            near = data.strip() and any(edit_distance(data, o) <= min(len(data) // 20, len(o) // 20, 2) for o in others)
            earlier[len(data)].append(data)
            if not near:
                left.append(line)
        assert found[doc].text == "\n".join(left)
    assert found[190].text == found[None].text == ""


def test_short_lines_lose_exact_copies_only(spark):
    rows = [(1, "Next page\n\n-\nNext page"), (2, "Next pages\n\n \nNext page\nend"), (3, "\n \nend")]
    found = remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in found} == {1: (1, "Next page\n\n-"), 2: (1, "Next pages\n\n \nend"), 3: (1, "\n ")}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for apply in (remove_copied_substrings, remove_copied_passages, remove_similar_lines, similar_documents):
        assert apply(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_enough_parts(percent):
    """Sets at the edge of similarity have a strong part in common, and as many as each needs."""
    draw = np.random.default_rng(5)
    for size in [*range(1, 40), 100, 333, 2_000]:
        values = np.unique(draw.integers(0, 2**63, 3 * size).astype(np.uint64))
        draw.shuffle(values)
        differ = 2 * size * (100 - percent) // (100 + percent)
        out = differ // 2
        pair = [np.sort(values[:size]), np.sort(values[out : size + differ - out])]
        shared = len(np.intersect1d(*pair))
        if 100 * shared < percent * (len(pair[0]) + len(pair[1]) - shared):
            continue
        sizes = np.array([len(p) for p in pair])
        parts = named_parts(SimpleNamespace(values=np.concatenate(pair), docs=np.repeat([0, 1], sizes), sizes=sizes), percent)
        names = [parts.names[(parts.docs == d)] for d in (0, 1)]
        strong = [parts.names[(parts.docs == d) & parts.strong] for d in (0, 1)]
        assert len(np.intersect1d(*strong))
        for d in (0, 1):
            met = np.isin(names[d], names[1 - d])
            counts = np.bincount(parts.side[parts.docs == d][met], minlength=2)
            assert (counts >= parts.needed[:, d]).any()


def test_documents_are_compared_by_less_data_than_their_text():
    # Made-up near copies; one word of each differs.
    draw = random.Random(3)
    words = ["".join(draw.choices("etaoinshr", k=6)) for _ in range(300)]
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]).encode() for i in range(0, 300, 30)]
    sizes = np.array([len(t) for t in texts])
    block = Block(0, np.arange(10), sizes, np.cumsum(sizes), b"".join(texts), b"")
    sets = Sets(block, 3)
    found = _described(block, sets, np.zeros(0, np.uint32), 90)
    sent = found["words"].to_pylist()
    assert sum(map(len, sent)) < sizes.sum()
    (ids, again), = _sets_of([list(enumerate(sent))], 3, 1)
    assert ids == list(range(10))
    assert all((again[i] == sets.of(i)).all() for i in ids)
