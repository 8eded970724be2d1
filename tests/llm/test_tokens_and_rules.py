"""Packing, encoding, URL rules, licences, quality counts and vector search."""

import json
import os
import random
import re
import struct
import textwrap
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from storyloom.llm import bpe, licences, packing, quality, urls, vectors

TEXTS = {1: "It's  a \n\n test <|endoftext|> of  \t words　é 123 ", 2: None, 3: "", 4: "word " * 3_000, 5: " x", 6: "a  \x1c b", 7: "Ünï 語 🙂!"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in TEXTS.items()], "doc_id long, text string, ids int").repartition(3)


def test_encoding_equals_the_library_and_decodes_back(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_long_words_and_tokens_without_merges_are_encoded_as_by_the_library(spark):
    # Made-up texts and ranks: "xyz" is a token, though no two of its letters join.
    draw = random.Random(5)
    texts = ["xyz xyzz zxyz", *["".join(draw.choices("abxyz", k=k)) for k in (60, 70, 3_000)], "ab" * 2_000]
    tokens = [*[bytes([b]) for b in range(256)], b"abab", b"xyz", b"ab", b"ba", b"bb", b"xa", b"abx", b"aba", b"zx", b"xab", b" x"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}


def test_memory_of_encoding_does_not_grow_with_the_number_of_words(monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 1 << 14)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 1 << 18)
    run = bpe._encoder({bytes([b]): b for b in range(256)})
    # Made-up texts, in which no word comes twice.
    texts = [" ".join(str(i * 200 + j) for j in range(200)) for i in range(1_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1_000), pa.int64()), "text": texts})
    ids = []
    tracemalloc.start()
    for found in run(iter([batch])):
        ids += found["doc_id"].to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == list(range(1_000))
    assert most < 4 << 20


def test_packing_keeps_every_token_without_padding(docs):
    definition = packing.read_tokenizer()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs, definition).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc, text in TEXTS.items():
        ids = b"".join(p.ids for p in sorted(pieces[doc], key=lambda p: p.start))
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) == parts[0].context <= 1024
        assert parts[0].context & parts[0].context - 1 == 0


def test_ranks_are_used_only_where_they_decide():
    definition = json.loads(packing.read_tokenizer())
    assert packing.byte_ranks(json.dumps(definition)) == bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert packing.byte_ranks(json.dumps(definition | {"normalizer": {"type": "Lowercase"}})) is None
    definition["model"]["merges"].reverse()
    assert packing.byte_ranks(json.dumps(definition)) is None


def test_very_long_runs_are_encoded_as_by_the_library():
    """Made-up texts of one kind of character each."""
    definition = packing.read_tokenizer()
    encode, library = packing.encoder(definition), Tokenizer.from_str(definition)
    for text in (" " * 500_000 + "x", "x" + " \n" * 499, "\t" * 999 + "x", "語é" * 100_000, "^" * 500_000, "7" * 500_000, "abcdefg" * 50_000):
        assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_tiers_are_packed_and_mixed_evenly_over_step_groups():
    """Made-up documents of all lengths, some longer than the largest context."""
    lengths = np.random.default_rng(1).integers(1, 1_500, 6_000).tolist()
    packer = packing.Packer(0, packing.TIERS, 64 * 1024)
    for doc, length in enumerate(lengths):
        packer.add(doc, np.full(length, doc, "<u4").tobytes())
        packer.fill(500)
    packer.finish()
    found, groups = Counter(), defaultdict(Counter)
    for doc, _, length, ids, _, sequence, offset, context, group in packer.rows:
        assert ids == np.full(length, doc, "<u4").tobytes()
        found[doc] += length
        if not offset:
            groups[group][context] += 1
    assert found == dict(enumerate(lengths))
    tokens = {g: sum(c * n for c, n in windows.items()) for g, windows in groups.items()}
    assert max(tokens.values()) <= 64 * 1024
    whole = sorted(groups)[: -packing.OPEN_GROUPS]
    assert len(whole) >= 2 * packing.OPEN_GROUPS and min(tokens[g] for g in whole) > 63 * 1024
    assert {t for g in whole for t in groups[g]} >= {256, 512, 1024}
    for first in range(0, len(whole), packing.OPEN_GROUPS):
        for tier in packing.TIERS:
            counts = [groups[g][tier] for g in whole[first : first + packing.OPEN_GROUPS]]
            assert max(counts) - min(counts) <= 2


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), packing.read_tokenizer()).count() == 0


def test_url_rules(spark):
    cases = [
        ("https://WWW.example.com/en/1?q", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.org/x.net/fr/", "a.org", "/x.net/fr/", None, "allow"),
        ("http://a.com?/", "a.com", "", None, "allow"),
        ("a.com/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id int, url string, host string")
    found = urls.judge_urls(pages).orderBy("page_id").select("url", "host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == cases


def test_automaton_over_many_words():
    patterns = [f"{'a' * i}*b" for i in range(30)]
    found = urls.Automaton(patterns).match(["a" * 20 + "xb", "", "a/b"])
    assert found[0].tolist() == [i <= 20 for i in range(30)]
    assert not found[1].any() and not found[2][:2].any()


def test_licences_match_in_any_spelling(spark):
    text = "Copyright (c) 2020 Somebody\n\n" + licences.SHORT_TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-licence")
    docs = spark.createDataFrame([(1, text), (2, "x\nReleased under the MIT Licence"), (3, None), (4, " "), (5, "mit")], "doc_id long, text string")
    found = licences.find_licences(docs, licences.known_licences(spark)).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == {(1, 0, "MIT"), (2, 2, "MIT")}


def test_full_licence_texts_match_with_and_without_title(spark):
    texts = licences.licence_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    names = sorted(texts)
    rows = [(2 * i + j, title + texts[n]) for i, n in enumerate(names) for j, title in enumerate(("", licences.TITLES[n][0].upper() + "\n\n"))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [(i, 0, names[i // 2]) for i in range(len(rows))]


def test_licences_match_at_any_width(spark):
    """Each text wrapped anew, those that works put their own statement before with a made-up one."""
    own = ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")
    statements = ("Copyright (c) 2020, Some Body\nAll rights reserved.\n\n", "Copyright Some Body, Inc.\n\n", "© Some Body\n")
    rows, expected = [], []
    for name, text in licences.licence_texts().items():
        paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
        for width in (30, 47, 60, 72, 80, 100):
            wrapped = "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs)
            for statement in statements if name in own else ("",):
                expected.append((len(rows), 0, name))
                rows.append((len(rows), statement + wrapped.replace("name of the copyright holder nor", "name of Some Body, Inc. nor")))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found if r.line == 0) == expected


def test_quality_counts(spark):
    rows = [(1, "a b c\na b c\n \n \nx#|", "en"), (2, None, "en"), (3, "", None), (4, " ".join(f"word{i}" for i in range(80)), "en"), (5, "b a " * 40, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    counts = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert counts(found[1]) == (7, 9, 2, 1, 6)
    assert counts(found[2]) == counts(found[3]) == (0, 0, 0, 0, 0)
    assert not found[4].base_failed and found[5].base_failed and not found[5].kept
    assert {r.doc_id for r in quality.keep_good(docs).collect()} <= {4}


def test_quality_can_be_filtered_and_keeps_odd_columns(spark):
    """Made-up texts, in a table whose other columns are named like those made on the way."""
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(i, text if i % 2 else "short", "en", i, f"s{i}", [i], True) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, `a.b` string, words array<int>, kept boolean")
    judged = quality.judge_quality(docs)
    assert {"row", "a.b", "words"} < set(judged.columns) and len(set(judged.columns)) == len(judged.columns)
    assert {r.doc_id for r in judged.where("kept").collect()} == {r.doc_id for r in judged.collect() if r.kept} == set(range(1, 20, 2))
    assert sorted(map(tuple, quality.keep_good(docs).collect())) == [r for r in rows if r[0] % 2]
    assert quality.judge_quality(docs.limit(0)).count() == quality.keep_good(docs.limit(0)).count() == 0


def test_texts_without_their_languages_common_words_go(spark):
    """Made-up languages of 2,000 words each, the first ones the most frequent."""
    draw = np.random.default_rng(4)
    chance = 1 / np.arange(3, 2_003)
    text = lambda language: " ".join(f"{language}{i}" for i in draw.choice(2_000, 200, p=chance / chance.sum()))
    rows = [(i, text("ab"[i % 2]), "ab"[i % 2]) for i in range(200)]
    rows += [(200, text("a"), "b"), (201, text("b"), "a"), (202, text("x"), "a"), (203, text("a"), None), (204, text("b"), None)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept == {*range(200), 203, 204}


def test_nearest_vectors_hold_nine_tenths_of_the_true_ones(spark):
    draw = np.random.default_rng(0)
    data = draw.normal(size=(20, 24))[draw.integers(20, size=1_000)] + 0.5 * draw.normal(size=(1_000, 24))
    odd = [(2_000, None), (2_020, [0.0] * 24), (2_040, [float("nan")] * 24), (2_060, [None] * 24)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vectors.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 1_000, 20))
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(found[q]) & set(np.argsort(-scores[q])[:10].tolist())) for q in found]
    assert np.mean(hits) >= 9
    assert vectors.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0
