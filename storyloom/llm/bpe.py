"""Byte-level BPE encoding and decoding with a vocabulary's own ranks."""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from storyloom.session import ship_package

#: How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ids must be below this.
MOST_IDS = 1 << 20

#: The entry of a pair that doesn't join.
NEVER = 1 << 62

#: Text, or ids, that a task works on at a time, and the memory for encoded parts of texts that it
#: keeps. A task that meets more starts its memory anew, which costs time but changes no result.
CHUNK_BYTES = 1 << 20
REMEMBERED_BYTES = 32 << 20

#: Words of more bytes are merged one by one.
LONG_WORD = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file of lines "base64 token, space, rank"."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merges(NamedTuple):
    """The rank of every pair of tokens that joins to a token.

    The pair (left, right) is looked up at ``table[shift[left] + right]``. Its upper bits name
    the left token that the entry belongs to, its lower ones are the rank of the joined token.
    """

    shift: np.ndarray
    table: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the joined tokens, which are their ranks; ``MOST_IDS`` where a pair doesn't join."""
        return np.minimum(self.table[self.shift[left] + right] ^ (left * MOST_IDS), MOST_IDS)


def merge_table(ranks: dict[bytes, int]) -> Merges:
    """Each left token's row of the table is shifted to where it fits between the others."""
    rows: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                rows[left].append((right, rank))
    most = max(ranks.values()) + 1
    size = 4 * sum(map(len, rows.values())) + 1
    table, shift = np.full(size + most, NEVER, np.int64), np.zeros(most, np.int64)
    draw = np.random.default_rng(0)
    for left, row in sorted(rows.items(), key=lambda r: (-len(r[1]), r[0])):
        right, rank = np.array(row).T
        while True:
            at = int(draw.integers(size))
            if (table[at + right] == NEVER).all():
                break
        shift[left] = at
        table[at + right] = left * MOST_IDS + rank
    return Merges(shift, table)


def merged(ids: np.ndarray, words: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Merge the tokens of many words at once; ``words`` ascends and tells which word an id is of.

    Every step joins the leftmost pair of lowest rank in each word, until none joins. Returns the
    ids that are left and their words.
    """
    done = [(ids[:0], words[:0])]
    while len(ids):
        inside = words[1:] == words[:-1]
        rank = np.full(len(ids), MOST_IDS)
        rank[:-1][inside] = merges.ranks(ids[:-1][inside], ids[1:][inside])
        first = np.flatnonzero(np.concatenate([[True], ~inside]))
        best, at = np.divmod(np.minimum.reduceat((rank << 32) + np.arange(len(ids)), first), 1 << 32)
        joins = best < MOST_IDS
        keep = np.repeat(joins, np.diff(first, append=len(ids)))
        done.append((ids[~keep], words[~keep]))
        ids[at[joins]] = best[joins]
        keep[at[joins] + 1] = False
        ids, words = ids[keep], words[keep]
    ids, words = map(np.concatenate, zip(*done, strict=True))
    order = np.argsort(words, kind="stable")
    return ids[order], words[order]


def merged_long(ids: np.ndarray, merges: Merges) -> np.ndarray:
    """The same for one word, in a time that hardly grows faster than its length."""
    rank = merges.ranks(ids[:-1], ids[1:])
    waiting = [(r, i, i + 1) for i, r in enumerate(rank.tolist()) if r < MOST_IDS]
    heapq.heapify(waiting)
    n, token = len(ids), ids.tolist()
    before, after, best = list(range(-1, n - 1)), list(range(1, n + 1)), rank.tolist()
    shift, table = merges

    def look(left: int) -> None:
        right = after[left]
        best[left] = MOST_IDS if right == n else min(int(table[shift[token[left]] + token[right]]) ^ (token[left] * MOST_IDS), MOST_IDS)
        if best[left] < MOST_IDS:
            heapq.heappush(waiting, (best[left], left, right))

    while waiting:
        found, left, right = heapq.heappop(waiting)
        # Pairs that have changed since are out of date.
        if token[left] is None or after[left] != right or best[left] != found:
            continue
        token[left], token[right], after[left] = found, None, after[right]
        if after[left] < n:
            before[after[left]] = left
        look(left)
        if before[left] >= 0:
            look(before[left])
    return np.array([t for t in token if t is not None], np.int64)


def _chunks(text: str) -> list[str]:
    """Parts of a text that split alike alone: each starts at a space after or before other text."""
    parts = text.split(" ") if not regex.search(r"\s \s", text) else regex.split(r"(?<!\s) | (?!\s)", text)
    return [parts[0], *[" " + p for p in parts[1:]]]


def _encoded(chunks: list[str], split: regex.Pattern, ranks: dict[bytes, int], merges: Merges) -> list[bytes]:
    """The packed ids of each of ``chunks``."""
    found = [split.findall(chunk) for chunk in chunks]
    words = [word.encode() for part in found for word in part]
    if not words:
        return [b""] * len(chunks)
    chunk = np.repeat(np.arange(len(chunks)), [len(part) for part in found])
    sizes = np.array([len(word) for word in words])
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
    ids, word = byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.repeat(np.arange(len(words)), sizes)
    # A word that is a token stays whole, whatever its merges would give.
    token = np.array([ranks.get(w, -1) for w in words])
    begin = np.cumsum(sizes) - sizes
    ids[begin[token >= 0]] = token[token >= 0]
    apart = (token < 0) & (sizes > LONG_WORD)
    short = (token < 0)[word] & ~apart[word]
    short[begin[token >= 0]] = True
    done = [merged(ids[short], word[short], merges)]
    for w in np.flatnonzero(apart).tolist():
        long = merged_long(ids[begin[w] : begin[w] + sizes[w]], merges)
        done.append((long, np.full(len(long), w)))
    ids, word = map(np.concatenate, zip(*done, strict=True))
    data = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
    ends = (4 * np.cumsum(np.bincount(chunk[word], minlength=len(chunks)))).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _encoder(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    merges = merge_table(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT)
        known: dict[str, bytes] = {}
        remembered = 0
        for batch in batches:
            begin = size = 0
            texts: list[list[str]] = []
            for end, value in enumerate(batch.column(1), 1):
                text = value.as_py() or ""
                texts.append(_chunks(text))
                size += len(text)
                if size < CHUNK_BYTES and end < batch.num_rows:
                    continue
                if remembered > REMEMBERED_BYTES:
                    known, remembered = {}, 0
                fresh = list({chunk for chunks in texts for chunk in chunks if chunk not in known})
                known.update(zip(fresh, _encoded(fresh, split, ranks, merges), strict=True))
                # A short entry takes some 200 bytes besides its text and ids.
                remembered += sum(200 + len(chunk) + len(known[chunk]) for chunk in fresh)
                ids = pa.array([b"".join([known[chunk] for chunk in chunks]) for chunks in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), ids], ["doc_id", "ids"])
                begin, size, texts = end, 0, []

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts; returns ``doc_id`` and ``ids``, packed little-endian 32-bit numbers.

    A task reads about a megabyte of text at a time, merges the words in it that it doesn't
    remember, all at once, and puts the texts' ids together. No text leaves its task. A NULL text
    is empty and has no ids; strings of special tokens are text.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(_encoder(ranks), "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids stand for; NULL ids give NULL."""
    ship_package(encoded.sparkSession)
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    out = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    column = encoded.columns.index(ids_col)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = size = 0
            texts: list[bytes | None] = []
            for end, value in enumerate(batch.column(column), 1):
                ids = value.as_py()
                texts.append(None if ids is None else b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]))
                size += len(ids or b"")
                if size >= CHUNK_BYTES or end == batch.num_rows:
                    part = batch.slice(begin, end - begin)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])
                    begin, size, texts = end, 0, []

    return encoded.mapInArrow(join, out)


def round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the ids of every document of ``documents`` and of the text decoded from them.

    ``ranks_path`` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks), ranks)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
