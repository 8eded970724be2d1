"""Packing documents into training sequences of several lengths without padding."""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storyloom.llm.bpe import SPLIT
from storyloom.session import ship_package

#: Context sizes to which documents are routed; all are powers of two.
TIERS = (128, 256, 512, 1024)

#: Pieces that wait for a place before windows are filled from them.
WAITING = 2_000

#: Step groups that are filled side by side.
OPEN_GROUPS = 8

LONG_SPACE = re.compile(r"\s{1000}")

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_group long"


def byte_ranks(definition: str) -> dict[bytes, int] | None:
    """The ranks of a byte-level tokenizer's tokens, if they alone decide how it merges."""
    parts = json.loads(definition)
    splits = parts["pre_tokenizer"] or {}
    model = parts["model"]
    if parts["normalizer"] or (splits.get("type"), splits.get("add_prefix_space"), splits.get("use_regex", True)) != ("ByteLevel", False, True):
        return None
    if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
        return None
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [model["vocab"]["".join(pair)] for pair in pairs]
    # Byte-level vocabularies spell bytes that don't print as the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(printed)))}
    tokens = [*spelled, *map("".join, pairs)]
    if order != sorted(set(order)) or any(t["content"] in tokens[:256] or not t["special"] for t in parts["added_tokens"]):
        return None
    return {bytes(map(spelled.__getitem__, t)): model["vocab"][t] for t in tokens}


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], list[int]]:
    """Encodes a text as the tokenizer of this JSON does; strings of special tokens are text.

    Where the ranks decide, the faster of two libraries does the same merges. It can't split
    very long runs of white space; texts that hold one are left to the other.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    ranks = byte_ranks(definition)
    if ranks is None:
        return whole
    merge = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: whole(text) if LONG_SPACE.search(text) else merge(text)


@dataclass
class StepGroup:
    """Windows that are trained on together: the tokens it still takes, its windows by size."""

    number: int
    room: int
    windows: Counter[int]


class Packer:
    """Packs pieces of documents into windows of several context sizes.

    A document's full windows of the largest size stand alone. Its rest waits in the tier of its
    length. Every tier is packed into windows of its own size: each takes the tier's longest
    piece and fills the gap from shorter tiers, longest fit first; the last gap takes the first
    part of a piece that is then cut. What is left at the end goes into sequences whose lengths
    are powers of two.

    Windows are dealt to step groups that are open side by side, each to the one with the fewest
    windows of its size, so that groups mix the tiers alike.
    """

    def __init__(self, first: int, tiers: tuple[int, ...], group_tokens: int):
        self.next, self.tiers, self.group_tokens = first, tiers, group_tokens
        self.next_group, self.groups = first, []
        self.waiting: dict[int, list[tuple[int, int, tuple]]] = {t: [] for t in tiers}
        self.count = 0
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        tokens, most = len(ids) // 4, self.tiers[-1]
        whole = tokens - tokens % most
        for start in range(0, whole, most):
            self._write([(doc, start, ids[4 * start : 4 * (start + most)], tokens)])
        if tokens > whole:
            self._wait((doc, whole, ids[4 * whole :], tokens))

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.count += 1
        insort(self.waiting[next(t for t in self.tiers if length <= t)], (length, self.count, piece))

    def _take(self, gap: int) -> tuple | None:
        """The longest waiting piece that fits, from the longest tier that has one."""
        for tier in reversed(self.tiers):
            shelf = self.waiting[tier]
            if at := bisect_right(shelf, gap, key=lambda x: x[0]):
                return shelf.pop(at - 1)[2]
        return None

    def fill(self, least: int) -> None:
        """Write full windows while more than ``least`` pieces wait, of the tier with most pieces first."""
        while sum(map(len, self.waiting.values())) > least:
            if not self._fill_one(max(self.tiers, key=lambda t: len(self.waiting[t]))):
                return

    def _fill_one(self, size: int) -> bool:
        if sum(x[0] for shelf in self.waiting.values() for x in shelf[:size]) < size:
            return False
        gap, taken = size, []
        while gap:
            piece = self._take(gap)
            if piece is None:
                doc, start, ids, tokens = next(s for s in self.waiting.values() if s).pop(0)[2]
                self._wait((doc, start + gap, ids[4 * gap :], tokens))
                piece = doc, start, ids[: 4 * gap], tokens
            taken.append(piece)
            gap -= len(piece[2]) // 4
        self._write(taken)
        return True

    def finish(self) -> None:
        self.fill(0)
        size = self.tiers[-1]
        while size:
            while self._fill_one(size):
                pass
            size //= 2

    def _group(self, context: int) -> int:
        """The step group of a window: of those with room, the one with the fewest of its size."""
        if not any(g.room >= context for g in self.groups):
            self.groups = [StepGroup(self.next_group + i, self.group_tokens, Counter()) for i in range(OPEN_GROUPS)]
            self.next_group += OPEN_GROUPS
        group = min((g for g in self.groups if g.room >= context), key=lambda g: (g.windows[context], -g.room))
        group.room -= context
        group.windows[context] += 1
        return group.number

    def _write(self, pieces: list[tuple]) -> None:
        offset, context = 0, sum(len(p[2]) // 4 for p in pieces)
        group = self._group(context)
        for doc, start, ids, tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, ids, tokens, self.next, offset, context, group))
            offset += length
        self.next += 1


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, tiers: tuple[int, ...] = TIERS, group_sequences: int = 64) -> DataFrame:
    """Encode documents and pack their ids into sequences, one row per piece of a document.

    ``definition`` is the tokenizer's JSON. Each document ends with ``end_id``; a NULL text is
    empty. Every id lies in one piece: ``ids`` (packed 32-bit numbers), its ``start`` in the
    document and its ``offset`` in the sequence. ``context`` is the sequence's length: a
    tier or, for the rest of a task, a smaller power of two. Sequences of one ``step_group`` are
    to be trained on together: at most as many tokens as ``group_sequences`` of the largest tier
    hold, with the tiers mixed alike; only a task's last groups lack more than one such sequence.
    An empty table gives no rows; repeated rows are packed each.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 36, tiers, group_sequences * tiers[-1])
        encode = encoder(definition)

        def rows() -> pa.RecordBatch:
            found, packer.rows = packer.rows, []
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
            columns = list(zip(*found, strict=True)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    packer.add(doc, np.array([*encode(text or ""), end_id], "<u4").tobytes())
                packer.fill(WAITING)
                yield rows()
        packer.finish()
        yield rows()

    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, SCHEMA)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default the English byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document of ``documents`` lies in the packed sequences."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
