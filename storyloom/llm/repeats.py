"""Passages that documents share: which parts of a text also occur in an earlier document.

A *window* is a fixed number of consecutive bytes or words. The search finds every window that
also starts in a document with a smaller id, without sending every window anywhere:

1. Each window is named by the smallest hash of the short pieces in it, so equal windows have
   equal names, and neighbouring windows mostly share theirs. Blocks tell each other only the
   names they hold, as packed 32-bit numbers, and learn which of them occur elsewhere.
2. Stretches of text whose name occurs elsewhere go to the bucket of that name, each distinct
   stretch once per block. There a ``resolve`` function compares real text and answers which
   parts an earlier document has.
3. The answers join the blocks by source coordinates, where they merge into maximal spans.

A name that half the documents contain costs one number and one stretch per block, so frequent
passages never gather in one task, and no step emits pairs of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.llm.blocks import BLOCK_BYTES, NO_ID, Block, apply_to_blocks, expand, pack_blocks, read_blocks, squeeze

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` bytes or words, named by their pieces of ``piece`` bytes or words."""

    width: int
    piece: int
    words: bool


#: Takes the ids and texts of stretches, ids ascending, and the window width. Returns three
#: arrays: stretches' indexes with the byte ranges in them that a smaller id has too.
Resolve = Callable[[np.ndarray, list[bytes], int], tuple[np.ndarray, np.ndarray, np.ndarray]]

#: Bytes of stretches that are compared at a time.
COMPARED_BYTES = 4 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(32))


def byte_values() -> np.ndarray:
    return mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)


def sliding_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, by doubling the length that is covered."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    part, size, power = values, 1, int(_ODD)
    out, done = None, 0
    while True:
        if width & size:
            if out is None:
                out = part
            else:
                n = min(len(out), len(part) - done)
                out = out[:n] * np.uint64(power) + part[done : done + n]
            done += size
        if size * 2 > width:
            return mixed(out[: len(values) - width + 1])
        part = part[:-size] * np.uint64(power) + part[size:]
        power = power * power % 2**64
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values[:n] if size == width else np.minimum(values[:n], values[width - size : width - size + n])


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a block of single-spaced texts start and end."""
    spaces = np.flatnonzero(np.frombuffer(block.body, np.uint8) == 32)
    full = block.sizes > 0
    starts = np.sort(np.concatenate([spaces + 1, (block.ends - block.sizes)[full]]))
    return starts, np.sort(np.concatenate([spaces, block.ends[full]]))


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers = np.full(len(data), _ODD, np.uint64)
    powers[:1] = 1
    np.cumprod(powers, out=powers)
    back = np.full(len(data), pow(int(_ODD), -1, 2**64), np.uint64)
    back[:1] = 1
    np.cumprod(back, out=back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values()[data] * powers)])
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def stretches(block: Block, of: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches of neighbouring windows of one name: names, documents, byte starts, ends."""
    data = np.frombuffer(block.body, np.uint8)
    if of.words:
        starts, ends = word_bounds(block)
        values = word_values(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
    else:
        starts, ends = np.arange(len(data)), None
        values = byte_values()[data]
    if len(values) < of.width:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    names = sliding_min(sliding_hash(values, of.piece), of.width - of.piece + 1)
    doc = np.searchsorted(block.ends, starts, side="right")
    whole = doc[: len(names)] == doc[of.width - 1 :]
    same = (names[1:] == names[:-1]) & whole[1:] & whole[:-1]
    begin = np.flatnonzero(whole & ~np.concatenate([[False], same]))
    last = np.flatnonzero(whole & ~np.concatenate([same, [False]])) + of.width - 1
    return mixed(names[begin] * _ODD), doc[begin], starts[begin], last + 1 if ends is None else ends[last]


def dealt(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the indexes of its members."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(buckets[part[0]]), part


def bucket_of(names: np.ndarray, n: int) -> np.ndarray:
    return ((names >> np.uint64(32)) % np.uint64(n)).astype(np.int64)


def shared_names(blocks: DataFrame, names_of: Callable[[Block], np.ndarray], buckets: int) -> DataFrame:
    """For each block, the low halves of those of its names that another block has too.

    ``names_of`` gives a block's distinct 64-bit names. Returns (block, shared), where shared is
    a list of packed 32-bit numbers. Chance may add a name, which later comparison removes.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in read_blocks(batch):
                names = names_of(block)
                parts = list(dealt(bucket_of(names, buckets)))
                low = names.astype(np.uint32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array([b for b, _ in parts], pa.int32()),
                        "block": pa.array([block.number] * len(parts), pa.int64()),
                        "names": pa.array([np.unique(low[i]).tobytes() for _, i in parts], pa.binary()),
                    }
                )

    def meet(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_py(), np.uint32) for x in table["names"]]
        names = np.concatenate(sent)
        sender = np.repeat(np.arange(len(sent), dtype=np.int32), [len(x) for x in sent])
        order = np.argsort(names, kind="stable")
        again = names[order][1:] == names[order][:-1]
        shared = np.zeros(len(names), bool)
        shared[order[1:][again]] = shared[order[:-1][again]] = True
        names, sender = names[shared], sender[shared]
        parts = list(dealt(sender))
        number = table["block"].to_pylist()
        return pa.table(
            {
                "block": pa.array([number[i] for i, _ in parts], pa.int64()),
                "names": pa.array([names[p].tobytes() for _, p in parts], pa.binary()),
            }
        )

    sent = blocks.mapInArrow(send, "bucket int, block long, names binary")
    met = sent.groupBy("bucket").applyInArrow(meet, "block long, names binary")
    return met.groupBy("block").agg(F.collect_list("names").alias("shared"))


def find_repeats(blocks: DataFrame, of: Windows, resolve: Resolve) -> DataFrame:
    """The parts of each block that also occur in a document with a smaller id.

    Returns (block, spans): a list of packed pairs of byte offsets in the block's body.
    """
    spark = blocks.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = shared_names(blocks, lambda b: np.unique(stretches(b, of)[0]), buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row in read_blocks(batch):
                met = [np.frombuffer(x, np.uint32) for x in batch.column(5)[row].as_py() or []]
                yield _contexts(block, np.concatenate([np.zeros(0, np.uint32), *met]), of, buckets)

    def meet(table: pa.Table) -> pa.Table:
        return _resolved(table, resolve, of.width)

    sent = blocks.join(shared, "block", "left").mapInArrow(
        send, "bucket int, block long, names binary, ids binary, starts binary, sizes binary, body binary, spans binary"
    )
    found = sent.groupBy("bucket").applyInArrow(meet, "block long, spans binary")
    return found.groupBy("block").agg(F.collect_list("spans").alias("spans"))


def _contexts(block: Block, met: np.ndarray, of: Windows, buckets: int) -> pa.RecordBatch:
    """A block's messages: each distinct stretch whose name others have, with its first place."""
    names, doc, starts, ends = stretches(block, of)
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    twice = np.zeros(len(names), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    chosen = np.flatnonzero(twice | np.isin(names.astype(np.uint32), met))
    ids, body = block.ids, block.body
    first: dict[bytes, int] = {}
    fresh, covered = [], []
    for i, d, s, e in zip(chosen.tolist(), ids[doc[chosen]].tolist(), starts[chosen].tolist(), ends[chosen].tolist(), strict=True):
        earliest = first.setdefault(body[s:e], d)
        if earliest < d:
            covered += (s, e)
        else:
            fresh.append(i)
    fresh_ = np.array(fresh, np.int64)
    rows: dict[str, list] = {k: [] for k in ("bucket", "block", "names", "ids", "starts", "sizes", "body", "spans")}
    for bucket, part in dealt(bucket_of(names[fresh_], buckets)):
        at = fresh_[part]
        pieces = [body[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        message = names[at], ids[doc[at]], starts[at].astype(np.int64), (ends - starts)[at].astype(np.int32)
        for key, value in zip(rows, (bucket, block.number, *(x.tobytes() for x in message), squeeze(b"".join(pieces)), None), strict=True):
            rows[key].append(value)
    if covered:
        for key, value in zip(rows, (block.number % buckets, block.number, *[b""] * 5, np.array(covered, np.int64).tobytes()), strict=True):
            rows[key].append(value)
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], names=list(rows))


def _resolved(table: pa.Table, resolve: Resolve, width: int) -> pa.Table:
    """A bucket's answers to the blocks that wrote to it."""
    answers: dict[int, list[np.ndarray]] = {}
    names, ids, starts, texts, senders = [], [], [], [], []
    for row in table.select(["block", "names", "ids", "starts", "sizes", "body", "spans"]).to_pylist():
        if row["spans"]:
            answers.setdefault(row["block"], []).append(np.frombuffer(row["spans"], np.int64))
            continue
        names.append(np.frombuffer(row["names"], np.uint64))
        ids.append(np.frombuffer(row["ids"], np.int64))
        starts.append(np.frombuffer(row["starts"], np.int64))
        senders.append(np.full(len(ids[-1]), row["block"]))
        ends = np.cumsum(np.frombuffer(row["sizes"], np.int32), dtype=np.int64).tolist()
        body = expand(row["body"])
        texts += [body[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    if names:
        name, doc, start, sender = map(np.concatenate, (names, ids, starts, senders))
        for group in _compared(name, doc, texts, answers, start, sender):
            group = group[np.argsort(doc[group], kind="stable")]
            which, begin, end = resolve(doc[group], [texts[i] for i in group.tolist()], width)
            at = group[which]
            answer(answers, sender[at], start[at] + begin, start[at] + end)
    return pa.table(
        {
            "block": pa.array(list(answers), pa.int64()),
            "spans": pa.array([np.concatenate(x).tobytes() for x in answers.values()], pa.binary()),
        }
    )


def answer(answers: dict[int, list[np.ndarray]], blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
    spans = np.stack([starts, ends], axis=1)
    for block, part in dealt(blocks):
        answers.setdefault(block, []).append(spans[part].ravel())


def _compared(name: np.ndarray, doc: np.ndarray, texts: list[bytes], answers: dict, start: np.ndarray, sender: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of stretches to compare: whole names that have two or more different texts.

    Of equal stretches all but the earliest are answered here, so that a passage with thousands
    of copies is compared once.
    """
    order = np.lexsort((doc, name))
    chosen: list[int] = []
    size, copies = 0, []
    for group in np.split(order, np.flatnonzero(np.diff(name[order])) + 1):
        if len(group) == 1:
            continue
        first: dict[bytes, int] = {}
        distinct = []
        for i, d in zip(group.tolist(), doc[group].tolist(), strict=True):
            if first.setdefault(texts[i], d) < d:
                copies.append(i)
            else:
                distinct.append(i)
        if len(first) > 1:
            chosen += distinct
            size += sum(len(texts[i]) for i in distinct)
            if size >= COMPARED_BYTES:
                yield np.array(chosen)
                chosen, size = [], 0
    if chosen:
        yield np.array(chosen)
    if copies:
        at = np.array(copies)
        answer(answers, sender[at], start[at], start[at] + np.array([len(texts[i]) for i in copies]))


def covered_bytes(size: int, packed: list[bytes] | None) -> np.ndarray:
    """Which of ``size`` bytes lie in any of the packed spans."""
    steps = np.zeros(size + 1, np.int32)
    for part in packed or []:
        spans = np.frombuffer(part, np.int64)
        np.add.at(steps, spans[0::2], 1)
        np.add.at(steps, spans[1::2], -1)
    return np.cumsum(steps[:-1]) > 0


def cut_repeats(
    docs: DataFrame, id_col: str, text_col: str, of: Windows, resolve: Resolve, cut: Callable, schema: str, block_bytes: int = BLOCK_BYTES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Apply ``cut(block, covered)`` to every block of ``docs``, where ``covered`` marks the bytes
    of windows that an earlier document has; it returns the columns of ``schema``."""
    blocks = pack_blocks(docs, id_col, text_col, of.words, block_bytes, carry)
    finish = lambda block, spans: cut(block, covered_bytes(len(block.body), spans))
    return apply_to_blocks(blocks, find_repeats(blocks, of, resolve), finish, schema, docs, carry)


def known_ids(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)
