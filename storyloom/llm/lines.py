"""Removing lines that an earlier line equals but for a few edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.blocks import BLOCK_BYTES, Block, apply_to_blocks, expand, pack_blocks, read_blocks, squeeze
from storyloom.llm.repeats import answer, bucket_of, byte_values, dealt, mixed, covered_bytes, known_ids

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Lines:
    """The lines of a block in order, and hashes of any part of them."""

    def __init__(self, block: Block):
        data = np.frombuffer(block.body, np.uint8)
        breaks = np.flatnonzero(data == 10)
        self.starts = np.sort(np.concatenate([block.ends - block.sizes, breaks + 1]))
        self.ends = np.sort(np.concatenate([breaks, block.ends]))
        self.per_doc = 1 + np.diff(np.searchsorted(breaks, block.ends), prepend=0)
        self.docs = np.repeat(np.arange(len(block.ids)), self.per_doc)
        powers, back = np.full(len(data) + 1, _ODD, np.uint64), np.full(len(data) + 1, pow(int(_ODD), -1, 2**64), np.uint64)
        powers[0] = back[0] = 1
        self._back = np.cumprod(back)
        blank = (data == 32) | (data >= 9) & (data <= 13)
        self._filled = np.concatenate([np.zeros(1, np.int64), np.cumsum(~blank)])
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values()[data] * np.cumprod(powers)[:-1])])

    def hash(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mixed((self._sums[starts + sizes] - self._sums[starts]) * self._back[starts] + sizes.astype(np.uint64) * _ODD)

    def with_words(self) -> np.ndarray:
        """The places of the lines that hold more than white space."""
        return np.flatnonzero(self._filled[self.ends] > self._filled[self.starts])


@dataclass(frozen=True)
class Tolerance:
    """By how many edits lines may differ: one for every ``bytes_per_edit`` bytes of the shorter, at most ``edits``."""

    edits: int
    bytes_per_edit: int

    def of(self, size: int) -> int:
        return min(size // self.bytes_per_edit, self.edits)


def segment_names(lines: Lines, rows: np.ndarray, tolerance: Tolerance) -> tuple[np.ndarray, np.ndarray]:
    """Names of substrings, with their lines: different lines within their tolerance have one in common.

    The shorter of two lines within ``edits`` edits, cut into ``edits`` + 1 segments, has a segment
    that the longer one holds unchanged, displaced by no more than the edits before and after it
    allow. Each line is therefore read as the longer partner of every possible length, its own included.
    """
    names, found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    all_sizes = (lines.ends - lines.starts)[rows]
    for edits in range(1, tolerance.edits + 1):
        for less in range(edits + 1):
            allowed = np.minimum((all_sizes - less) // tolerance.bytes_per_edit, tolerance.edits)
            chosen = rows[allowed == edits]
            starts, sizes = lines.starts[chosen], (lines.ends - lines.starts)[chosen]
            length = sizes - less
            short, longer = length // (edits + 1), length % (edits + 1)
            for i in range(edits + 1):
                extra = np.maximum(i - (edits + 1 - longer), 0)
                begin, size = i * short + extra, short + (i >= edits + 1 - longer)
                for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                    fits = (begin + shift >= 0) & (begin + shift + size <= sizes)
                    part = lines.hash((starts + begin + shift)[fits], size[fits])
                    names.append(mixed(part + (length[fits] * 8 + i).astype(np.uint64) * _ODD))
                    found.append(chosen[fits])
    return np.concatenate(names), np.concatenate(found)


def within_edits(a: bytes, b: bytes, most: int) -> bool:
    """Whether ``most`` edits of single bytes turn ``a`` into ``b``.

    Equal ends are cut off. Then one machine word for each number of edits holds the diagonals
    that are reachable with it, in a band of ``most`` to both sides of the main one.
    """
    if abs(len(a) - len(b)) > most:
        return False
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    if not differ:
        return True
    same = size - (differ.bit_length() + 7) // 8
    a, b = a[same:], b[same:]
    size = min(len(a), len(b))
    if differ := int.from_bytes(a[len(a) - size :]) ^ int.from_bytes(b[len(b) - size :]):
        size = ((differ & -differ).bit_length() - 1) // 8
    a, b = a[: len(a) - size], b[: len(b) - size]
    # Bit d stands for having read i bytes of a and i + d - most of b.
    band = (1 << 2 * most + 1) - 1
    reach = [0] * (most + 1)
    reach[0] = 1 << most
    for e in range(1, most + 1):
        reach[e] = reach[e - 1] | reach[e - 1] << 1 & band
    for i, char in enumerate(a):
        equal = 0
        for d in range(2 * most + 1):
            j = i + d - most
            if 0 <= j < len(b) and b[j] == char:
                equal |= 1 << d
        before, now = 0, []
        for e in range(most + 1):
            # Equal bytes keep the diagonal, as does a replaced one; a dropped byte of a moves it
            # down, an added byte of b up.
            bits = reach[e] & equal
            if e:
                bits |= reach[e - 1] | reach[e - 1] >> 1 | before << 1 & band
            now.append(bits)
            before = bits
        reach = now
        if not reach[most]:
            return False
    return bool(reach[most] >> len(b) - len(a) + most & 1)


def remove_similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, bytes_per_edit: int = 20, block_bytes: int = BLOCK_BYTES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every line that an earlier one equals but for a few single-byte edits.

    Lines may differ by one edit for every ``bytes_per_edit`` bytes of the shorter one, at most by
    ``edits``; of shorter lines only exact copies go. Lines of white space stay. Earlier means in a
    document with a smaller id or above in the same one; all lines are judged on the input. Returns a row per input row: ``doc_id``,
    ``n_lines``, ``n_removed``, ``text`` (the lines that are left) and the columns of ``carry`` in
    the struct ``row``. A NULL text has one empty line; a document without an id counts as later than all others.
    """
    tolerance = Tolerance(edits, bytes_per_edit)
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = pack_blocks(docs, id_col, text_col, words=False, block_bytes=block_bytes, carry=carry)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in read_blocks(batch):
                yield _told(block, tolerance, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row in read_blocks(batch):
                met = [np.frombuffer(x, np.uint32) for x in batch.column(5)[row].as_py() or []]
                yield _sent(block, np.concatenate([np.zeros(0, np.uint32), *met]), tolerance, buckets)

    told = blocks.mapInArrow(tell, "bucket int, block long, names binary").groupBy("bucket").applyInArrow(_common, "block long, names binary")
    common = told.groupBy("block").agg(F.collect_list("names").alias("common"))
    kinds = "bucket int, block long, names binary, ids binary, starts binary, sizes binary, digests binary, body binary, spans binary"
    sent = blocks.join(common, "block", "left").mapInArrow(send, kinds)
    found = sent.groupBy("bucket").applyInArrow(lambda table: _compared(table, tolerance), "block long, spans binary")
    spans = found.groupBy("block").agg(F.collect_list("spans").alias("spans"))
    finish = lambda block, spans: _cut(block, covered_bytes(len(block.body), spans))
    return apply_to_blocks(blocks, spans, finish, "doc_id long, n_lines long, n_removed long, text string", docs, carry)


def _first_lines(block: Block) -> tuple[Lines, np.ndarray, np.ndarray, np.ndarray]:
    """A block's lines, the first of each distinct one with its hash, and the later copies."""
    lines = Lines(block)
    filled = lines.with_words()
    whole = lines.hash(lines.starts[filled], (lines.ends - lines.starts)[filled])
    values, first = np.unique(whole, return_index=True)
    later = np.ones(len(filled), bool)
    later[first] = False
    return lines, filled[first], values, filled[later]


def _names(lines: Lines, first: np.ndarray, whole: np.ndarray, tolerance: Tolerance) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the lines' segments, the lines' places in ``first``, and names of whole lines."""
    names, rows = segment_names(lines, first, tolerance)
    place = np.empty(len(lines.starts), np.int64)
    place[first] = np.arange(len(first))
    return names, place[rows], mixed(whole ^ _ODD)


def _told(block: Block, tolerance: Tolerance, buckets: int) -> pa.RecordBatch:
    """Each name with a mark: of the line for segments, so that only different lines meet by
    them, and of the block for whole lines."""
    lines, first, whole, _ = _first_lines(block)
    names, place, exact = _names(lines, first, whole, tolerance)
    marks = np.concatenate([whole[place], np.full(len(exact), mixed(np.array([block.number], np.uint64))[0])])
    names = np.concatenate([names, exact])
    packed = names << np.uint64(32) | marks & np.uint64(0xFFFFFFFF)
    parts = list(dealt(bucket_of(names, buckets)))
    return pa.RecordBatch.from_pydict(
        {
            "bucket": pa.array([b for b, _ in parts], pa.int32()),
            "block": pa.array([block.number] * len(parts), pa.int64()),
            "names": pa.array([np.unique(packed[p]).tobytes() for _, p in parts], pa.binary()),
        }
    )


def _common(table: pa.Table) -> pa.Table:
    """To each block, those of its names that came with two marks or more."""
    sent = [np.frombuffer(x.as_py(), np.uint64) for x in table["names"]]
    names = np.unique(np.concatenate(sent)) >> np.uint64(32)
    common = np.unique(names[1:][names[1:] == names[:-1]])
    answers = [np.unique(s >> np.uint64(32)) for s in sent]
    answers = [a[np.isin(a, common, assume_unique=True)].astype(np.uint32).tobytes() for a in answers]
    rows = [(b, a) for b, a in zip(table["block"].to_pylist(), answers, strict=True) if a]
    return pa.table({"block": pa.array([r[0] for r in rows], pa.int64()), "names": pa.array([r[1] for r in rows], pa.binary())})


def _sent(block: Block, met: np.ndarray, tolerance: Tolerance, buckets: int) -> pa.RecordBatch:
    """A block's messages: digests of lines that others have too, and the text of lines that
    share a segment with different ones."""
    lines, first, whole, later = _first_lines(block)
    names, place, exact = _names(lines, first, whole, tolerance)
    order = np.lexsort((place, names))
    again = (names[order][1:] == names[order][:-1]) & (place[order][1:] != place[order][:-1])
    chosen = np.isin(names.astype(np.uint32), met)
    chosen |= np.isin(names, names[order[1:][again]])
    names, place = names[chosen], place[chosen]
    rows: dict[str, list] = {k: [] for k in ("bucket", "block", "names", "ids", "starts", "sizes", "digests", "body", "spans")}

    def add(bucket: int, *values: bytes | None) -> None:
        for key, value in zip(rows, (bucket, block.number, *values), strict=True):
            rows[key].append(value)

    def message(which: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        starts, ends = lines.starts[first[which]], lines.ends[first[which]]
        places = [x.astype(np.int64).tobytes() for x in (block.ids[lines.docs[first[which]]], starts, ends - starts)]
        return places, [block.body[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    for bucket, part in dealt(bucket_of(names, buckets)):
        places, texts = message(place[part])
        add(bucket, names[part].tobytes(), *places, None, squeeze(b"".join(texts)), None)
    elsewhere = np.flatnonzero(np.isin(exact.astype(np.uint32), met))
    for bucket, part in dealt(bucket_of(exact[elsewhere], buckets)):
        places, texts = message(elsewhere[part])
        add(bucket, None, *places, b"".join([hashlib.blake2b(t, digest_size=16).digest() for t in texts]), None, None)
    if len(later):
        add(block.number % buckets, *[None] * 6, np.stack([lines.starts[later], lines.ends[later]], axis=1).tobytes())
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 7]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], names=list(rows))


def _compared(table: pa.Table, tolerance: Tolerance) -> pa.Table:
    """A bucket's answers: the lines that an earlier one equals or nearly equals."""
    answers: dict[int, list[np.ndarray]] = {}
    copies: dict[bytes, list[tuple]] = {}
    near: dict[int, dict[bytes, tuple]] = {}
    for row in table.drop(["bucket"]).to_pylist():
        if row["spans"]:
            answers.setdefault(row["block"], []).append(np.frombuffer(row["spans"], np.int64))
            continue
        ids, starts, sizes = (np.frombuffer(row[k], np.int64).tolist() for k in ("ids", "starts", "sizes"))
        places = [(d, s, n, row["block"]) for d, s, n in zip(ids, starts, sizes, strict=True)]
        if row["digests"]:
            for i, at in enumerate(places):
                copies.setdefault(row["digests"][16 * i : 16 * i + 16], []).append(at)
            continue
        body, end = expand(row["body"]), 0
        for name, at in zip(np.frombuffer(row["names"], np.uint64).tolist(), places, strict=True):
            text, end = body[end : end + at[2]], end + at[2]
            known = near.setdefault(name, {})
            known[text] = min(known.get(text, at), at)
    later = [at for found in copies.values() for at in sorted(found)[1:]]
    for known in near.values():
        by_size: dict[int, list[bytes]] = {}
        for text, at in sorted(known.items(), key=lambda x: x[1]):
            most = tolerance.of(len(text))
            others = (o for n in range(len(text) - most, len(text) + tolerance.edits + 1) for o in by_size.get(n, ()))
            if any(within_edits(text, o, tolerance.of(min(len(text), len(o)))) for o in others):
                later.append(at)
            by_size.setdefault(len(text), []).append(text)
    if later:
        _, start, size, block = np.array(later, np.int64).T
        answer(answers, block, start, start + size)
    return pa.table({"block": pa.array(list(answers), pa.int64()), "spans": pa.array([np.concatenate(x).tobytes() for x in answers.values()], pa.binary())})


def _cut(block: Block, covered: np.ndarray) -> pa.RecordBatch:
    lines = Lines(block)
    filled = lines.ends > lines.starts
    removed = np.zeros(len(filled), bool)
    removed[filled] = covered[lines.starts[filled]]
    gone = np.bincount(lines.docs, weights=removed, minlength=len(block.ids)).astype(np.int64)
    texts = []
    last_line = np.cumsum(lines.per_doc).tolist()
    for doc, (start, end, lost) in enumerate(zip((block.ends - block.sizes).tolist(), block.ends.tolist(), gone.tolist(), strict=True)):
        text = block.body[start:end]
        if lost:
            away = removed[last_line[doc] - int(lines.per_doc[doc]) : last_line[doc]]
            text = b"\n".join([part for part, out in zip(text.split(b"\n"), away, strict=True) if not out])
        texts.append(text)
    return pa.RecordBatch.from_arrays(
        [known_ids(block.ids), pa.array(lines.per_doc.astype(np.int64)), pa.array(gone), pa.array(texts, pa.binary()).cast(pa.string())],
        ["doc_id", "n_lines", "n_removed", "text"],
    )


def similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``documents`` without the lines that nearly repeat earlier ones."""
    return remove_similar_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
