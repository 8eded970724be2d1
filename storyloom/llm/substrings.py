"""Removing long substrings that an earlier document has, found by suffix order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.blocks import BLOCK_BYTES, Block
from storyloom.llm.repeats import Windows, cut_repeats, known_ids

#: Bytes of the pieces by which substrings are first matched: long enough to be rare by chance.
PIECE_BYTES = 28


def earlier_matches(docs: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of each text that a text of a smaller id has too, by a longest-previous-factor array.

    The suffixes of all texts are sorted by their first ``length`` bytes, ties by position, and
    positions follow the ids. The previous smaller position of a suffix in that order is then
    its left neighbour wherever both agree in ``length`` bytes, and the head of such a run is
    its earliest match. Suffixes whose earliest match lies in a smaller id are later copies.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    per_text = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    position = (np.cumsum(sizes) - sizes)[text] + within
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)[position]
    keys = np.ascontiguousarray(prefixes).view(f"S{length}").ravel()
    suffixes = np.argsort(keys, kind="stable")
    ordered = keys[suffixes]
    head = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    earliest = docs[text[suffixes]][np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
    copied = np.zeros(len(text) + 1, bool)
    copied[suffixes] = earliest < docs[text[suffixes]]
    at = np.flatnonzero(copied)
    if not len(at):
        return at, at, at
    joined = (np.diff(at) == 1) & (text[at[1:]] == text[at[:-1]])
    begin, last = at[np.concatenate([[True], ~joined])], at[np.concatenate([~joined, [True]])]
    return text[begin], within[begin], within[last] + length


def _cut(block: Block, covered: np.ndarray, characters: bool) -> pa.RecordBatch:
    data = np.frombuffer(block.body, np.uint8)
    if characters and len(data):
        leads = np.flatnonzero(data & 0xC0 != 0x80)
        covered = np.repeat(np.logical_and.reduceat(covered, leads), np.diff(leads, append=len(data)))
    first = np.zeros(len(data) + 1, bool)
    first[block.ends - block.sizes] = True
    first = first[:-1]
    begin = np.flatnonzero(covered & (first | ~np.concatenate([[False], covered[:-1]])[: len(data)]))
    end = np.flatnonzero(covered & np.concatenate([first[1:] | ~covered[1:], [True]])[: len(data)]) + 1
    offset = lambda at: np.concatenate([[0], at]).astype(np.int32)
    of = np.searchsorted(begin, block.ends)
    shift = np.repeat(block.ends - block.sizes, np.diff(offset(of)))
    spans = pa.StructArray.from_arrays([pa.array(begin - shift, pa.int64()), pa.array(end - shift, pa.int64())], ["start", "end"])
    kept = np.concatenate([[0], np.cumsum(~covered)])[block.ends]
    text = pa.Array.from_buffers(pa.binary(), len(block.ids), [None, pa.py_buffer(offset(kept)), pa.py_buffer(data[~covered])])
    return pa.RecordBatch.from_arrays(
        [known_ids(block.ids), pa.array(block.sizes), text, pa.ListArray.from_arrays(offset(of), spans)], ["doc_id", "n_bytes", "kept", "removed"]
    )


def remove_copied_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, characters: bool = False, block_bytes: int = BLOCK_BYTES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts are compared as UTF-8; overlapping matches count, and all are judged on the input.
    Returns a row per input row: ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes, which
    may end inside a character, unless ``characters`` keeps those whole), ``removed`` (maximal
    spans as byte offsets) and the columns of ``carry`` in the struct ``row``. A NULL text is
    empty; a document without an id counts as later than all others; documents of one id leave
    each other alone.
    """
    of = Windows(length, min(PIECE_BYTES, length), words=False)
    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    return cut_repeats(docs, id_col, text_col, of, earlier_matches, lambda block, covered: _cut(block, covered, characters), schema, block_bytes, carry)


def copied_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document of ``documents`` after later copies of 50-byte strings go."""
    found = remove_copied_substrings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
