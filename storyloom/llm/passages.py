"""Removing long word passages that an earlier document has, by compacting a De Bruijn graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.blocks import BLOCK_BYTES, Block
from storyloom.llm.repeats import Windows, cut_repeats, known_ids, word_bounds

#: Words of the pieces by which passages are first matched.
PIECE_WORDS = 6


def earlier_edges(docs: np.ndarray, texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of each path that a path of a smaller id has too.

    A text is a path through the De Bruijn graph whose edges are its runs of ``words`` words.
    The graph keeps the smallest id at each edge. Consecutive edges that belong to an earlier
    document are compacted to one span of the text.
    """
    owner: dict[bytes, int] = {}
    which, begin, end = [], [], []
    for i, (doc, text) in enumerate(zip(docs.tolist(), texts, strict=True)):
        ends = np.cumsum([len(w) + 1 for w in text.split(b" ")]).tolist()
        starts = [0, *ends]
        open_at = -1
        for a, b in zip(starts, ends[words - 1 :], strict=False):
            if owner.setdefault(text[a : b - 1], doc) < doc:
                if open_at < 0 or a > end[-1]:
                    which.append(i)
                    begin.append(a)
                    end.append(b - 1)
                    open_at = a
                end[-1] = b - 1
    return np.array(which, np.int64), np.array(begin, np.int64), np.array(end, np.int64)


def _cut(block: Block, covered: np.ndarray) -> pa.RecordBatch:
    starts, ends = word_bounds(block)
    removed = covered[starts] if len(starts) else np.zeros(0, bool)
    per_doc = np.searchsorted(starts, block.ends)
    n_words = np.diff(per_doc, prepend=0)
    gone = np.concatenate([[0], np.cumsum(removed)])[per_doc]
    kept = np.flatnonzero(~removed)
    doc = np.searchsorted(per_doc, kept, side="right")
    leads = np.diff(doc, prepend=-1) > 0
    steps = np.zeros(len(block.body) + 1, np.int8)
    steps[starts[kept] - ~leads] += 1
    np.subtract.at(steps, ends[kept], 1)
    mask = np.cumsum(steps[:-1], dtype=np.int8) > 0
    data = np.frombuffer(block.body, np.uint8)
    offsets = np.concatenate([[0], np.concatenate([[0], np.cumsum(mask)])[block.ends]]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(block.ids), [None, pa.py_buffer(offsets), pa.py_buffer(data[mask])])
    return pa.RecordBatch.from_arrays(
        [known_ids(block.ids), pa.array(n_words.astype(np.int64)), pa.array(np.diff(gone, prepend=0).astype(np.int64)), text],
        ["doc_id", "n_words", "n_removed", "text"],
    )


def remove_copied_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every word in a run of ``words`` words that also starts in a document with a smaller id.

    Words are split at ASCII white space and compared unchanged; runs are judged on the input.
    Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept
    words with single spaces. A NULL text has no words; a document without an id counts as
    later than all others; documents of one id leave each other alone.
    """
    of = Windows(words, min(PIECE_WORDS, words), words=True)
    schema = "doc_id long, n_words long, n_removed long, text string"
    return cut_repeats(docs, id_col, text_col, of, earlier_edges, _cut, schema, block_bytes)


def copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document of ``documents`` after later copies of 13-word passages go."""
    found = remove_copied_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
