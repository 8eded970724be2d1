"""Documents packed into compressed blocks, the unit in which repeated passages are searched.

A search for passages shared between documents needs each text several times: to sample it, to
send its suspicious parts to others, and to cut it. Moving whole tables of text between those
steps would cost far more than the search. Here the texts are packed once into blocks of a few
megabytes, compressed and written to the checkpoint folder; every later step reads or joins
blocks by their id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storyloom.llm.columns import column
from storyloom.session import materialize, ship_package

#: Bytes of text in a block. Larger blocks mean fewer, longer messages between blocks; on
#: tables of many terabytes 64 MB or more is right.
BLOCK_BYTES = 2 << 20

#: Stands for a NULL id inside blocks: such documents come after all others.
NO_ID = np.iinfo(np.int64).max

BLOCK_SCHEMA = "block long, ids binary, sizes binary, body binary, rows binary"


class Block(NamedTuple):
    """The documents of a block in order of their ids; document i is body[ends[i]-sizes[i]:ends[i]]."""

    number: int
    ids: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray
    body: bytes
    rows: bytes

    def carried(self, names: tuple[str, ...]) -> pa.Array:
        """The documents' other columns, as structs with these names."""
        return pa.ipc.open_stream(expand(self.rows)).read_all().rename_columns(list(names)).to_struct_array().combine_chunks()


def squeeze(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def expand(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data) if data else b""


def join_words(text: bytes) -> bytes:
    """The words of a text, split at ASCII white space, with one space between them."""
    return b" ".join(text.split())


def pack_blocks(
    docs: DataFrame, id_col: str, text_col: str, words: bool, block_bytes: int = BLOCK_BYTES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``docs`` as a table of blocks and return it.

    Blocks follow the order in which a task reads its rows. A NULL text is an empty one. With
    ``words``, texts are kept as their words with single spaces. The columns in ``carry`` travel
    along, so that results need no join to get them back.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        texts: list[bytes] = []
        others: list[pa.RecordBatch] = []
        size = made = 0

        def block() -> pa.RecordBatch:
            order = np.argsort(np.array(ids, np.int64), kind="stable")
            sizes = np.array([len(texts[i]) for i in order], np.int64)
            return pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([first + made], pa.int64()),
                    "ids": [np.array(ids, np.int64)[order].tobytes()],
                    "sizes": [sizes.tobytes()],
                    "body": [squeeze(b"".join([texts[i] for i in order]))],
                    "rows": pa.array([_stream(others, order) if carry else None], pa.binary()),
                }
            )

        for batch in batches:
            begin = 0
            for at, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True), 1):
                data = text.as_py() or b""
                ids.append(NO_ID if doc is None else doc)
                texts.append(join_words(data) if words else data)
                size += len(texts[-1])
                if size >= block_bytes or len(ids) >= block_bytes // 8:
                    others.append(batch.slice(begin, at - begin))
                    yield block()
                    ids, texts, others, size, made, begin = [], [], [], 0, made + 1, at
            others.append(batch.slice(begin))
        if ids:
            yield block()

    rows = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("string").alias("text"), *[column(c).alias(f"other_{i}") for i, c in enumerate(carry)])
    return materialize(rows.mapInArrow(pack, BLOCK_SCHEMA))[0]


def _stream(batches: list[pa.RecordBatch], order: np.ndarray) -> bytes:
    table = pa.Table.from_batches(batches)
    table = table.select(list(range(2, table.num_columns))).take(order)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    return squeeze(out.getvalue().to_pybytes())


def read_blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, int]]:
    """The blocks of an Arrow batch, each with its row number there."""
    names = batch.schema.names
    for i in range(batch.num_rows):
        number, ids, sizes, body, rows = (batch.column(names.index(n))[i].as_py() for n in ("block", "ids", "sizes", "body", "rows"))
        sizes_ = np.frombuffer(sizes, np.int64)
        yield Block(number, np.frombuffer(ids, np.int64), sizes_, np.cumsum(sizes_), expand(body), rows), i


def apply_to_blocks(blocks: DataFrame, spans: DataFrame, cut: Callable[[Block, list[bytes] | None], pa.RecordBatch], schema: str, docs: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Apply ``cut`` to every block and its ``spans``; carried columns become the struct ``row``."""
    out = StructType(StructType.fromDDL(schema).fields)
    if carry:
        out.add("row", StructType([docs.schema[c] for c in carry]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, i in read_blocks(batch):
                found = cut(block, batch.column(batch.num_columns - 1)[i].as_py())
                yield pa.RecordBatch.from_arrays([*found.columns, block.carried(carry)], [*found.schema.names, "row"]) if carry else found

    return blocks.join(spans, "block", "left").mapInArrow(run, out)
