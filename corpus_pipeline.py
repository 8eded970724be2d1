"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has left, written as Parquet in between, and
returns documents with the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm import quality
from storyloom.llm.columns import column
from storyloom.llm.jaccard import similar_documents
from storyloom.llm.lines import remove_similar_lines
from storyloom.llm.packing import pack, read_tokenizer
from storyloom.llm.substrings import remove_copied_substrings
from storyloom.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat earlier ones."""
    return _with_text(docs, remove_similar_lines(docs, carry=_others(docs)), F.col("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of five-word near duplicates."""
    found = similar_documents(docs, words=5, percent=80)
    return docs.join(found.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select([column(c) for c in docs.columns])


def drop_repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that an earlier one has."""
    left = remove_copied_substrings(docs, length=LONG_PASSAGE, characters=True, carry=_others(docs))
    return _with_text(docs, left, F.col("kept").cast("string"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of up to 1024."""
    return pack(docs, read_tokenizer())


#: Bytes from which a repeated passage is removed: some fifty words' start, not a common phrase.
LONG_PASSAGE = 100

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("substring dedup", drop_repeated_substrings),
    ("packing", pack_sequences),
]


def _others(docs: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in docs.columns if c not in ("doc_id", "text"))


def _with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text and its length; documents without text go."""
    columns = {c: F.col("row")[c] for c in _others(docs)} | {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return found.where(F.length(text) > 0).select([columns[c].alias(c) for c in docs.columns])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))[0]
    return STAGES[-1][1](spark, docs, sf_dir)
