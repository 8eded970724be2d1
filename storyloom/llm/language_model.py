"""Scoring texts by a trigram model of the whole corpus.

The model is as large as the corpus, so no task holds it. Documents are packed into blocks. Each
block asks for the counts of the word sequences in it: their keys go to buckets by range, which
add up the counts of all blocks and answer. From the answers a block builds the part of the model
that its own texts need, as a trie of compact levels, and scores them by walking it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.blocks import Block, apply_to_blocks, expand, pack_blocks, read_blocks, squeeze
from storyloom.llm.elias_fano import EliasFano, mapped
from storyloom.llm.repeats import known_ids, mixed, word_bounds, word_values

#: Bytes of text in a block. Larger blocks ask less often for the same sequence.
BLOCK_BYTES = 8 << 20

#: Sequences are told apart by so many bits of their hash. Among a trillion of them, one lookup in
#: some thousands then finds the count of another.
KEY_BITS = 52

#: Words that are hashed at a time, which takes some 40 bytes for each of theirs.
HASHED_WORDS = 1 << 15

#: How many words' worth the shorter context counts in the estimate of two- and three-word sequences.
PAIR_WEIGHT, TRIPLE_WEIGHT = 3000, 5

#: Steps into which the logarithms of a level's probabilities are rounded.
QUANTA = (1 << 16) - 1

_END = np.uint64(0x51ED270B7A1F39C5)
_NEXT = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The words of a block's texts, each text followed by an end: keys of the 1, 2 and 3 tokens that
    end there (meaningless where the text has fewer), places in the text, and where texts start."""

    keys: tuple[np.ndarray, np.ndarray, np.ndarray]
    places: np.ndarray
    starts: np.ndarray

    def ending(self, size: int) -> np.ndarray:
        """The tokens at which a sequence of ``size`` ends."""
        return np.flatnonzero(self.places >= size - 1)


def tokens_of(block: Block) -> Tokens:
    body = block.body.lower()
    starts, ends = word_bounds(block)
    n_words = np.searchsorted(starts, block.ends) - np.searchsorted(starts, block.ends - block.sizes)
    last = np.cumsum(n_words + 1) - 1
    values = np.full(len(starts) + len(last), _END)
    is_word = np.ones(len(values), bool)
    is_word[last] = False
    text = np.frombuffer(body, np.uint8)
    hashed = np.empty(len(starts), np.uint64)
    for some in (slice(at, at + HASHED_WORDS) for at in range(0, len(starts), HASHED_WORDS)):
        begin = starts[some][0]
        hashed[some] = word_values(text[begin : ends[some][-1]], starts[some] - begin, ends[some] - begin)
    values[is_word] = hashed
    pairs = mixed(np.roll(values, 1) * _NEXT + values)
    triples = mixed(np.roll(pairs, 1) * _NEXT + values)
    # The lowest bit says whether a key is of a single token.
    key = lambda hashes, single: hashes >> np.uint64(64 - KEY_BITS) & ~np.uint64(1) | np.uint64(single)
    first = last - n_words
    return Tokens((key(mixed(values), 1), key(pairs, 0), key(triples, 0)), np.arange(len(values)) - np.repeat(first, n_words + 1), first)


def counted(tokens: Tokens, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's distinct keys, ascending, and how often each is in texts to learn from."""
    size = np.diff(tokens.starts, append=len(tokens.places))
    of_token = np.repeat(learned, size).astype(np.uint64)
    marked = np.concatenate([(k[at] << np.uint64(1)) | of_token[at] for k, at in zip(tokens.keys, map(tokens.ending, (1, 2, 3)), strict=True)])
    marked.sort()
    keys = marked >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat((marked & np.uint64(1)).astype(np.int64), first)


def corpus_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block the answers of all buckets: the corpus's counts of the keys it sent, in their
    order, with the bucket's numbers of different tokens and of all tokens learned from."""
    width = -(-(1 << KEY_BITS) // buckets)
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64(width)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in read_blocks(batch):
                keys, counts = counted(tokens_of(block), learned_from(block))
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(range(buckets), pa.int32()),
                        "block": pa.array([block.number] * buckets, pa.int64()),
                        "keys": [EliasFano(keys[p] - np.uint64(i * width)).to_bytes() for i, p in enumerate(parts)],
                        "counts": [squeeze(counts[p].tobytes()) for p in parts],
                    }
                )

    def add(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        sent = [EliasFano.from_bytes(x.as_py()).all() for x in table["keys"]]
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(keys)]
        group = np.empty(len(keys), np.int64)
        group[order] = np.cumsum(new) - 1
        counts = np.concatenate([np.frombuffer(expand(x.as_py()), np.int64) for x in table["counts"]])
        totals = np.zeros(int(new.sum()), np.int64)
        np.add.at(totals, group, counts)
        single = totals[(keys[order][new] + bucket * width) & 1 == 1]
        answers = np.split(totals[group], np.cumsum([len(s) for s in sent])[:-1])
        return pa.table(
            {
                "block": table["block"],
                "bucket": table["bucket"],
                "counts": pa.array([squeeze(a.tobytes()) for a in answers], pa.binary()),
                "different": pa.array([int((single > 0).sum())] * len(sent), pa.int64()),
                "tokens": pa.array([int(single.sum())] * len(sent), pa.int64()),
            }
        )

    sent = blocks.mapInArrow(send, "bucket int, block long, keys binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(add, "block long, bucket int, counts binary, different long, tokens long")
    return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts", "different", "tokens")).alias("answers"))


def learned_from(block: Block) -> np.ndarray:
    held_out = block.carried(("held_out",)).field(0)
    return ~np.array(held_out.fill_null(False).to_pylist(), bool)


class Level:
    """The trie's sequences of one length. A sequence is known by its context's range of numbers
    and, in it, by the token that follows; ``codes`` hold the rounded logarithms of probabilities."""

    def __init__(self, places: np.ndarray, probabilities: np.ndarray):
        self.places = EliasFano(places).to_memory_map()
        logs = np.log10(probabilities)
        self.step = max(-logs.min(), 1e-300) / QUANTA if len(logs) else 1.0
        self.codes = mapped(np.rint(-logs / self.step).astype(np.uint16))

    def score(self, at: np.ndarray) -> np.ndarray:
        return self.codes[at] * -self.step


def token_scores(tokens: Tokens, count_of: Callable[[np.ndarray], np.ndarray], different: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The model's log10 probability of every token after the one or two before it in its text,
    and how often the corpus has the token.

    Estimates lean on those for the shorter context: ``(count + weight * shorter) / (count of the
    context + weight)``. Single tokens start from one count each, and one for all unknown ones.
    """
    singles, pairs, triples = tokens.keys
    keys, ids = np.unique(singles, return_inverse=True)
    count1 = count_of(keys)
    chance1 = (count1 + 1) / (n + different + 1)
    scores = Level(np.arange(len(keys)), chance1).score(ids)

    # A pair is found in the range of its first word.
    at2 = tokens.ending(2)
    wanted = ids[at2 - 1] * len(keys) + ids[at2]
    places, first = np.unique(wanted, return_index=True)
    before, after = np.divmod(places, len(keys))
    count2 = count_of(pairs[at2[first]])
    chance2 = (count2 + PAIR_WEIGHT * chance1[after]) / (count1[before] + PAIR_WEIGHT)
    level2 = Level(places, chance2)
    pair = np.zeros(len(ids), np.int64)
    pair[at2] = level2.places.successor(wanted)
    scores[at2] = level2.score(pair[at2])

    # A triple is found in the range of its first pair, by the rank of its last word among those
    # that follow the middle word anywhere.
    at3 = tokens.ending(3)
    ranges = np.searchsorted(places, np.arange(len(keys) + 1) * len(keys))
    room = np.diff(ranges)[after]
    pointers = EliasFano(np.cumsum(room) - room).to_memory_map()
    wanted = pointers[pair[at3 - 1]] + pair[at3] - ranges[ids[at3 - 1]]
    places, first = np.unique(wanted, return_index=True)
    first = at3[first]
    chance3 = (count_of(triples[first]) + TRIPLE_WEIGHT * chance2[pair[first]]) / (count2[pair[first - 1]] + TRIPLE_WEIGHT)
    level3 = Level(places, chance3)
    scores[at3] = level3.score(level3.places.successor(wanted))
    return scores, count1[ids]


def _scored(block: Block, answers: list[dict] | None) -> pa.RecordBatch:
    tokens = tokens_of(block)
    keys, _ = counted(tokens, learned_from(block))
    answers = sorted(answers or [], key=lambda a: a["bucket"])
    counts = np.concatenate([np.frombuffer(expand(a["counts"]), np.int64) for a in answers])
    different, n = (sum(a[name] for a in answers) for name in ("different", "tokens"))
    scores, seen = token_scores(tokens, lambda some: counts[np.searchsorted(keys, some)], different, n)
    total = lambda values: np.add.reduceat(values, tokens.starts)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": known_ids(block.ids),
            "n_tokens": total(np.ones(len(seen), np.int64)),
            "n_known": total((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.ids), n),
            "base_score": total(np.log10((seen + 1) / (n + different + 1))),
            "score": total(scores),
        }
    )


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The log10 probability of each text under a trigram model of those that aren't ``held_out``.

    Words are what stands between ASCII white space, A-Z in lower case; each text ends in one more
    token. Returns a row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that occur in the texts learned from), ``train_tokens`` (all of those), ``base_score`` (by single
    tokens alone) and ``score``. A NULL text is empty, with its end as only token; a NULL in
    ``held_out`` counts as false; an empty table gives an empty one; repeated ids and rows each
    count. Other columns of ``docs`` are not looked at.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = pack_blocks(rows, "id", "text", True, block_bytes, ("held_out",))
    # A bucket then is about as large as two blocks.
    answers = corpus_counts(blocks, max(1, blocks.count() // 2))
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = apply_to_blocks(blocks, answers, _scored, schema, rows, ("held_out",))
    return scored.select("doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document of ``documents`` scored by a model of six sevenths of them, chosen by the
    checksums of their ids; the rest shows how well it does on texts that it hasn't seen."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
