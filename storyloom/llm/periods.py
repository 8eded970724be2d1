"""Finding stretches of text that repeat themselves, such as a phrase said five times in a row."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.session import ship_package

#: A run has at least so many words, and its period fits into it at least so often.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Words that are searched at a time; a longer document is searched whole.
SEARCHED_WORDS = 500_000

#: Places with a common beginning, in order, and the word before all of them (None: it differs).
Node = tuple[list[int], int | None]


def _heads(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted ``keys``, where the first equal one stands."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def _shared(keys: np.ndarray) -> np.ndarray:
    """Which of the sorted ``keys`` are equal to a neighbour."""
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[1:] == keys[:-1]
    return same[1:] | same[:-1]


def common_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share at least ``least`` words with another, in suffix order, and how many
    words each shares with the one before it (0 if fewer than ``least``).

    ``words`` holds numbers, and no number follows the last one that occurs twice. Suffixes are
    sorted by their first 1, 2, 4, .. words; those that are alone already take no further part.
    The ranks of all lengths are kept, as they tell how much two suffixes share.
    """
    whole = np.argsort(words, kind="stable")
    ranks = {1: np.empty(len(words), np.int64)}
    ranks[1][whole] = _heads(words[whole])
    slots, size = np.flatnonzero(_shared(words[whole])), 1
    while size < least or len(slots):
        more = size if size >= least else min(size, least - size)
        order = whole[slots]
        keys = ranks[size][order] * len(words) + ranks[more][order + size]
        by = np.argsort(keys, kind="stable")
        order, keys = order[by], keys[by]
        whole[slots] = order
        rank = ranks[size].copy()
        rank[order] = slots[_heads(keys)]
        size += more
        ranks[size] = rank
        slots = slots[_shared(keys)]
        if size == least:
            repeated = slots
    order = whole[repeated]
    common = np.zeros(len(order), np.int64)
    for size in sorted(ranks, reverse=True):
        common[1:] += size * (ranks[size][order[1:] + common[1:]] == ranks[size][order[:-1] + common[1:]])
    common[common < least] = 0
    return order, common


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, in order. Every text in ``words`` has numbers of its
    own and ends in one that occurs once.

    Runs are read off maximal pairs: two places where the same words follow, but other words
    stand before and after. If they are no further apart than a third of what they share, then
    the stretch from the first place to the end of the second repeats with their distance as its
    period, and neither side extends it. The tree of common prefixes is walked from its leaves
    up. Each node lists its places by position, with the word before them as their class. Where
    lists of one class meet there is no maximal pair. Elsewhere only neighbours are compared, as
    no place with the same words lies between two that are a smallest period apart.
    """
    order, common = common_prefixes(words, LEAST_WORDS - 1)
    runs: set[tuple[int, int, int]] = set()

    def join(depth: int, kids: list[Node]) -> Node:
        kids.sort(key=lambda kid: len(kid[0]))
        places, before = kids.pop()
        new = [place for kid, _ in kids for place in kid]
        if 8 * len(new) > len(places):
            places = sorted(places + new)
        else:
            for place in new:
                insort(places, place)
        if before is not None and all(other == before for _, other in kids):
            return places, before
        reach = depth // (LEAST_PERIODS - 1)
        for place in new:
            at = bisect_left(places, place)
            near = places[max(at - 1, 0) : at + 2]
            for first, second in zip(near, near[1:]):
                if second - first <= reach and words[first - 1] != words[second - 1] and words[first + depth] != words[second + depth]:
                    runs.add((first, second - first + depth, second - first))
        return places, None

    open_: list[tuple[int, list[Node]]] = []
    node: Node = ([], None)
    for place, before, depth in zip(order.tolist(), words[order - 1].tolist(), common.tolist()):
        while open_ and open_[-1][0] > depth:
            at, kids = open_.pop()
            node = join(at, [*kids, node])
        if depth and open_ and open_[-1][0] == depth:
            open_[-1][1].append(node)
        elif depth:
            open_.append((depth, [node]))
        node = ([place], before)
    while open_:
        at, kids = open_.pop()
        node = join(at, [*kids, node])
    return sorted(runs)


def _search(texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs of each text, and its words without the repetitions."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    words = np.zeros(ends[-1], np.int64)
    is_word = np.ones(len(words), bool)
    is_word[ends - 1] = False
    words[is_word] = [numbers.setdefault(w, len(numbers) + 1) for t in texts for w in t]
    words += np.repeat(np.arange(len(texts)), sizes + 1) * (len(numbers) + 1)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, length, period in periodic_runs(words):
        text = int(np.searchsorted(ends, start, side="right"))
        found[text].append((start - int(ends[text] - sizes[text] - 1), length, period))
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated) == 0
    return found, [
        b" ".join(compress(t, kept[end - len(t) - 1 : end - 1].tolist()) if f else t) for t, f, end in zip(texts, found, ends.tolist(), strict=True)
    ]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of each text, and keep only their first period.

    Words are what stands between ASCII white space. A run is a stretch of at least 6 words that
    holds its smallest period at least 4 times and that neither neighbour extends. Returns a row
    per input row: ``doc_id``, ``n_words``, ``runs`` (by start, then period, counted in words) and
    ``kept``, the words that no run repeats, joined by single spaces. A NULL or blank text has no
    words; an empty table gives an empty one; other columns of ``docs`` are not looked at.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size, texts = 0, 0, []
            for at, text in enumerate(batch.column(1).cast(pa.binary()), 1):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size < SEARCHED_WORDS and at < batch.num_rows:
                    continue
                found, kept = _search(texts)
                as_rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array([len(t) for t in texts], pa.int64()), pa.array(as_rows, _RUNS), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "kept"],
                )
                begin, size, texts = at, 0, []

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` its number of runs, the longest one (ties: the first, then the
    shortest period) with how often its period fits in thousandths, and digests of all runs and
    of the words that are kept."""
    longest = F.element_at(
        F.array_sort("runs", lambda a, b: F.coalesce(F.nullif(b["length"] - a["length"], F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"]).cast("int")), 1
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("longest", F.when(F.size("runs") > 0, longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("kept", 256).alias("collapsed_sha256"),
        )
    )
