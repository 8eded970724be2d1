"""Documents that share most of their word shingles, joined by signature trees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.blocks import BLOCK_BYTES, NO_ID, Block, expand, pack_blocks, read_blocks, squeeze
from storyloom.llm.components import components
from storyloom.llm.repeats import bucket_of, dealt, mixed, word_values, shared_names, word_bounds
from storyloom.session import materialize

#: Distinct sets that are compared in one task; larger clusters are split and compared part by part.
COMPARED_SETS = 2_048

#: One spare part is added for so many shingles in which similar sets may differ.
SPARE = 4

#: Documents in a leaf of a signature tree, and 64-bit words of a signature.
LEAF, SIGNATURE = 16, 16


class Sets:
    """The distinct shingles of a block's documents, sorted by document."""

    def __init__(self, block: Block, words: int):
        starts, ends = word_bounds(block)
        data = np.frombuffer(block.body, np.uint8)
        word = word_values(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        doc = np.searchsorted(block.ends, starts, side="right")
        count = np.bincount(doc, minlength=len(block.ids))
        value = word.copy()
        for i in range(1, words):
            # The last words of a text start no shingle, unless the whole text is shorter.
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15))
            value[:-i] += np.where(doc[i:] == doc[:-i], word[i:], np.uint64(0))
        place = np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
        whole = (place <= count[doc] - words) | ((count[doc] < words) & (place == 0))
        value, doc = value[whole], doc[whole]
        order = np.lexsort((value, doc))
        value, doc = value[order], doc[order]
        new = np.ones(len(doc), bool)
        new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
        self.values, self.docs = value[new], doc[new]
        self.sizes = np.bincount(self.docs, minlength=len(block.ids))
        self.ends = np.cumsum(self.sizes)

    def of(self, doc: int) -> np.ndarray:
        return self.values[self.ends[doc] - self.sizes[doc] : self.ends[doc]]


def levels(most: int, percent: int) -> np.ndarray:
    """Sizes at which levels start: sets of similar size lie on one level or on neighbouring ones."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array([*starts, starts[-1] * 100 // percent + 1, starts[-1] * 10_000 // percent**2 + 3])


class Parts(NamedTuple):
    """Parts of the sets of a block, each with its document and one of the two levels it is named for."""

    names: np.ndarray
    docs: np.ndarray
    side: np.ndarray
    strong: np.ndarray
    #: For each level and document, how many of its parts a similar set has at least.
    needed: np.ndarray


def named_parts(sets: Sets, percent: int) -> Parts:
    """Parts of each set by hash, named so that equal parts of sets of similar size have one name.

    Two sets of ``percent`` similarity differ in a limited number of shingles, each of which
    changes one part. As every set has more parts than that, some parts must be equal: one more
    than the ``spare`` ones. The fullest of these has ``spare`` others below it in both sets, so
    it is among the ``strong`` parts of both. Empty parts count as equal without being named.
    """
    starts = levels(int(sets.sizes.max(initial=0)), percent)
    own = np.searchsorted(starts, sets.sizes, side="right") - 1
    found = []
    for side, level in enumerate((own, own + 1)):
        differ = 2 * (starts[level + 1] - 1) * (100 - percent) // (100 + percent)
        spare = np.where(differ > 0, differ // SPARE + 1, 0)
        parts = np.where(sets.sizes > 0, differ + 1 + spare, 0)
        first = np.cumsum(parts) - parts
        doc = np.repeat(np.arange(len(parts)), parts)
        slot = first[sets.docs] + (sets.values % parts[sets.docs].astype(np.uint64)).astype(np.int64)
        held = np.bincount(slot, minlength=len(doc))
        content = np.zeros(len(doc), np.uint64)
        np.add.at(content, slot, mixed(sets.values))
        strong = np.zeros(len(doc), bool)
        strong[np.lexsort((held, doc))] = np.arange(len(doc)) - first[doc] >= spare[doc]
        sent = (held > 0) | strong
        place = (np.arange(len(doc)) - first[doc]).astype(np.uint64) + (level[doc].astype(np.uint64) << np.uint64(40))
        names = mixed(mixed(content + place * np.uint64(0x9E3779B97F4A7C15)))
        needed = spare + 1 - np.bincount(doc[~sent], minlength=len(parts))
        found.append((names[sent], doc[sent], np.full(int(sent.sum()), side), strong[sent], needed))
    *columns, needed = zip(*found, strict=True)
    return Parts(*[np.concatenate(c) for c in columns], np.stack(needed))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest index that it reaches by links of ``percent`` similarity.

    Sets ordered by size are the leaves of a tree. A node holds its sets' OR-combined signature
    and its range of sizes. Going down, a set stays only where its greatest possible overlap
    with the node suffices; what is already connected isn't compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    bits = np.zeros((len(sets), SIGNATURE), np.uint64)
    row = np.repeat(np.arange(len(sets)), sizes)
    np.bitwise_or.at(bits, (row, (flat >> np.uint64(6)).astype(np.int64) % SIGNATURE), np.uint64(1) << (flat & np.uint64(63)))
    root = np.arange(len(sets))

    def able(asked: np.ndarray, signature: np.ndarray, least: int, most: int) -> np.ndarray:
        size = sizes[asked]
        overlap = np.minimum(size - np.bitwise_count(bits[asked] & ~signature).sum(axis=1, dtype=np.int64), most)
        return asked[(100 + percent) * overlap >= percent * (size + least)]

    def descend(asked: np.ndarray, low: int, high: int) -> None:
        asked = asked[asked > low]
        if len(asked):
            asked = able(asked, np.bitwise_or.reduce(bits[low:high]), sizes[low], sizes[high - 1])
        if not len(asked) or ((root[low:high] == root[low]).all() and (root[asked] == root[low]).all()):
            return
        if high - low > LEAF:
            middle = (low + high) // 2
            descend(asked, low, middle)
            descend(asked, middle, high)
            return
        for one in range(low, high):
            for other in able(asked[(asked > one) & (root[asked] != root[one])], bits[one], sizes[one], sizes[one]).tolist():
                if root[one] != root[other]:
                    shared = len(np.intersect1d(sets[order[one]], sets[order[other]], assume_unique=True))
                    if 100 * shared >= percent * (sizes[one] + sizes[other] - shared):
                        root[root == root[other]] = root[one]

    descend(np.arange(len(sets)), 0, len(sets))
    least = np.full(len(sets), len(sets))
    np.minimum.at(least, root, order)
    out = np.empty(len(sets), np.int64)
    out[order] = least[root]
    return out


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space after lower-casing A-Z; a text with fewer words is one
    shingle. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    such links. Documents without words or id link with nothing.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = docs.select(F.col(id_col).alias("id"), F.translate(F.col(text_col).cast("string"), upper, upper.lower()).alias("text"))
    blocks = pack_blocks(lower, "id", "text", words=True, block_bytes=block_bytes)
    shared = shared_names(blocks, lambda b: np.unique(named_parts(Sets(b, words), percent).names), buckets)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row in read_blocks(batch):
                met = np.concatenate([np.zeros(0, np.uint32), *[np.frombuffer(x, np.uint32) for x in batch.column(5)[row].as_py() or []]])
                yield _described(block, Sets(block, words), met, percent)

    kinds = "doc_id long, n_shingles long, first long, digest binary, names binary, words binary"
    found = materialize(blocks.join(shared, "block", "left").mapInArrow(describe, kinds))[0]
    leaders = found.where("digest is not null").groupBy("digest").agg(F.min("first").alias("leader"))
    near = _clusters(found.where("names is not null").select("doc_id", "names"), buckets)
    clusters = near.groupBy("root").count().withColumn("parts", F.ceil((F.col("count") + 1) / COMPARED_SETS).cast("int"))
    placed = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct()).join(clusters, "root")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    units = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    placed = placed.select(F.col("node").alias("doc_id"), "root", F.explode(units).alias("unit")).select("doc_id", "root", "unit.*")
    sets = found.where("words is not null").select("doc_id", "words").join(placed, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        groups: dict[tuple, list[tuple[int, bytes]]] = {}
        for root, i, j, doc, text in zip(*[table[c].to_pylist() for c in ("root", "i", "j", "doc_id", "words")], strict=True):
            groups.setdefault((root, i, j), []).append((doc, text))
        a, b = [], []
        for ids, sets in _sets_of([sorted(g) for g in groups.values() if len(g) > 1], words, block_bytes):
            reached = linked_sets(sets, percent)
            for i in np.flatnonzero(reached != np.arange(len(reached))).tolist():
                a.append(ids[i])
                b.append(ids[reached[i]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    bucket = F.pmod(F.xxhash64("root", "i", "j"), F.lit(buckets)).alias("bucket")
    links = sets.select("*", bucket).groupBy("bucket").applyInArrow(compare, "a long, b long")
    linked = components(links)
    leaders = leaders.join(linked, leaders.leader == linked.node, "left").select("digest", F.coalesce("root", "leader").alias("component"))
    # Copies look up the first of their block, and only these their digest: no digest has many rows.
    firsts = found.where("doc_id = first").select("first", "digest").distinct().join(leaders, "digest").select("first", "component")
    return found.select("doc_id", "n_shingles", "first").join(firsts, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _described(block: Block, sets: Sets, met: np.ndarray, percent: int) -> pa.RecordBatch:
    """Every document's size and digest; of those that may have links, one of each distinct set
    with its words and the names by which it may find others. Compressed words take about a third
    of the space of their shingles' hashes, and they move several times."""
    names, docs, side, strong, needed = named_parts(sets, percent)
    order = np.argsort(names, kind="stable")
    again = names[order][1:] == names[order][:-1]
    chosen = np.isin(names.astype(np.uint32), met)
    chosen[order[1:][again]] = chosen[order[:-1][again]] = True
    # A set with fewer parts met elsewhere than any similar set would share has no links.
    count = np.zeros(needed.shape, np.int64)
    np.add.at(count, (side[chosen], docs[chosen]), 1)
    chosen &= strong & (count >= needed)[side, docs]
    may_link = {d: names[chosen][i] for d, i in dealt(docs[chosen])}
    digests, sent, texts, firsts, leader = [], [], [], [], {}
    for doc, number in enumerate(block.ids.tolist()):
        values = sets.of(doc)
        digest = hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) and number != NO_ID else None
        first = digest is not None and doc in may_link and digest not in leader
        firsts.append(leader.setdefault(digest, number) if digest else None)
        digests.append(digest)
        sent.append(may_link[doc].tobytes() if first else None)
        texts.append(squeeze(block.body[block.ends[doc] - block.sizes[doc] : block.ends[doc]]) if first else None)
    ids = pa.array(block.ids, pa.int64(), mask=block.ids == NO_ID)
    binary = [pa.array(x, pa.binary()) for x in (digests, sent, texts)]
    return pa.RecordBatch.from_arrays([ids, pa.array(sets.sizes.astype(np.int64)), pa.array(firsts, pa.int64()), *binary], ["doc_id", "n_shingles", "first", "digest", "names", "words"])


def _sets_of(groups: list[list[tuple[int, bytes]]], words: int, block_bytes: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The ids and shingles of each group of documents, given with their compressed words.

    Groups are read together until they have ``block_bytes`` of text, as most are small.
    """
    begin = size = 0
    texts: list[bytes] = []
    for end, group in enumerate(groups, 1):
        texts += [expand(text) for _, text in group]
        size += sum(map(len, texts[-len(group) :]))
        if size < block_bytes and end < len(groups):
            continue
        sizes = np.array([len(text) for text in texts])
        sets, at = Sets(Block(0, np.arange(len(texts)), sizes, np.cumsum(sizes), b"".join(texts), b""), words), 0
        for one in groups[begin:end]:
            yield [doc for doc, _ in one], [sets.of(at + i) for i in range(len(one))]
            at += len(one)
        begin, size, texts = end, 0, []


def _clusters(named: DataFrame, buckets: int) -> DataFrame:
    """Documents that reach each other by common names, as (node, root)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(1)]
            names = np.concatenate([np.zeros(0, np.uint64), *held])
            docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in held])
            # Of a name's documents in this task, all are linked here and the smallest goes on.
            order = np.lexsort((docs, names))
            names, docs = names[order], docs[order]
            new = np.concatenate([[True], names[1:] != names[:-1]])[: len(names)]
            first = docs[new][np.cumsum(new) - 1]
            pairs = np.unique(np.stack([docs, first], axis=1)[~new], axis=0)
            names, docs = names[new], docs[new]
            parts = list(dealt(bucket_of(names, buckets)))
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([b for b, _ in parts] + [0] * bool(len(pairs)), pa.int32()),
                    "names": pa.array([names[p].tobytes() for _, p in parts] + [b""] * bool(len(pairs)), pa.binary()),
                    "docs": pa.array([docs[p].tobytes() for _, p in parts] + [pairs.tobytes()] * bool(len(pairs)), pa.binary()),
                }
            )

    def meet(table: pa.Table) -> pa.Table:
        names, docs, pairs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
        for name, doc in zip(table["names"].to_pylist(), table["docs"].to_pylist(), strict=True):
            if name:
                names.append(np.frombuffer(name, np.uint64))
                docs.append(np.frombuffer(doc, np.int64))
            else:
                pairs.append(np.frombuffer(doc, np.int64).reshape(-1, 2))
        name, doc = np.concatenate(names), np.concatenate(docs)
        order = np.lexsort((doc, name))
        name, doc = name[order], doc[order]
        new = np.concatenate([[True], name[1:] != name[:-1]])[: len(name)]
        first = doc[new][np.cumsum(new) - 1]
        found = np.unique(np.concatenate([*pairs, np.stack([doc, first], axis=1)[~new]]), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    sent = named.mapInArrow(send, "bucket int, names binary, docs binary")
    return components(sent.groupBy("bucket").applyInArrow(meet, "a long, b long"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies to which each document of ``documents`` belongs."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
