"""The language model, compared with one that keeps all counts in dictionaries."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from storyloom.llm.elias_fano import EliasFano
from storyloom.llm.language_model import PAIR_WEIGHT, TRIPLE_WEIGHT, document_scores, score_texts


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (1, 2**55), (5, 10), (900, 300), (900, 2**40), (5000, 2**20)])
def test_elias_fano_reads_and_finds_numbers(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top, n))
    for packed in (EliasFano(values), EliasFano(values).to_memory_map(), EliasFano.from_bytes(EliasFano(values).to_bytes())):
        assert packed.all().tolist() == values.tolist() == packed[np.arange(n)].tolist()
        asked = np.arange(0, values[-1] + 1, max(1, top // 1000)) if n else values
        assert packed.successor(asked).tolist() == np.searchsorted(values, asked).tolist()


def counted_scores(docs):
    texts = {i: (text or "").lower().split() + [None] for i, text, _ in docs}
    ones, twos, threes = Counter(), Counter(), Counter()
    for i, _, held_out in docs:
        words = texts[i]
        if not held_out:
            ones.update(words)
            twos.update(zip(words, words[1:]))
            threes.update(zip(words, words[1:], words[2:]))
    n, different = sum(ones.values()), len(ones)
    for i, words in texts.items():
        base = score = 0.0
        for at, word in enumerate(words):
            chance = (ones[word] + 1) / (n + different + 1)
            base += log10(chance)
            if at > 0:
                chance = (twos[words[at - 1], word] + PAIR_WEIGHT * chance) / (ones[words[at - 1]] + PAIR_WEIGHT)
            if at > 1:
                chance = (threes[words[at - 2], words[at - 1], word] + TRIPLE_WEIGHT * chance) / (twos[words[at - 2], words[at - 1]] + TRIPLE_WEIGHT)
            score += log10(chance)
        yield i, (len(words), sum(ones[w] > 0 for w in words), n, base, score)


def test_scores_equal_those_of_plain_counts(spark):
    draw = random.Random(2)
    texts = [None, "", "  ", "Only", "zz zz zz", *(" ".join(draw.choices("a B b é dd ee ff".split(), k=draw.randint(0, 60))) for _ in range(300))]
    docs = [(i, text, i % 5 == 4) for i, text in enumerate(texts)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, unseen boolean, row int").repartition(4)
    found = {r.doc_id: r for r in score_texts(table, F.col("unseen"), block_bytes=2000).collect()}
    assert len(found) == len(docs)
    for i, (n_tokens, n_known, n, base, score) in counted_scores(docs):
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (docs[i][2], n_tokens, n_known, n)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score, abs=1e-3 * n_tokens)


def test_tables_without_anything_to_learn(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema), F.lit(False)).count() == 0
    row = score_texts(spark.createDataFrame([(None, "a b")], schema), F.lit(True)).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.score) == (None, 3, 0, 0, 0.0)


def test_contexts_help_on_documents_that_were_held_out(spark, mid_dir):
    unseen = document_scores(spark, mid_dir).where("held_out")
    row = unseen.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert row[0] > row[1] + 0.3
