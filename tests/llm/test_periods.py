"""Periodic runs, compared with a search that tries every period at every place."""

import random

from storyloom.llm.periods import collapse_runs, run_report


def tried_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts(n):
    draw = random.Random(5)
    for _ in range(n):
        words = [str(draw.randint(1, 3)) for _ in range(draw.randint(0, 50))]
        for _ in range(draw.randint(0, 3)):
            part = [str(draw.randint(1, 4)) for _ in range(draw.randint(1, 8))]
            at = draw.randint(0, len(words))
            words[at:at] = (part * 7)[: draw.randint(len(part), 7 * len(part))]
        yield " ".join(words)


def test_runs_and_kept_words_equal_those_found_by_trying(spark):
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "é é é é é é é é é é é é", *made_up_texts(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(3)
    for row in collapse_runs(docs).collect():
        words = [w for w in (texts[row.doc_id] or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = tried_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.kept == " ".join(w for i, w in enumerate(words) if i not in again)
        assert row.n_words == len(words)


def test_report_picks_the_longest_run_and_takes_an_empty_table(spark):
    text = "a b a b a b a b x c c c c c c c c y d d d d d d d"
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 8, 2, 4000)
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_very_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "a " * 300_000)], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.kept == "a"
