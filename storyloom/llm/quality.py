"""Quality rules: how far a document's characters and common words are from its language's."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.llm.columns import column
from storyloom.session import materialize

#: Classes of ASCII characters other than letters; letters and all other characters are one more.
WHITE_SPACE, SYMBOLS, DIGITS = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]+", r"[0-9]+"
_NOT_LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Words of each language that are compared one by one, and common words in all, of which the
#: others are compared together: a text of another language lacks them. Then languages with a
#: reference of their own; the rest are compared with all documents together.
TOP_WORDS = 8
COMMON_WORDS = 512
MOST_LANGUAGES = 100

#: Words that the search for common words keeps count of; it can miss a word only if it makes up
#: less than about one in this many of its language's words.
TRACKED_WORDS = 10_000

#: A document is rejected beyond these Jensen-Shannon distances (0: alike, 1: nothing in common).
#: Histograms of fewer than this many words say too little and reject nothing.
MOST_CHAR_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.3
#: The limit for texts compared with all languages together, which are further from the mixture.
MOST_MIXED_WORD_DISTANCE = 0.45
LEAST_WORDS = 50

#: What is found out about each document.
JUDGED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance", "word_distance", "kept")


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``words`` and counts of words and characters to ``docs``; a NULL text has none."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    without = lambda pattern: F.char_length("_rest") - F.char_length(F.regexp_replace("_rest", pattern, ""))
    rest = docs.withColumns({"_rest": F.regexp_replace(text, _NOT_LETTERS, ""), "_n_chars": F.char_length(text), "words": F.array_remove(F.split(text, WHITE_SPACE), "")})
    counted = rest.withColumns({"_spaces": without(WHITE_SPACE), "_symbols": without(SYMBOLS), "_digits": without(DIGITS), "_letters": F.col("_n_chars") - F.char_length("_rest")})
    other = F.col("_n_chars") - F.col("_letters") - F.col("_spaces") - F.col("_symbols") - F.col("_digits")
    return counted.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": (F.col("_n_chars") - F.col("_spaces")).cast("long"),
            "n_symbols": F.col("_symbols").cast("long"),
            "char_classes": F.array(*[F.col(c).cast("double") for c in ("_letters", "_spaces", "_symbols", "_digits")], other.cast("double")),
        }
    ).drop("_rest", "_n_chars", "_spaces", "_symbols", "_digits", "_letters")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\n\x0b\f\r"))) > 0)
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long")


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in 3-word windows that ``words`` holds twice or more.

    Each window is one number: its hash above, its place in the lowest bits. Sorting brings equal
    windows together; the places of repeated ones then give the words they cover.
    """
    bits = F.length(F.bin(F.size("words")))
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    placed = F.transform("words", lambda w, i: F.call_function("shiftleft", window(w, i), F.col("_bits")).bitwiseOR(i.cast("long")))
    hash_at = lambda x: F.call_function("shiftrightunsigned", x, F.col("_bits"))
    beside = lambda x, i: hash_at(x).eqNullSafe(hash_at(F.get("_windows", i)))
    alike = lambda x, i: beside(x, i - 1) | beside(x, i + 1)
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)
    return (
        docs.withColumn("_bits", bits)
        .withColumn("_windows", F.sort_array(F.slice(placed, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))))
        .withColumn("_places", F.sort_array(F.transform(F.filter("_windows", alike), place)))
        .withColumn(
            "n_repeat_words",
            F.aggregate(F.transform("_places", lambda p, i: F.least(F.coalesce(F.get("_places", i + 1) - p, F.lit(3)), F.lit(3))), F.lit(0).cast("long"), lambda a, b: a + b),
        )
        .drop("_bits", "_windows", "_places")
    )


def shares(counts: Column) -> Column:
    return F.transform(F.array(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)), lambda total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0))))[0]


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def word_histogram(words: Column, top: Column, n_common: Column) -> Column:
    """How often each top word occurs, then the other common words together, last all the rest."""
    counts = F.transform(top, lambda c: (F.size(words) - F.size(F.array_remove(words, c))).cast("double"))
    rest = lambda c: F.aggregate(c, F.size(words).cast("double"), lambda a, b: a - b)
    return F.transform(F.array(counts), lambda c: F.concat(c, F.array(n_common.cast("double"), rest(c) - n_common)))[0]


def language_references(counted: DataFrame, lang_col: str) -> dict[str | None, tuple[list[str], list[float], list[float], list[str]]]:
    """Per language, its top words, the shares of :func:`word_histogram` and of character classes, and the other common words.

    All documents count. The key None stands for all languages together,
    which have top words only. At most
    ``MOST_LANGUAGES`` small rows come to the driver.
    """
    lang = F.col(lang_col).cast("string").alias("lang")
    sums = F.array(*[F.sum(F.col("char_classes")[i]) for i in range(5)])
    classes, _ = materialize(counted.groupBy(lang).agg(F.sum("n_words").alias("n"), sums.alias("classes")))
    total = classes.agg(F.sum("n"), F.array(*[F.sum(F.col("classes")[i]) for i in range(5)])).first()
    largest = classes.where("lang is not null and n > 0").orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    named = F.when(lang.isin([r.lang for r in largest]), lang).alias("lang")
    words = counted.select(named, F.explode("words").alias("word")).groupBy("lang")
    top = {r.lang: {x["item"]: x["count"] for x in r.top} for r in words.agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top")).collect()}
    everywhere = Counter()
    for found in top.values():
        everywhere.update(found)

    def reference(found: dict[str, int], n: int, classes: list[float], most: int) -> tuple[list[str], list[float], list[float], list[str]]:
        common = sorted(found, key=lambda w: (-found[w], w))[:most]
        top, others = common[:TOP_WORDS], common[TOP_WORDS:]
        part = [*[found[w] / n for w in top], sum(found[w] for w in others) / n]
        return top, [*part, max(0.0, 1 - sum(part))], [c / max(sum(classes), 1) for c in classes], others

    out = {r.lang: reference(top[r.lang], r.n, r.classes, COMMON_WORDS) for r in largest}
    return out | {None: reference(everywhere, total[0] or 1, [c or 0.0 for c in total[1]], TOP_WORDS)}


def _judged(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """The columns of ``docs`` under the names of :func:`_kept_name`, and the struct ``found``."""
    named = [column(c).alias(_kept_name(i)) for i, c in enumerate(docs.columns)]
    counted = text_counts(docs.select(*named, column(text_col).cast("string").alias("text"), column(lang_col).cast("string").alias("lang")))
    references = language_references(counted, "lang")
    is_lang = {lang: F.col("lang") == lang for lang in references if lang is not None}
    pick = lambda i, kind: F.coalesce(*[F.when(same, _literal(references[lang][i], kind)) for lang, same in is_lang.items()], _literal(references[None][i], kind))
    n_common = F.coalesce(*[F.when(same, F.size(F.filter("words", lambda w: w.isin(references[lang][3])))) for lang, same in is_lang.items()], F.lit(0))
    most_distance = F.coalesce(*[F.when(same, MOST_WORD_DISTANCE) for same in is_lang.values()], F.lit(MOST_MIXED_WORD_DISTANCE))
    judged = with_repeated_words(counted).withColumn("n_dup_lines", duplicate_lines(F.col("text")))
    judged = judged.withColumn("_n_common", n_common).withColumn("_common", word_histogram(F.col("words"), pick(0, "string"), F.col("_n_common"))).withColumns(
        {
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "char_distance": js_distance(shares(F.col("char_classes")), pick(2, "double")),
            "word_distance": js_distance(shares(F.col("_common")), pick(1, "double")),
        }
    )
    far = (F.col("n_words") >= LEAST_WORDS) & ((F.col("char_distance") > MOST_CHAR_DISTANCE) | (F.col("word_distance") > most_distance))
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~far)
    # A filter on plain columns would move below them and work them out again for each use; it
    # can't pass a generator whose output it reads.
    found = F.explode(F.array(F.struct(*JUDGED))).alias("found")
    return judged.select(*[_kept_name(i) for i in range(len(named))], found)


def _kept_name(i: int) -> str:
    return f"_column_{i}"


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the counts of each text, its distances from its language and ``kept`` to ``docs``.

    A document fails the base rules (``base_failed``) with under 50 words or if over half of its
    words repeat. Of the others, those are rejected whose histogram of character classes or of
    common words is too far from that of their language. A document of no language or of a
    rare one is compared with all documents. Of equal columns, those added here replace the old.
    An empty table gives no rows.
    """
    own = [F.col(_kept_name(i)).alias(c) for i, c in enumerate(docs.columns) if c not in JUDGED]
    return _judged(docs, text_col, lang_col).select(*own, "found.*")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their own columns."""
    own = [F.col(_kept_name(i)).alias(c) for i, c in enumerate(docs.columns)]
    return _judged(docs, text_col, lang_col).where("found.kept").select(own)


def _literal(values: list, kind: str) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of ``documents`` are kept, with the counts behind it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge_quality(docs).select(*columns, "char_distance", "word_distance")
