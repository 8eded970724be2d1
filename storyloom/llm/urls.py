"""Allow and block rules for URLs, matched all at once by a bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.session import ship_package

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A host, which stands for its subdomains too, and the start of a path, as ``host/path``."""

    pattern: str
    verdict: str


RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)

#: The verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"


class Automaton:
    """Simulates many wildcard patterns in the bits of a few machine words.

    ``*`` stands for any characters but ``/`` and ``**`` for any at all; other characters stand
    for themselves. Each pattern has a bit for its start and one for every character. Reading a
    character moves all bits one place on where it fits (``steps``) and keeps those at a
    wildcard that admits it (``stays``).
    """

    def __init__(self, patterns: Sequence[str]):
        states: list[tuple[int, set[int]]] = []
        starts, finals = [], []
        for pattern in patterns:
            starts.append(len(states))
            states.append((-1, set()))
            data = pattern.encode()
            while data:
                if data[:1] == b"*":
                    wide = data[:2] == b"**"
                    states[-1][1].update(set(range(256)) - (set() if wide else {ord("/")}))
                    data = data[2 if wide else 1 :]
                else:
                    states.append((data[0], set()))
                    data = data[1:]
            finals.append(len(states) - 1)
        self.words = len(states) // 64 + 1
        self.steps, self.stays = np.zeros((256, self.words), np.uint64), np.zeros((256, self.words), np.uint64)
        for i, (char, loops) in enumerate(states):
            bit = np.uint64(1 << i % 64)
            if char >= 0:
                self.steps[char, i // 64] |= bit
            for c in loops:
                self.stays[c, i // 64] |= bit
        self.start = np.zeros(self.words, np.uint64)
        for i in starts:
            self.start[i // 64] |= np.uint64(1 << i % 64)
        self.finals = np.array(finals, np.int64)

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Whether each text (row) fits each pattern (column) as a whole."""
        data = [t.encode() for t in texts]
        sizes = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-sizes, kind="stable")
        chars, begins = np.frombuffer(b"".join(data), np.uint8), (np.cumsum(sizes) - sizes)[order]
        reading = np.searchsorted(-sizes[order], -np.arange(max(sizes, default=0)), side="left")
        active = np.tile(self.start, (len(data), 1))
        for at, n in enumerate(reading.tolist()):
            char, now = chars[begins[:n] + at], active[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:n] = moved & self.steps[char] | now & self.stays[char]
        out = np.empty((len(data), len(self.finals)), bool)
        out[order] = active[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64) & np.uint64(1) > 0
        return out


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = DEFAULT_VERDICT, url_col: str = "url") -> DataFrame:
    """Add the columns ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    Of the rules that fit a URL, the longest decides; ``rule`` is NULL where none fits, and
    ``default`` is then the verdict. A NULL or malformed URL has an empty host and fits no rule.
    Columns of these names that ``pages`` already has are replaced.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r.pattern))
    automaton = Automaton([f"*.{r.pattern}**" for r in ranked])

    @F.pandas_udf("int")
    def longest(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in urls:
            fits = automaton.match(batch.tolist())
            yield pd.Series(np.where(fits.any(axis=1), fits.argmax(axis=1), -1))

    choices = lambda values: F.array(*[F.lit(v) for v in values])
    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    chosen = parts.withColumn("rule", longest(F.concat(F.lit("."), "host", "path")))
    return chosen.withColumns(
        {
            "verdict": F.coalesce(F.get(choices([r.verdict for r in ranked]), F.col("rule")), F.lit(default)),
            "rule": F.get(choices([r.pattern for r in ranked]), F.col("rule")),
        }
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which URLs of ``pages`` may be used, and by which rule."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
