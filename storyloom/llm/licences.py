"""Finding licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "favour": "favor", "copyright holders": "copyright owner", "copyright holder": "copyright owner", "https": "http"}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Licence texts without their titles; longer ones are files in ``licence_texts``.
SHORT_TEXTS = {
    "MIT": _MIT,
    "ISC": f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_WARRANTY}",
    "0BSD": f"{_GRANT}.\n{_WARRANTY}",
}

_GNU = "GNU {} PUBLIC LICENSE\nVersion {}"

#: Titles under which a licence text is found; each text is known without a title too.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
    "Apache-2.0": ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache License\nVersion 2.0, January 2004"),
    "GPL-1.0-only": (_GNU.format("GENERAL", "1, February 1989"),),
    "GPL-2.0-only": (_GNU.format("GENERAL", "2, June 1991"),),
    "GPL-3.0-only": (_GNU.format("GENERAL", "3, 29 June 2007"),),
    "LGPL-2.0-only": (_GNU.format("LIBRARY GENERAL", "2, June 1991"),),
    "LGPL-2.1-only": (_GNU.format("LESSER GENERAL", "2.1, February 1999"),),
    "LGPL-3.0-only": (_GNU.format("LESSER GENERAL", "3, 29 June 2007"),),
    "MPL-1.1": ("Mozilla Public License\nVersion 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"),
    "CC0-1.0": ("Creative Commons Legal Code\nCC0 1.0 Universal", "CC0 1.0 Universal"),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "Unlicense": ("The Unlicense",),
}

#: Addresses of the Free Software Foundation in copies of its licences, the latest first.
FSF_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307", "675 Mass Ave, Cambridge, MA 02139")

#: Notices by which works name their licence, with SPDX names.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


#: Lines that state a work's own copyright: those that begin a paragraph with the word, and others
#: where a sign, a year or a placeholder follows it. A licence's wrapped text can begin a line with
#: "copyright notice" or "(c) You must".
_MARK = r"(?:\(c\)|©|\d{4}|[\[<{])"
STATEMENTS = (
    r"(?i)(?:\A|\n[^\p{L}\p{N}\n]*\n)[^\p{L}\p{N}\n]*copyright\b[^\n]*"
    rf"|(?m:^)[^\p{{L}}\p{{N}}\n(©]*(?:copyright[ \t:,]*{_MARK}|©|\(c\)[ \t]*(?:copyright\b|{_MARK}))[^\n]*"
    r"|(?m:^)[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*(?m:$)"
)

#: The clause in which BSD texts name the owner.
OWNER = r"(?i)(neither\W+the\W+name\W+of\W+)[^;]{1,200}?(\W+nor\W+the\W+names\W+of\W+)"


def canonical(text: Column) -> Column:
    """A text in lower case without punctuation, in one spelling."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def without_owner(text: Column) -> Column:
    """A text without the copyright statements and the owner's name that differ between works."""
    return F.regexp_replace(F.regexp_replace(text, STATEMENTS, "\n"), OWNER, "$1the copyright holder$2")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents are, or have as a line, a known licence text.

    ``known`` has the columns ``license`` and ``text``, the latter without the copyright statement of
    a single work; a document matches with or without its own. Returns ``doc_id``, ``line`` (0: the whole
    text, else the line's number), ``license`` and ``digest``, a row for every match. Texts are
    equal if their canonical forms are; NULL texts and those without a word match nothing.
    """
    digest = F.sha2(canonical(F.col("text")), 256)
    licences = known.where(F.length(canonical(F.col("text"))) > 0).select("license", digest.alias("digest")).distinct()
    text = F.col(text_col).cast("string")
    lines = F.split(text, "\n")
    bare = F.transform(F.array(without_owner(text)), lambda x: F.when(x != text, x).otherwise(""))
    whole = F.when(F.size(lines) > 1, F.concat(F.array(text), bare)).otherwise(F.array(F.lit(""), F.lit("")))
    parts = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.concat(whole, lines)).alias("part", "text"))
    line = F.greatest(F.col("part") - 1, F.lit(0)).alias("line")
    return parts.select("doc_id", line, digest.alias("digest")).join(licences, "digest").select("doc_id", "line", "license", "digest")


def licence_texts() -> dict[str, str]:
    """The full texts of common licences without their titles, by SPDX name."""
    files = resources.files(__package__).joinpath("licence_texts").iterdir()
    return SHORT_TEXTS | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}


def editions(text: str) -> Iterator[str]:
    """A licence text as copies have it: with other addresses, without numbers, without what follows the terms."""
    address = re.compile(r"\s+".join(map(re.escape, FSF_ADDRESSES[0].split())))
    for place in FSF_ADDRESSES if address.search(text) else FSF_ADDRESSES[:1]:
        moved = address.sub(place, text)
        terms, end, _ = moved.partition("END OF TERMS AND CONDITIONS")
        yield from (moved, terms + end, terms) if end else (moved,)
    if text.startswith("Redistribution"):
        yield re.sub(r"(?m)^\s*\d\.", "", text)


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence texts, with and without their titles, and notices."""
    texts = [(name, f"{title}\n\n{copy}") for name, text in licence_texts().items() for copy in editions(text) for title in ("", *TITLES[name])]
    return spark.createDataFrame([*texts, *NOTICES], "license string, text string")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known licence text or notice in ``documents``."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"), known_licences(spark))
