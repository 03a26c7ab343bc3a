"""Licence statements in documents, found by canonical digest.

A text is brought into a canonical form: lower case, one spelling for words that
are spelt in several ways, no copyright lines, and only letters and digits left,
one blank between words.  Its SHA-256 digest then meets the digests of known
licence texts in an equality join.  Whole documents are looked up, and every line
of theirs, since documents often carry a licence as one line among others.

The known texts are the files ``license_texts/<SPDX identifier>/*.txt``, whole licences
and their usual notices, and the one-line statements in ``KNOWN``.

Defined results: null and empty texts, and texts that are copyright lines alone,
match nothing; a document that carries several licences, or the same one several
times, has one row per licence with the number of places; documents without a
licence have no row; repeated ids are counted together.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaflow.llm.common import read

# Spellings that count as the same word: variant, canonical form.
SPELLINGS = (
    ("analyse", "analyze"), ("artefact", "artifact"), ("authorisation", "authorization"),
    ("authorised", "authorized"), ("colour", "color"), ("favour", "favor"),
    ("fulfil", "fulfill"), ("judgement", "judgment"), ("labelled", "labeled"),
    ("licence", "license"), ("licenced", "licensed"), ("licences", "licenses"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"), ("per cent", "percent"), ("recognised", "recognized"),
    ("sub license", "sublicense"), ("whilst", "while"), ("wilful", "willful"),
)

# Known one-line statements: SPDX identifier, text.
KNOWN = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("ISC", "SPDX-License-Identifier: ISC"),
)

TEXTS = files("aulaflow.llm") / "license_texts"  # also where the package is a zip file
# Other titles than the first line of the licence's text.
TITLES = {
    "MIT": ("The MIT License", "The MIT License (MIT)"),
    "BSD-2-Clause": ("The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
    "ISC": ("The ISC License",),
}
_END = "END OF TERMS AND CONDITIONS"

# Lines that name a copyright's holder, not those of running text that a line break lets
# begin with the same word or with an item (c).
_HOLDER = (
    r"(?im)^[^\p{L}\p{N}\n]*(?:(?!(?-i:copyright the\b))copyright(?![^\p{L}\p{N}\n]*(?:able|also|and|"
    r"are|disclaimer|doctrine|ed|holder|if|including|interest|law|license|like|line|more|notice|on|or|"
    r"owner|ownership|patent|permission|resulting|statement|then|those|treaty)s?\b)"
    r"|\(c\)(?! *(?:you|under|(?-i:the))\b)|©|all rights reserved[^\p{L}\p{N}\n]*$)[^\n]*$")


def _variants(license_id: str, text: str) -> set[str]:
    """A licence as it is usually copied: with another title or none, without the advice
    that follows its terms, with plain list marks, and with older web addresses."""
    found = {text}
    if license_id in TITLES:
        body = text.split("\n", 1)[1]
        found |= {body, *(f"{title}\n{body}" for title in TITLES[license_id])}
        found |= {re.sub(r"(?m)^ *\d\. ", "", t) for t in found}
    if _END in text:
        terms = text.split(_END)[0]
        found |= {terms, terms + _END}
    return found | {t.replace("https://", "http://") for t in found}


def known_licenses(spark: SparkSession) -> DataFrame:
    """license_id and text of every known licence, notice and statement."""
    rows = list(KNOWN)
    texts = [(folder.name, file.name, file.read_text(encoding="utf-8")) for folder in TEXTS.iterdir()
             if folder.is_dir() for file in folder.iterdir() if file.name.endswith(".txt")]
    if not texts:
        raise FileNotFoundError("the package lacks its licence texts")
    for name, _, text in sorted(texts):
        rows += [(name, t) for t in sorted(_variants(name, text))]
    return spark.createDataFrame(rows, "license_id string, text string")


def _spelt(text: Column, spellings: list[tuple[str, str]]) -> Column:
    """One spelling for each word; most texts hold no variant and skip the rest."""
    one = text
    for variant, word in spellings:
        one = F.regexp_replace(one, rf"\b{variant}\b", word)
    variants = "|".join(v for v, _ in spellings)
    return F.when(text.rlike(rf"\b(?:{variants})\b"), one).otherwise(text)


def canonical(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the lines of ``text`` and the ``whole`` of it, in the form in which licence
    texts are compared.  Each text is brought into it once, with its line breaks; only
    variants of two words can then still lie across a break."""
    plain = F.lower(F.regexp_replace("text", _HOLDER, " "))
    plain = texts.select(key, F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ").alias("plain"))
    spelt = plain.select(key, _spelt(F.col("plain"), list(SPELLINGS)).alias("plain"))
    lines = spelt.select(key, F.filter(
        F.transform(F.split("plain", "\n"), lambda x: F.trim(x)), lambda x: x != "").alias("lines"))
    joined = lines.select(key, "lines", F.array_join("lines", " ").alias("whole"))
    pairs = [(v, w) for v, w in SPELLINGS if " " in v]
    split = F.lit(False)
    for variant, _ in pairs:
        split |= F.contains("whole", F.lit(variant))
    return joined.select(key, "lines", F.when(split, _spelt(F.col("whole"), pairs))
                         .otherwise(F.col("whole")).alias("whole"))


def license_statements(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document and licence: whether the whole text is the licence,
    and how many of its lines are.  ``known``: license_id, text."""
    listed = canonical(known, "license_id").where("whole != ''").groupBy(
        F.sha2("whole", 256).alias("digest")).agg(F.min("license_id").alias("license_id"))
    parts = canonical(docs, "doc_id").select("doc_id", F.explode(F.array_append(
        F.transform("lines", lambda x: F.struct(F.sha2(x, 256).alias("digest"),
                                                F.lit(False).alias("whole"))),
        F.struct(F.sha2("whole", 256).alias("digest"), F.lit(True).alias("whole")))).alias("p"))
    found = parts.select("doc_id", "p.whole", "p.digest").join(listed, "digest")
    return found.groupBy("doc_id", "license_id").agg(
        F.max("whole").alias("whole_text"),
        F.count_if(~F.col("whole")).alias("n_lines"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licences stated in ``documents``."""
    return license_statements(read(spark, sf_dir, "documents"), known_licenses(spark))
