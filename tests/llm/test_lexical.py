"""Ranked lexical search against scoring every document; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from aulaflow.llm.lexical import search_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = [(doc_id, Counter(_terms(text))) for doc_id, text, *_ in docs]
    terms = [(doc_id, c, sum(c.values())) for doc_id, c in terms if c]
    n_docs, n_terms = len(terms), sum(n for *_, n in terms)
    holders = Counter(t for _, c, _ in terms for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c, n in terms:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if t in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_best_documents_are_those_of_a_full_scan(spark):
    rng = random.Random(3)
    words = [w + x for w in ("The", "río", "ARCH", "7b", "ñu", "of") for x in ("", "s", "ing", "É", "9")]
    weights = [1 / (i + 1) for i in range(len(words))]

    def prose(n: int) -> str:
        return "".join(w + rng.choice([" ", "-", ".\n", "_", "\x7f"]) for w in rng.choices(words, weights, k=n))

    docs = [(i, prose(rng.choice([1, 4, 30, 300])), "x") for i in range(700)]
    docs += [(700, None, "x"), (701, "", "x"), (None, prose(40), "x"), (702, "the " * 30_000, "x"),
             (5, docs[6][1], "x")] + [(i, docs[9][1], "copy") for i in range(710, 760)]
    items = [(i, prose(rng.choice([1, 6, 40]))) for i in range(25)] + [
        (30, docs[9][1]), (31, "unseen words"), (32, ""), (33, None), (34, " ".join(words) * 3)]
    found = search_items(spark.createDataFrame(docs, "doc_id bigint, text string, length string"),
                         spark.createDataFrame(items, "item_id bigint, text string"), k=20, at_once=12)
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 20)


def test_more_terms_than_bits_in_a_word(spark):
    docs = [(i, " ".join(f"w{j}" for j in range(i % 7, 150, 1 + i % 5))) for i in range(600)]
    items = [(1, " ".join(f"w{j}" for j in range(0, 150)))]
    found = search_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                         spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id bigint, text string")
    assert search_items(docs, items).count() == 0
    assert search_items(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
