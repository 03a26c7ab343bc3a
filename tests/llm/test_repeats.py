"""Removal of repeated passages, against a comparison of all windows."""

from __future__ import annotations

import random

from aulaflow.llm.repeats import without_repeats


def _expected(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first: dict[bytes, float] = {}
    for doc_id, text in texts:
        order = float("inf") if doc_id is None else doc_id
        for at in range(len(text) - window + 1):
            part = text[at:at + window]
            first[part] = min(first.get(part, order), order)
    out = []
    for doc_id, text in texts:
        order = float("inf") if doc_id is None else doc_id
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if first[text[at:at + window]] < order:
                gone[at:at + window] = b"\1" * window
        spans = [len(s) for s in bytes(gone).split(b"\0") if s]
        out.append((doc_id is None, doc_id or 0, len(text), len(spans), sum(spans),
                    bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out)


def _found(docs, **sizes) -> list[tuple]:
    return sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, len(r.removed),
                   sum(s.end - s.start for s in r.removed), bytes(r.kept))
                  for r in without_repeats(docs, **sizes).collect())


def _rows() -> list[tuple]:
    rng = random.Random(5)
    syllables = ["la", "ción", "que", "mo", "é", "stra", "un", " ", " ", ".\n"]

    def prose(n: int) -> str:
        return "".join(rng.choices(syllables, k=n))

    shared, notice = prose(60), "-" * 120
    texts = [prose(rng.randrange(5, 400)) for _ in range(40)]
    texts += [a[:90] + shared + b[20:] for a, b in zip(texts[:15], texts[15:30])]
    texts += [texts[3]] * 6 + [shared * 3, notice, notice[:70] + shared, "ab" * 90, "ba" * 40]
    texts += [texts[7][:-1], texts[8][1:], shared[:49], shared[:25] + "x" + shared[25:], "", None]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, "extra") for i, t in zip(ids, texts)] + [
        (None, texts[0], "no id"), (None, texts[0][:80], "no id"), (ids[5], texts[5], "repeated row"),
        (ids[5], texts[6], "repeated id")]


def test_every_repeated_window_goes(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block string")
    for sizes in ({}, {"block_bytes": 3000, "share_bytes": 2000}, {"window": 33, "block_bytes": 5000}):
        assert _found(docs, **sizes) == _expected(rows, sizes.get("window", 50)), sizes


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert _found(docs) == []
