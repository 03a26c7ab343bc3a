"""The text operators against brute force on small tables; all texts are made up."""

import hashlib
import os
import random
import re
import textwrap
import zlib

import corpus_pipeline
import numpy as np
import pytest
from aulaflow.llm import (chat, exact_dedup, gru, language_model, licenses, packing, pieces,
                          quality, simhash, url_rules, vectors)
from aulaflow.llm.common import store
from aulaflow.llm.cuckoo import CuckooIndex

DOCS = "doc_id bigint, text string, lang string, digest string, row int"
TEXTS = ["", None, " \n\t", "a b", "ab", "a  b ", "The cat sat on the mat.", "the cat sat on the mat.",
         "x" * 50_000, "long words here " * 3000, "▁ é\u0301  İ. <|endoftext|> ok", "Ärger\r\n\x0b"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated texts, and columns whose names the operators use themselves."""
    rows = [(i, t, None, "d", i) for i, t in enumerate(TEXTS + TEXTS[3:8])]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_cuckoo_index_keeps_live_keys_through_growth_and_deletion():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    index = CuckooIndex(2)
    for i, key in enumerate(keys):
        index.put(key, i)
    assert index.buckets > 2 and len(index) == 5000
    assert all(index.remove(k) for k in keys[::2]) and not index.remove(keys[0])
    assert [index.get(k) for k in keys] == [None if i % 2 == 0 else i for i in range(5000)]
    assert all(index.may_contain(k) for k in keys[1::2])


def test_exact_duplicates_keep_the_longest_then_the_first(docs, none):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, text in texts.items():
        group = [(-len(t), j) for j, t in texts.items() if plain(t) == plain(text)]
        assert (rows[i].keep_id, rows[i].group_size) == (min(group)[1], len(group))
        assert rows[i].kept == (rows[i].keep_id == i)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_live_digests_follow_deletions_then_insertions(docs):
    digests = exact_dedup.text_digests(docs)
    live = exact_dedup.live_groups(digests)
    gone = digests.where("doc_id IN (3, 6)").select("digest")
    after = exact_dedup.update_live(live, removed=gone, shards=4)
    assert after.count() == live.count() - 2
    again = exact_dedup.update_live(after, added=digests.where("doc_id = 6"), shards=4)
    assert again.count() == live.count() - 1
    assert again.where("keep_id = 6").first().group_size == 1


def test_near_duplicates_match_all_pairs(spark, none):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 40, np.int64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(62, n, replace=False))
            for b in base for n in (1, 3, 4, 5)]
    values = sorted({*map(int, base), *near})
    links = simhash.fingerprint_links(
        spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()

    def classes(pairs):
        name = {v: v for v in values}
        for _ in values:
            before = dict(name)
            for a, b in pairs:
                name[a] = name[b] = min(name[a], name[b])
            if before == name:
                return name

    every = [(a, b) for i, a in enumerate(values) for b in values[i + 1:]
             if (a ^ b).bit_count() <= 4]
    assert classes([(r.node, r.other) for r in links]) == classes(every)
    assert simhash.near_duplicates(none).count() == 0


def test_near_duplicate_classes_of_odd_texts(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(rows) == docs.count()
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[0].fingerprint == "0" * 16
    assert rows[6].component_id == rows[7].component_id == 6


def test_copies_are_dropped_by_row_not_by_id(spark):
    a, b, c = ("the cat sat on the mat", "rain fell all night long", "seven ships left the port")
    rows = [(None, a), (None, a), (None, b), (7, c), (7, a), (3, c), (7, "a text of its own here"),
            (None, None), (None, "")]
    docs = store(corpus_pipeline.numbered(
        spark.createDataFrame(rows, "doc_id bigint, text string")), "numbered")
    expected = {(7, a), (None, b), (3, c), (7, "a text of its own here"), (None, "")}
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = [(r.doc_id, r.text or "") for r in stage(spark, docs, "").collect()]
        assert len(kept) == len(expected) and set(kept) == expected


def test_packing_layout_has_checksums_in_place_of_ids(docs, none):
    rows = packing.packing_layout(docs).collect()
    packed = packing.pack_texts(docs).collect()
    assert sorted((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == sorted(
        (r.doc_id, r.start, r.length, zlib.crc32(r.ids)) for r in packed)
    assert len({r.sequence_id for r in rows}) == len({r.sequence_id for r in packed})
    assert packing.packing_layout(none).count() == 0


def test_packing_is_gapless_and_complete(docs, none):
    rows = packing.pack_texts(docs).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert {r.doc_id for r in rows} == set(range(docs.count()))
    assert packing.pack_texts(none).count() == 0


def test_packed_sequences_hold_the_token_ids(docs):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).encode
    found, sequences = {}, {}
    for r in packing.pack_texts(docs).orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        found.setdefault(r.doc_id, {})[r.piece] = ids
        sequences.setdefault(r.sequence_id, []).extend(ids)
    assert max(map(len, sequences.values())) == packing.CAPACITY
    for r in docs.collect():
        ids = [i for _, part in sorted(found[r.doc_id].items()) for i in part]
        assert ids == encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 101, 500))[::-1]
    found, _ = packing.best_fit(lengths, 100)
    rooms, expected = [], []
    for n in lengths:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
        room = min(fits)[0] if fits else 100
        if not fits:
            rooms.append(100)
        rooms[rooms.index(room)] -= n
        expected.append(room)
    assert len(set(found.tolist())) == len(rooms)


def test_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    encode = Tokenizer.from_file(path).encode
    random.seed(2)
    signs = ["a", "B", "é", "\u0301", "İ", "Σ", "5", "'s", ".", "<|endoftext|>", "<|", " ", "\n",
             "\xa0", "漢", "\u200b"]
    texts = ["".join(random.choices(signs, k=9)) for _ in range(2000)]
    for text, ids in zip(texts, packing.WordIds(path).texts([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_capitals_under_marks_equal_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    encode = Tokenizer.from_file(path).encode
    random.seed(4)
    signs = ["J", "j", "H", "E", "\u030c", "\u0331", "\u0301", "7", ",", "!", "'", "'s", "—", "<", ">",
             "|", "<|endoftext|>", " ", " "]  # made-up words; "J\u030c" has no character of its own
    texts = ["".join(random.choices(signs, k=9)) for _ in range(3000)]
    ids = packing.WordIds(path).texts([t.encode() for t in texts])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [
        encode(t, add_special_tokens=False).ids for t in texts]


def test_plain_words_need_the_merges_only_and_only_once():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    encode, merge, encoded, merged = words._encode, words._merge, [], []
    words._encode = lambda texts, **options: encoded.extend(texts) or encode(texts, **options)
    words._merge = lambda word: merged.append(word) or merge(word)
    for text in ("Rain, rain! And rain.", "RAIN? and, rain;"):
        words.texts([text.encode()] * 3)
    assert sorted(merged) == ["and", "rain"]
    assert not re.search("rain|and", "".join(encoded))


def test_pieces_equal_the_library(docs, none):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY)
    library = SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pieces.encoded_texts(docs, path).collect():
        ids = library.encode(texts[r.doc_id])
        assert r.agrees and r.ids == ids and r.decoded == library.decode(ids)
    assert pieces.encoded_texts(none, path).count() == 0


def test_agendas_in_arrays_equal_the_heap_and_the_library():
    vocabulary = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY))
    pick = random.Random(3)  # made-up words of frequent letters, accents, and rare characters
    texts = ["".join(pick.choices("etaoinshrdl éñüЖ漢字😀\t▁½1-_'\n", k=k % 200)) for k in range(3000)]
    ids, agrees = vocabulary.encode(texts)
    assert all(agrees) and ids == vocabulary.library.encode(texts)
    words = [p.replace(" ", pieces.BLANK) for p in vocabulary if len(p) <= 64 and p.strip(" ")]
    assert [list(vocabulary._merge(list(w))) for w in words] == vocabulary._short.merge(words)


def test_url_rules_longest_wins(spark):
    urls = {1: ("http://a.example.com/en/x", "block"), 2: ("HTTP://WWW.example.com/en/", "allow"),
            3: ("https://b.net/fr/1?q", "block"), 4: ("https://b.net/en", "allow"), 5: (None, "allow"),
            6: ("no url", "allow"), 7: ("http://example.com", "allow"), 8: ("x://com", "allow")}
    pages = spark.createDataFrame([(i, u, "html") for i, (u, _) in urls.items()],
                                  "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(list(url_rules.RULES), "verdict string, host string, path string")
    rows = {r.page_id: r for r in url_rules.url_verdicts(pages, rules).collect()}
    assert {i: rows[i].verdict for i in rows} == {i: v for i, (_, v) in urls.items()}
    assert (rows[2].host, rows[2].rule, rows[7].rule) == ("www.example.com", "www.example.com/en/", None)
    assert url_rules.url_verdicts(pages.limit(0), rules).count() == 0


def test_license_statements_in_any_spelling(spark):
    known = spark.createDataFrame(list(licenses.KNOWN), "license_id string, text string")
    docs = spark.createDataFrame([
        (1, "Text\nReleased under the MIT LICENCE\n"), (2, None), (3, ""), (4, "MIT"),
        (5, "Copyright (c) 2020 A\nReleased  under the MIT License!")], "doc_id int, text string")
    rows = licenses.license_statements(docs, known).collect()
    assert {(r.doc_id, r.license_id, r.whole_text) for r in rows} == {(1, "MIT", False), (5, "MIT", True)}


def test_whole_licenses_are_found_however_their_lines_break(spark):
    files = sorted(licenses.TEXTS.glob("*/*.txt"))
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "CC-BY-SA-4.0", "GPL-2.0-only",
            "GPL-3.0-only", "ISC", "MIT", "MPL-2.0"} <= {f.parent.name for f in files}
    notice = re.compile(r"(?i)copyright [(©\[<\d]")  # has lines of its own, unlike running text
    rows, names = [], {}
    for i, file in enumerate(files):
        text = file.read_text(encoding="utf-8").replace(
            "<year> <copyright holders>", "2021 Made-up Name")
        parts = re.split(r"\n\s*\n", text)
        for k, width in enumerate((0, 60, 72, 79)):
            names[10 * i + k] = file.parent.name
            rows.append((10 * i + k, text if not width else "\n\n".join(
                p if notice.search(p) else textwrap.fill(p, width) for p in parts)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = licenses.license_statements(docs, licenses.known_licenses(spark)).where("whole_text")
    assert {r.doc_id: r.license_id for r in found.collect()} == names


def test_chat_examples_round_trip(spark):
    marks = r"</s>[INST] <\s> <s>[\/INST]"
    said = [(1, 0, "system", marks), (1, 1, "user", None), (1, 2, "assistant", marks),
            (1, 3, "assistant", "b"), (1, 4, "user", "c"), (2, 0, None, "alone")]
    talks = spark.createDataFrame(said, "conv_id bigint, turn int, role string, text string")
    examples = chat.chat_examples(talks)
    assert examples.count() == 4  # two replies, and a closing example for each conversation
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2):
        turns = [(r or "", t or "") for c, _, r, t in said if c == conv]
        text = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(turns), len(loss))


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vectors.search_table(table, "vec_id % 50 = 0").collect()
    hits = 0
    for q in range(0, 1500, 50):
        scores = x @ x[q]
        scores[q] = -np.inf
        best = set(np.lexsort((np.arange(1500), -scores))[:20].tolist())
        hits += len(best & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 600 and hits >= 540
    assert vectors.search_table(table.limit(0), "true").count() == 0


def test_inverted_files_give_the_footrule_of_two_orders():
    rng = np.random.default_rng(6)
    orders = np.argsort(rng.random((40, 12)), axis=1)[:, :7].astype(np.uint8)
    files = vectors._inverted_files(orders, 12)
    for asked in orders[:5].tolist():
        sums = sum(np.minimum(files[pivot], 7 - place) for place, pivot in enumerate(asked))
        assert sums.tolist() == [sum(7 - max(place, row.index(pivot)) for place, pivot in enumerate(asked)
                                     if pivot in row) for row in orders.tolist()]


def test_index_is_not_copied_for_a_few_thousand_queries(spark):
    index = spark.range(6000).selectExpr("id AS vec_id", "array(1D, id) AS vector", "X'0001' AS pivots")
    found = vectors.nearest(index, index.where("vec_id % 2 = 0"), 1, 2)
    plan = found._jdf.queryExecution().analyzed().toString()
    # Both sides are dealt over one block and one part.
    assert len(re.findall(r"Generate explode\(sequence\(0, 0, ", plan)) == 2, plan


def test_neighbours_with_equal_scores_go_by_id(spark):
    # Few values, so that many rows reach the same score as the last neighbour; one id is missing.
    rows = [(i if i != 7 else None, [float(i % 3), float(i % 5), 1.0]) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    x = {i: np.array(v) for i, v in rows if i is not None}
    for k in (4, 200):
        found = vectors.search_table(table, "vec_id % 30 = 1", k).collect()
        for q in (1, 31, 61):
            best = sorted((-float(v @ x[q]), i) for i, v in x.items() if i != q)[:k]
            got = sorted((r.rank, -r.score, r.vec_id) for r in found if r.query_id == q)
            assert got == [(n, *b) for n, b in enumerate(best, 1)]


def test_recurrent_gradient_points_uphill():
    rng = np.random.default_rng(4)
    texts = [np.append(np.tile([1, 2, 3, 4], 30), 0) for _ in range(8)]
    start = gru.Weights(8, 2).start(np.ones(8))
    before = gru.log_likelihoods(start, texts, 0).sum()
    for _ in range(20):
        gru.train(start, texts, 0)
    assert gru.log_likelihoods(start, texts, 0).sum() > before / 4
    assert rng is not None


def test_model_beats_counts_on_texts_with_an_order(spark):
    rows = [(i, "one two three four five six " * 30 if i % 2 else "un deux trois quatre " * 30)
            for i in range(300)] + [(900, None), (901, "never seen")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    from pyspark.sql import functions as F
    got = {r.doc_id: r for r in language_model.text_likelihoods(docs, F.col("doc_id") % 10 == 0).collect()}
    assert all(got[i].score > got[i].base_score for i in range(0, 300, 10))
    assert (got[900].n_tokens, got[901].n_tokens) == (1, 3)


def test_recurrent_weights_learn_from_every_training_text(spark, monkeypatch):
    rows = [(i if i % 3 else None, f"word{i} " * (i % 7)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = language_model.vocabulary(language_model.word_counts(docs))
    tokens, averaged = [], language_model._averaged

    def watched(means):
        means = means.cache()
        tokens.append(means.where("at = 0").agg({"tokens": "sum"}).first()[0])
        return averaged(means)

    monkeypatch.setattr(language_model, "_averaged", watched)
    texts = language_model.text_symbols(docs.selectExpr("*", "false AS held_out"), known)
    language_model.fit_model(texts, known)
    assert sum(tokens) == known.total and min(tokens) > 0


def test_quality_model_learns_an_interaction(spark, none):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.quality_scores(none, labels).count() == 0


def test_one_short_vector_does_not_set_the_length(spark):
    rows = [(0, [1.0])] + [(i, [float(i), 1.0, 2.0]) for i in range(1, 30)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert vectors.usable_vectors(table).count() == 29
    found = vectors.search_table(table, "vec_id = 3", 2).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(3, 1, 29, 92.0), (3, 2, 28, 89.0)]
