"""Operators that compare documents, against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import clean, deduplicate, redact
from roadstats.llm.decontamination import find_contamination
from roadstats.llm.masked_lm import Shape, score_documents, train
from roadstats.llm.near_duplicates import Scheme, near_duplicates
from roadstats.llm.packing import pack_documents, pack_histogram
from roadstats.llm.warc import resolve_revisits

SCHEMA = "doc_id long, text string, end string"


def _texts(seed: int, n: int = 60) -> list[str | None]:
    """Made-up documents: groups of near copies with more and more changes, and odd ones."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randint(0, 3000)}"
    out: list[str | None] = [None, "", "  ", "one", "ONE", "one two", "é"]
    while len(out) < n:
        base = [word() for _ in range(rng.choice([12, 60, 200]))]
        for changes in range(rng.randint(1, 8)):
            copy = base[:]
            for _ in range(changes * len(base) // 40):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    return out + out[-3:]


@pytest.mark.parametrize(("shingle", "block"), [(2, 512), (5, 512), (2, 3)])
def test_near_duplicates_equal_all_pairs(spark, shingle, block):
    texts = _texts(shingle)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle=shingle, scheme=Scheme(block=block)).collect()}
    assert found == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_deduplication_keeps_different_texts_whatever_their_ids(spark):
    text = lambda c: " ".join(f"{c}{i}" for i in range(30))
    docs = [(None, text("a"), "x"), (None, text("b"), "x"), (1, text("c"), "x"), (1, text("d"), "x"),
            (3, text("e"), "x"), (2, text("e"), "x"), (2, text("e"), "x"), (None, text("e"), "x"), (4, None, "x"), (4, None, "x")]
    kept = deduplicate(spark, spark.createDataFrame(docs, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(0, text("a")), (0, text("b")), (1, text("c")), (1, text("d")), (2, text("e")), (4, "")])


def test_stages_leave_columns_of_the_documents_alone(spark):
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(8))
    docs = spark.createDataFrame([(1, prose + "\nMenu", -7, "mine", 0)], "doc_id int, text string, n_words int, kept string, n_chars int")
    for stage in (clean, redact):
        docs = stage(spark, docs, "")
    assert docs.columns == ["doc_id", "text", "n_words", "kept", "n_chars"]
    assert [tuple(r) for r in docs.collect()] == [(1, prose, -7, "mine", len(prose))]


def test_contamination_equals_a_window_by_window_search(spark):
    rng = random.Random(4)
    items = [" ".join(f"w{rng.randint(0, 40)}" for _ in range(n)) for n in (30, 12, 10, 4, 1)] + [None, "", "?!"]
    texts: list[str | None] = [None, "", "w1"]
    for _ in range(60):
        words = [f"w{rng.randint(0, 60)}" for _ in range(50)]
        item = (rng.choice(items) or "").split()
        a = rng.randint(0, max(0, len(item) - 9))
        words[20:20] = item[a:a + rng.randint(5, 25)]
        texts.append("; ".join(words).upper())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, bench).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").lower().replace(";", " ").split() if w.isalnum()]
        hit, names = set(), set()
        for n, item in enumerate(items):
            own = [w for w in (item or "").split() if w.isalnum()]
            size = min(10, len(own))
            windows = {tuple(own[a:a + size]) for a in range(len(own) - size + 1)} if own else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a:a + size]) in windows:
                    hit |= set(range(a, a + size))
                    names.add(str(n))
        assert found[i] == (len(words), len(hit), sorted(names)), i


def test_packing_places_every_piece_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = _texts(9) + ["long " * 3000]
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = pack_documents(docs, path, size=128).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"]
        sequences[r.sequence_id].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert sum(r["length"] for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    assert pack_documents(docs.limit(0), path).count() == 0


def test_histogram_packing_wastes_little():
    counts = [(n, 50) for n in range(1, 1025)]
    slots = pack_histogram(counts, 1024)
    used = max(s.sequence + s.high - s.low for s in slots)
    assert sum(n * c for n, c in counts) / (1024 * used) > 0.99


def test_masked_likelihood_prefers_word_order_it_knows(spark):
    rng = random.Random(8)
    # Made-up sentences in which each word tells its neighbours.
    sentence = lambda: " ".join(f"{c}{rng.randint(0, 3)}{c}" for c in "abcdefgh")
    docs = spark.createDataFrame([(i, " ".join(sentence() for _ in range(30)), "x") for i in range(300)], SCHEMA)
    model = train(docs, shape=Shape(common=8, endings=24, batch=512), rounds=3)
    held = [" ".join(sentence() for _ in range(5)) for _ in range(20)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in held]
    rows = score_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(held + mixed + [None, " "])], SCHEMA), model).collect()
    score = {r.doc_id: r.mean_log_likelihood for r in rows}
    assert np.mean([score[i] > score[i + 20] for i in range(20)]) >= 0.95
    assert score[40] is None and score[41] is None


def test_masked_likelihood_knows_which_word_follows_among_hundreds(spark):
    rng = random.Random(3)
    after = rng.sample(range(400), 400)

    def text(n: int) -> list[str]:
        """A made-up text in which each word settles the next."""
        word, out = rng.randrange(400), []
        for _ in range(n):
            out.append(f"w{word}x")
            word = after[word] if rng.random() < 0.95 else rng.randrange(400)
        return out

    model = train(spark.createDataFrame([(i, " ".join(text(100)), "x") for i in range(400)], SCHEMA))
    held = [text(60) for _ in range(100)]
    mixed = [rng.sample(t, len(t)) for t in held]
    score, _ = model.score(pa.array([" ".join(t) for t in held + mixed]))
    assert np.mean(score[:100] > score[100:]) >= 0.95


def test_masked_likelihood_spells_words_that_are_not_common(spark):
    # Made-up words of a few syllables; the scrambled ones hold the same letters.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(5))
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(50)), "x") for i in range(40)], SCHEMA)
    model = train(docs, shape=Shape(common=5), rounds=1)
    new = [word() for _ in range(50)]
    scrambled = ["".join(sorted(w[:-1])) + w[-1] for w in new]
    score, n = model.score(pa.array([*new, *scrambled, "", None]))
    assert (score[:50] > score[50:100]).all() and list(n[-2:]) == [0, 0]
    # All words with one ending and letters together have no more than the whole.
    letters = np.exp(model.vocabulary.letters.reshape(-1, 256).astype(float)).sum(1)
    assert np.allclose(letters, 1, atol=1e-4) and np.isclose(model.vocabulary.share.sum(), 1, atol=1e-4)


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    # A made-up crawl of one page under several spellings.
    records = [
        (1, "response", "http://www.a.example/x", day(1), 200, {"ETag": '"1"', "Content-Length": "9", "Age": "1"}, "one"),
        (2, "response", "https://a.example:443/x#top", day(3), 200, {"ETag": '"2"'}, "two"),
        (3, "revisit", "http://a.example/x", day(2), 304, {"etag": 'W/"1"', "content-length": "0", "age": "5"}, None),
        (4, "revisit", "http://A.example/x", day(3), 304, {"ETag": '"1"'}, None),
        (5, "revisit", "http://a.example/x", day(3, 1), 304, {"ETag": '"1"'}, None),
        (6, "revisit", "http://a.example/x", day(9), 304, None, None),
        (7, "revisit", "http://a.example/y", day(9), 304, {}, None),
        (8, "revisit", None, None, 304, None, None),
    ]
    schema = "record_id long, record_type string, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(records, schema)).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "one"), 4: ("resolved", 1, "one"), 5: ("changed", None, None),
        6: ("unchecked", 2, "two"), 7: ("missing", None, None), 8: ("missing", None, None)}
    assert found[3].headers == {"etag": 'W/"1"', "content-length": "9", "age": "5"}
