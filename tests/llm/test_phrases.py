"""Phrase mining against a plain count of every phrase. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from feedpulse.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n string, l string"
PLAIN = {i: i + 32 for i in range(65, 91)} | {9: 32} | {ord(mark): 10 for mark in ".,;:!?\n\v\f\r"}


def all_counted(rows, least: int, longest: int, top: int) -> list[tuple]:
    by_lang = defaultdict(list)
    for lang, text in rows:
        by_lang[lang or "und"] += [[w for w in piece.split(" ") if w] for piece in (text or "").translate(PLAIN).split("\n")]
    found = []
    for lang, pieces in by_lang.items():
        n, f = sum(map(len, pieces)), Counter()
        for words in pieces:
            for size in range(1, longest + 1):
                f.update(zip(*[words[i:] for i in range(size)]))
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + size] for q, b in kept.items() for size in range(2, len(q)) for i in range(len(q) - size + 1) if b >= f[q[i : i + size]]}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    common = ["the", "of", "and", "to", "a", "in"]
    rare = [f"w{i}é" for i in range(60)]
    sets = [pick.sample(rare, pick.randint(2, 6)) for _ in range(25)]
    texts = []
    for i in range(400):
        words = []
        for _ in range(12):
            words += pick.choice(sets) if pick.random() < 0.5 else pick.choices(common, k=3)
            words.append(pick.choice(["", "", ".", ",", "\n", "\t"]))
        texts.append((("en", "de", None)[i % 3], " ".join(words).replace("the", "The", 1)))
    texts += [("en", None), ("en", ""), (None, " \n\t "), ("xx", "alone"), ("en", "ab " * 5000), texts[0], texts[0], ("en", "a;b\x00c d a;b\x00c d")]
    return texts


@pytest.mark.parametrize("least, top, wave", [(5, 30, 1), (5, 4, 4), (8, 1000, 16), (1, 10, 2)])
def test_the_best_phrases_equal_those_of_a_full_count(spark, rows, monkeypatch, least, top, wave):
    monkeypatch.setattr(phrases, "FIRST_WAVE", wave)
    docs = spark.createDataFrame([(i, lang, text, "p", "n", "l") for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(5)
    found = phrases.collocations(docs, least, 5, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == all_counted(rows, least, 5, top)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, total = 3_000_000_000_001, 70_000_000_000_000_003
    l, r = 5_000_000_000_003, 4_000_000_000_007
    pairs = spark.createDataFrame([("en", "x y", a, 1, 2, 1, 2)], phrases.COUNTED)
    words = spark.createDataFrame([("en", "", total), ("en", "x", l), ("en", "y", r)], "lang string, phrase string, n long")
    assert phrases.score(pairs, words, 5).first()["score"] == 1000 * a * total // (l * r)
