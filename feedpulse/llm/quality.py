"""Quality rules: plain counts, and the distance from how a language is normally written.

Each language has two reference distributions, taken from all its documents:
the kinds of characters, and its most common words. A text is kept if one
language's references are near enough to its own distributions by
Jensen-Shannon distance. Short texts are too noisy for that, so each
comparison has a least length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.text import Memo, text_function, text_runs

SPACES = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
EDGES = re.compile(r"^\W+|\W+$")

#: Kinds of characters, first told by UTF-8 byte; what follows a character's first byte has no kind.
KINDS = ("lower-case", "upper-case", "other letters", "digits", "white space", "punctuation", "symbols")
COMMON_WORDS = 50

#: Distinct words of a language that a task holds at once.
WORDS_AT_ONCE = 200_000


def kinds_by_byte() -> np.ndarray:
    kinds = np.full(256, 6)
    kinds[ord("a") : ord("z") + 1], kinds[ord("A") : ord("Z") + 1], kinds[ord("0") : ord("9") + 1] = 0, 1, 3
    kinds[list(SPACES.encode())], kinds[list(b".,;:!?'\"()-")] = 4, 5
    kinds[0x80:0xC0], kinds[0xC0:] = len(KINDS), 2
    return kinds


BYTE_KINDS = kinds_by_byte()


#: Characters beyond ASCII that are no letters or digits, and their kinds by Unicode category; marks belong to letters.
NO_LETTER = re.compile(r"[^\x00-\x7F\w]")
CATEGORY_KINDS = {"Z": 4, "P": 5, "S": 6, "C": 6}


def kind_counts(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(BYTE_KINDS, np.bincount(data, minlength=256), len(KINDS) + 1)[: len(KINDS)]
    if len(data) > len(text):
        for c, n in Counter(NO_LETTER.findall(text)).items():
            if kind := CATEGORY_KINDS.get(unicodedata.category(c)[0]):
                counts[2] -= n
                counts[kind] += n
    return counts


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions given by counts: 0 if equal, 1 if disjoint."""
    p, q = counts / counts.sum(), reference / reference.sum()
    m = (p + q) / 2
    total = sum((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum() for x in (p, q))
    return float(np.sqrt(max(0.0, total / 2)))


@dataclass
class Reference:
    """How one language is written: counts by kind of character, and its common words with their counts, the rest last."""

    language: str
    kinds: np.ndarray
    words: list[str]
    word_counts: np.ndarray


def references(documents: DataFrame) -> list[Reference]:
    """References from all ``documents`` (text, lang) with a language.

    Tasks hand on their counts when they hold ``WORDS_AT_ONCE`` distinct words,
    and Spark adds them up, so partitioning changes nothing. The driver holds
    ``COMMON_WORDS`` words and a few totals for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: dict[str, np.ndarray] = {}
        words: dict[str, Counter] = {}

        def flush(lang: str) -> pa.RecordBatch:
            merged, found = Counter(), words.pop(lang)
            for word, n in found.items():
                merged[EDGES.sub("", word.lower())] += n
            merged.pop("", None)
            rows = [(lang, "kind", str(i), int(n)) for i, n in enumerate(kinds.pop(lang))]
            rows += [(lang, "all", "", found.total()), *((lang, "word", w, n) for w, n in merged.items())]
            return pa.RecordBatch.from_pydict(dict(zip(("lang", "what", "name", "n"), map(list, zip(*rows)))))

        for batch in batches:
            langs, at = batch["lang"].to_pylist(), 0
            for run in text_runs(v.as_py() for v in batch["text"]):
                for text in run:
                    lang = langs[at]
                    at += 1
                    kinds[lang] = kinds.get(lang, 0) + kind_counts(text)
                    words.setdefault(lang, Counter()).update(text.split())
                for lang in [lang for lang, counts in words.items() if len(counts) > WORDS_AT_ONCE]:
                    yield flush(lang)
        for lang in list(words):
            yield flush(lang)

    used = documents.where("lang is not null and text is not null").select("lang", "text")
    sums = used.mapInArrow(count, "lang string, what string, name string, n long").groupBy("lang", "what", "name").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "what").orderBy(F.desc("n"), "name"))
    found: dict[str, dict] = {}
    for r in sums.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).orderBy("lang", "what", "place").collect():
        found.setdefault(r["lang"], {"kind": {}, "all": {}, "word": {}})[r["what"]][r["name"]] = r["n"]
    out = []
    for lang, x in found.items():
        kinds = np.array([x["kind"].get(str(i), 0) for i in range(len(KINDS))], float)
        if kinds.sum() and x["all"][""]:
            rest = max(0, x["all"][""] - sum(x["word"].values()))
            out.append(Reference(lang, kinds, list(x["word"]), np.array([*x["word"].values(), rest], float)))
    return out


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    data = text.encode("utf-8", "surrogatepass")
    words, lines, repeated = data.split(), set(), 0
    for line in data.split(b"\n"):
        if line.strip():
            repeated += line in lines
            lines.add(line)
    runs, covered = list(zip(words, words[1:], words[2:])), 0
    if len(set(runs)) < len(runs):
        times, last = Counter(runs), 0
        for i, run in enumerate(runs):
            if times[run] > 1:
                covered += i + 3 - max(i, last)
                last = i + 3
    return len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated, covered


def quality(spark: SparkSession, known: list[Reference], kind_limit: float = 0.25, word_limit: float = 0.6, least_chars: int = 200, least_words: int = 100) -> Callable[[Column], Column]:
    """A column function: text -> struct of the counts and distances that decide whether it is kept.

    ``base_failed`` texts have under 50 words or over half their words in
    repeated runs of three. Others are kept if their nearest language is within
    ``kind_limit`` for texts of ``least_chars`` or more and within
    ``word_limit`` for texts of ``least_words`` or more. Without references
    only the base rules hold. A null text is empty.
    """
    shared = spark.sparkContext.broadcast(known)

    def start():
        known = shared.value
        vocabulary = {w: i for i, w in enumerate(sorted({w for r in known for w in r.words}))}
        other = len(vocabulary)
        place = Memo(lambda chunk: vocabulary.get(EDGES.sub("", chunk.lower()), other))
        picked = [np.array([vocabulary[w] for w in r.words], np.int64) for r in known]

        def row(text: str) -> tuple:
            n, chars, symbols, lines, repeats = rule_counts(text)
            failed = n < 50 or 100 * repeats > 50 * n
            kinds = words = None
            if known and n:
                mine = kind_counts(text)
                here = np.bincount(np.fromiter(map(place.__getitem__, text.split()), np.int64), minlength=other + 1)
                total = max(1, here.sum())
                both = []
                for r, at in zip(known, picked):
                    common = here[at]
                    both.append((distance(mine, r.kinds), distance(np.append(common, total - common.sum()), r.word_counts)))
                kinds, words = min(both, key=lambda d: max(d[0] / kind_limit, d[1] / word_limit))
            far = kinds is not None and (len(text) >= least_chars and kinds > kind_limit or n >= least_words and words > word_limit)
            return n, chars, symbols, lines, repeats, failed, not failed and not far, kinds, words

        return lambda texts: [row(t) for t in texts]

    return text_function(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, kind_distance double, word_distance double", start
    )
