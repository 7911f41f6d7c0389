"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of one public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, found by
a forward pass; a text's is the product over its words. Training runs the
forward-backward form of the same sum over labelled texts (expectation
maximisation).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.text import text_function, text_runs
from feedpulse.sources.sinks import durable

LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"

#: Multiplier of the rolling hash of a piece's letters.
MIX = 0x9E3779B97F4A7C15

#: Training takes a longer word in parts of this length; scoring takes words whole.
LONGEST_WORD = 24

#: Letters after which the sums over a word's segmentations are scaled, as those of long words would vanish.
SCALE_EVERY = 16

#: Probability of a letter outside the vocabulary, the same in every language.
UNKNOWN = 1e-7

#: Characters of words whose scores a worker keeps, before it starts afresh.
KEPT_CHARS = 6_000_000


def letter_pieces(model_file: str) -> list[str]:
    """The lower-case letter pieces of a SentencePiece vocabulary, word starts marked."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == p.lower() and LETTERS.fullmatch(p.removeprefix(WORD_START))})


class Lattice:
    """All pieces found in words: the ground on which forward and backward passes run."""

    def __init__(self, pieces: list[str]):
        self.unknown, self.longest = len(pieces), max(map(len, pieces), default=1)
        begun: dict[int, int] = {}  # hash of each piece's beginnings -> the piece that ends there, or -1
        for number, piece in enumerate(pieces):
            value = 0
            for c in piece:
                value = (value * MIX + ord(c) + 1) % 2**64
                begun.setdefault(value, -1)
            begun[value] = number
        self.index, self.piece = pd.Index(np.array(list(begun), np.uint64)), np.array([*begun.values(), -1])

    def spans(self, words: list[str]) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """By end position: (start, rows, piece ids) of the pieces that end there, for words of one length.

        All starts are looked up at once for each length, and again only where they still follow the beginning of a piece.
        """
        n, width = len(words), max(map(len, words))
        chars = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(n, width).T.ravel().astype(np.uint64)
        places, value = np.arange(n * width), np.zeros(n * width, np.uint64)  # a place is start * n + row
        found: list[list] = [[] for _ in range(width + 1)]
        for length in range(1, min(self.longest, width) + 1):
            inside = np.searchsorted(places, (width - length + 1) * n)
            places, value = places[:inside], value[:inside]
            value = value * np.uint64(MIX) + chars[places + (length - 1) * n] + np.uint64(1)
            at = self.index.get_indexer(value)
            ids = self.piece[at]
            if length == 1:
                ids = np.where(ids < 0, self.unknown, ids)
            starts, rows = np.divmod(places[ids >= 0], n)
            ids = ids[ids >= 0]
            first = np.flatnonzero(np.diff(starts, prepend=-1)).tolist()
            for a, b in zip(first, [*first[1:], len(starts)]):
                found[starts[a] + length].append((int(starts[a]), rows[a:b], ids[a:b]))
            places, value = places[at >= 0], value[at >= 0]
        return found


def word_parts(word: str) -> list[str]:
    marked = WORD_START + word
    return [marked[i : i + LONGEST_WORD] for i in range(0, len(marked), LONGEST_WORD)]


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of the words of each length, so that every word fills its rows."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def forward(spans: list, n: int, chances: np.ndarray) -> np.ndarray:
    """Sums over all segmentations of each prefix: (prefix length, word, language)."""
    sums = np.zeros((len(spans), n, chances.shape[1]))
    sums[0] = 1
    for end in range(1, len(spans)):
        for start, rows, ids in spans[end]:
            sums[end][rows] += sums[start][rows] * chances[ids]
    return sums


def log_chances(spans: list, n: int, chances: np.ndarray, longest: int) -> np.ndarray:
    """Logarithm of the sum over all segmentations of whole words of any length: (word, language).

    No piece reaches back over ``longest`` letters, so only so many sums are kept.
    """
    sums = {0: np.ones((n, chances.shape[1]))}
    logs = np.zeros((n, chances.shape[1]))
    for end in range(1, len(spans)):
        here = np.zeros_like(logs)
        for start, rows, ids in spans[end]:
            here[rows] += sums[start][rows] * chances[ids]
        sums[end] = here
        sums.pop(end - longest, None)
        if end % SCALE_EVERY == 0:
            logs += np.log(here)
            sums = {at: s / here for at, s in sums.items()}
    return logs + np.log(sums[len(spans) - 1])


def expected_counts(lattice: Lattice, words: list[str], times: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, over all their segmentations."""
    counts = np.zeros(lattice.unknown + 1)
    for at in by_length(words):
        spans = lattice.spans([words[i] for i in at])
        ahead = forward(spans, len(at), chances[:, None])[:, :, 0]
        behind = np.zeros_like(ahead)
        behind[-1] = times[at] / ahead[-1]
        for end in range(len(spans) - 1, 0, -1):
            for start, rows, ids in spans[end]:
                flow = chances[ids] * behind[end][rows]
                behind[start][rows] += flow
                counts += np.bincount(ids, flow * ahead[start][rows], len(counts))
    return counts


def sums_of_runs(values: np.ndarray, runs: Sequence[Sequence]) -> np.ndarray:
    """Column sums of each run of rows; ``values`` has one row per member of the runs, in order."""
    owners = np.repeat(np.arange(len(runs)), np.fromiter(map(len, runs), np.int64, len(runs)))
    sums = np.zeros((len(runs), values.shape[1]))
    for column in range(values.shape[1]):
        sums[:, column] = np.bincount(owners, values[:, column], len(runs))
    return sums


@dataclass
class LanguageModel:
    """Piece probabilities (piece, language), the last row for unknown letters."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    @cached_property
    def lattice(self) -> Lattice:
        return Lattice(self.pieces)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        marked = [WORD_START + w for w in words]
        scores = np.zeros((len(words), len(self.languages)))
        for at in by_length(marked):
            scores[at] = log_chances(self.lattice.spans([marked[i] for i in at]), len(at), self.chances, self.lattice.longest)
        return scores


class Scorer:
    """Scores texts in one worker, keeping the scores of the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows, self.chars, self.table = {}, 0, np.zeros((0, len(self.model.languages) + 1))

    def learn(self, chunks: list[str]) -> None:
        """Add the summed word scores, and the number of words, of each chunk."""
        runs = [LETTERS.findall(c) for c in chunks]
        number: dict[str, int] = {}
        at = np.array([number.setdefault(w, len(number)) for run in runs for w in run], np.int64)
        scores = np.ones((len(number), self.table.shape[1]))  # the last column counts words
        scores[:, :-1] = self.model.word_scores(list(number))
        fresh = sums_of_runs(scores[at], runs)
        self.rows |= {c: len(self.table) + i for i, c in enumerate(chunks)}
        self.table = np.concatenate((self.table, fresh))
        self.chars += sum(map(len, chunks))

    def __call__(self, texts: list[str]) -> list[tuple[str | None, float]]:
        split = [t.lower().split() for t in texts]
        needed = {c for chunks in split for c in chunks}
        if self.chars > KEPT_CHARS:
            self.forget()
        if new := sorted(needed - self.rows.keys()):
            self.learn(new)
        at = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(split)), np.int64)
        return [self.best(sums) for sums in sums_of_runs(self.table[at], split)]

    def best(self, sums: np.ndarray) -> tuple[str | None, float]:
        if not sums[-1]:
            return "und", 0.0
        if not self.model.languages:
            return None, 0.0
        odds = np.exp(sums[:-1] - sums[:-1].max())
        top = int(odds.argmax())
        return self.model.languages[top], float(odds[top] / odds.sum())


def training_sample(known: DataFrame, max_docs: int, least_docs: int) -> DataFrame:
    """About ``max_docs`` rows (doc_id, text, lang) in proportion to the languages, but ``least_docs`` of each; all rows of a rarer one.

    Rows are chosen by a hash of id and text, so rows without an id are told apart.
    """
    steps = 1_000_000_000
    sizes = durable(known.groupBy("lang").agg(F.count("*").alias("of_lang")))
    total = sizes.agg(F.sum("of_lang")).first()[0] or 1
    share = F.greatest(F.lit(max_docs / total), least_docs / F.col("of_lang"))
    place = F.pmod(F.xxhash64(F.lit("language"), F.col("doc_id").cast("string"), "text"), F.lit(steps))
    return known.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang").where(place < share * steps)


def train(labelled: DataFrame, pieces: list[str], passes: int = 2, max_docs: int = 10_000, least_docs: int = 1_000) -> LanguageModel:
    """Fit piece probabilities to texts with a language label.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a text or
    label are not used. About ``max_docs`` documents are taken, and at least
    about ``least_docs`` of each language, or all it has, so that rare
    languages are learned however many documents others have. Their distinct
    words are counted per language. Memory on the driver is bounded by
    vocabulary times languages.
    """
    known = labelled.where("lang is not null and text is not null")
    chosen = training_sample(known, max_docs, least_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            words, at = {}, 0
            for run in text_runs(v.as_py() for v in batch["text"]):
                for text in run:
                    words.setdefault(langs[at], Counter()).update(LETTERS.findall(text.lower()))
                    at += 1
            for lang, found in words.items():
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "word": list(found), "n": list(found.values())})

    words = durable(chosen.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    size = len(pieces) + 1
    chances = np.full((size, len(languages)), 1 / size)
    for _ in range(passes if languages else 0):
        start = chances

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, sums = Lattice(pieces), np.zeros((len(languages), size))
            for batch in batches:
                frame = batch.to_pandas()
                for lang, rows in frame.groupby("lang"):
                    k = languages.index(lang)
                    parts = [(p, n) for w, n in zip(rows["word"], rows["n"]) for p in word_parts(w)]
                    sums[k] += expected_counts(lattice, [p for p, _ in parts], np.array([n for _, n in parts], float), start[:, k])
            k, piece = np.nonzero(sums)
            yield pa.RecordBatch.from_pydict({"k": k, "piece": piece, "n": sums[k, piece]})

        counts = np.zeros((size, len(languages)))
        expected = words.mapInArrow(expect, "k long, piece long, n double").groupBy("k", "piece").agg(F.sum("n").alias("n")).toPandas()
        np.add.at(counts, (expected["piece"].to_numpy(np.int64), expected["k"].to_numpy(np.int64)), expected["n"].to_numpy(float))
        chances = (counts + 0.1) / (counts.sum(axis=0) + 0.1 * size)
    chances[-1] = UNKNOWN
    return LanguageModel(languages, pieces, chances)


def language_of(model: LanguageModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A column function: text -> struct(lang_pred, score).

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a text
    that is null or has no letter. The score is the posterior probability of
    the language among those learned, all equally likely beforehand; equal
    scores go to the first by name. A model without languages predicts null.
    """
    shared = spark.sparkContext.broadcast(model)
    scorers: dict = {}

    def start():
        if "scorer" not in scorers:
            scorers["scorer"] = Scorer(shared.value)
        return scorers["scorer"]

    return text_function("lang_pred string, score double", start)
