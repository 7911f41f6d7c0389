"""Secrets in texts: known forms by pattern, others by character Markov models.

Two models give the probability of each character after the one before, one
learned from random strings and one from ordinary words and identifiers. A long
unbroken string is a secret if the first explains it better, by enough for each
character.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.text import sample_by_id, text_function

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: Each match of ASSIGNED begins with a string that has one of these in lower case.
ASSIGNED_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings that the models judge. Access keys and hexadecimal secrets lie in such strings too.
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: What parts an unbroken string, and the least length of a part that can be a secret.
PARTS = re.compile(r"[+/_=-]+")
LEAST_PART = 8

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

REDACTED = "[secret]"


class MarkovModel:
    """Log-probabilities of ASCII characters, each given the one before.

    After a character seen seldom, they lean on how common characters are overall.
    """

    def __init__(self, counts: np.ndarray, lean: float = 20.0):
        overall = counts.sum(axis=0) + 0.5
        smooth = counts + lean * overall / overall.sum()
        self.logs = np.log(smooth / smooth.sum(axis=1, keepdims=True))

    def __call__(self, text: str) -> float:
        codes = np.frombuffer(text.encode("ascii"), np.uint8)
        return float(self.logs[codes[:-1], codes[1:]].sum())


def random_strings(n: int = 4_000) -> Iterator[str]:
    """Random hexadecimal, base-64 and upper-case strings, the same on every call."""
    for i in range(n):
        digest = hashlib.sha256(f"random string {i}".encode()).digest()
        yield (digest.hex(), base64.b64encode(digest).decode().rstrip("="), base64.b32encode(digest).decode().rstrip("="))[i % 3]


def ordinary_strings() -> Iterator[str]:
    """Identifiers made of three words each, from the words of Python's own manual."""
    words = list(dict.fromkeys(re.findall("[A-Za-z]{3,}", " ".join(topics.values()))))
    for i, three in enumerate(zip(words, words[1:], words[2:])):
        yield ("".join(w.title() for w in three), "_".join(three).lower(), "".join(three).lower(), "_".join(three).upper())[i % 4]


def labelled_strings(documents: DataFrame, max_docs: int = 5_000) -> DataFrame:
    """Samples (text, random): random strings, and as ordinary ones those of :func:`ordinary_strings` and the distinct words of about ``max_docs`` documents.

    Each word also stands for the identifiers made of it: capitalised, doubled, in upper
    case and numbered. Strings in the known forms of secrets are left out.
    """
    chosen = sample_by_id(documents, max_docs, "secrets")
    words = chosen.select(F.explode(F.split(F.coalesce("text", F.lit("")), "[^A-Za-z0-9+/_=-]+")).alias("text")).where("length(text) >= 4")
    words = words.where(~F.col("text").rlike("[0-9a-f]{24}|AKIA[A-Z0-9]{16}") & (F.length("text") < 40)).distinct()
    number = F.pmod(F.xxhash64("text"), F.lit(100)).cast("string")
    forms = F.array("text", F.initcap("text"), F.upper("text"), F.concat("text", F.lit("_"), number), F.concat(F.initcap("text"), F.initcap("text")))
    known = [(s, True) for s in random_strings()] + [(s, False) for s in ordinary_strings()]
    made = documents.sparkSession.createDataFrame(known, "text string, random boolean")
    return made.union(words.select(F.explode(forms), F.lit(False)))


def train(samples: DataFrame) -> tuple[MarkovModel, MarkovModel]:
    """Models of random and of ordinary strings from labelled samples (text, random) of ASCII characters."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 128, 128))
        for batch in batches:
            for text, random in zip(batch["text"].to_pylist(), batch["random"].to_pylist()):
                codes = np.frombuffer(text.encode("ascii"), np.uint8)
                np.add.at(counts[int(random)], (codes[:-1], codes[1:]), 1)
        random, a, b = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"random": random, "a": a, "b": b, "n": counts[random, a, b]})

    counts = np.zeros((2, 128, 128))
    for r in samples.mapInArrow(pairs, "random long, a long, b long, n double").groupBy("random", "a", "b").agg(F.sum("n").alias("n")).collect():
        counts[r["random"], r["a"], r["b"]] = r["n"]
    return MarkovModel(counts[1]), MarkovModel(counts[0])


class Scanner:
    """Finds the secrets of texts in one worker."""

    def __init__(self, random: MarkovModel, ordinary: MarkovModel, margin: float):
        self.random, self.ordinary, self.margin = random, ordinary, margin

    def __call__(self, text: str) -> list[tuple[int, int, int, int, int]]:
        """(start, kind, end, start and end of the secret value) by start and kind."""
        found, lower = [], text.lower()
        if any(h in lower for h in ASSIGNED_HINTS):
            found += [(m.start(), 0, m.end(), m.start(2), m.end(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
        for run in UNBROKEN.finditer(text):
            start, end = run.span()
            known = [(m.start(), 1, m.end(), *m.span()) for m in ACCESS.finditer(text, start, end) if m.end() - m.start() >= 20]
            known += [(m.start(), 2, m.end(), *m.span()) for m in HEX.finditer(text, start, end)]
            if not known and not any(a < end and start < b for _, _, _, a, b in found) and self.is_random(run[0]):
                known = [(start, 3, end, start, end)]
            found += known
        return sorted(found)

    def is_random(self, text: str) -> bool:
        """Judge the longest part, as paths and ruled lines are long without being random. So are a few characters repeated."""
        part = max(PARTS.split(text), key=len)
        return len(part) >= LEAST_PART and 2 * len(set(part)) >= min(len(part), 16) and self.random(part) - self.ordinary(part) >= self.margin * (len(part) - 1)


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _, _ in spans)


def redact(text: str, spans: list[tuple]) -> str:
    """The text with each secret value replaced; overlapping values are one."""
    parts, at = [], 0
    for start, end in sorted(s[3:] for s in spans):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_scan(spark: SparkSession, random: MarkovModel, ordinary: MarkovModel, margin: float = 1.0) -> Callable[[Column], Column]:
    """A column function: text -> struct of the secrets found.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms,
    ``base_sha256`` digests their spans, ``spans`` lists all spans as
    kind:start:end (code points, end exclusive), and ``redacted`` is the text
    with the secret values replaced, or null if it has none. ``margin`` is the
    least mean log-likelihood ratio for each character. A null text is empty.
    """
    shared = spark.sparkContext.broadcast((random, ordinary))

    def start():
        scan = Scanner(*shared.value, margin)

        def rows(texts: list[str]) -> list[tuple]:
            found = []
            for text in texts:
                spans = scan(text)
                base = [s for s in spans if s[1] < 3]
                counts = [sum(s[1] == k for s in base) for k in range(3)]
                found.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans), redact(text, spans) if spans else None))
            return found

        return rows

    return text_function("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, redacted string", start)
