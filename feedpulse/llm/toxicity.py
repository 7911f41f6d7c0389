"""Toxic documents and the sentences that make them so.

Only documents have labels. A logistic model scores each sentence by the words
and word beginnings in it, and a document is toxic if any sentence is: its
probability is the noisy-or of its sentences' (one minus the product of one
minus each). Fitting that to the labels teaches the model which sentences are
to blame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.text import SENTENCE, Memo, sample_by_id, text_function
from feedpulse.sources.sinks import durable

LETTERS = re.compile(r"[^\W\d_]+")

#: Lengths of the word beginnings that are features beside whole words.
BEGINNINGS = (3, 4, 5, 6)

#: A feature occurs in so many toxic documents at least, and in so many times the share of toxic documents than of others.
LEAST_DOCS, LEAST_LIFT = 4, 4.0


def features(chunk: str) -> tuple[str, ...]:
    """Lower-cased words of a string without spaces, each with its beginnings."""
    found = []
    for word in LETTERS.findall(chunk.lower()):
        found += [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
    return tuple(found)


def select_features(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Features that are clearly commoner in toxic documents."""
    of, counts = Memo(features), (Counter(), Counter())
    for want in (1, 0):
        for text, label in zip(texts, toxic):
            if label == want:
                found = {f for chunk in set(text.split()) for f in of[chunk]}
                counts[want].update(found if want else found & counts[1].keys())
        if want:
            for feature in [f for f, n in counts[1].items() if n < LEAST_DOCS]:
                del counts[1][feature]
    odds = (toxic == 0).sum() / max(1, toxic.sum())
    return sorted(f for f, n in counts[1].items() if n * odds >= LEAST_LIFT * (counts[0][f] + 0.5))


def fit(texts: list[str], toxic: np.ndarray, importance: np.ndarray, steps: int = 300, decay: float = 1e-3) -> dict[str, float]:
    """Feature weights, and the intercept under the empty string, by gradient steps on the noisy-or likelihood."""
    index = {f: i for i, f in enumerate(select_features(texts, toxic))}
    known = Memo(lambda chunk: tuple(index[f] for f in features(chunk) if f in index))
    found, sentence, document, plain = [], [], [], np.zeros(len(texts))
    for d, text in enumerate(texts):
        for m in SENTENCE.finditer(text):
            if here := {f for chunk in m[0].split() for f in known[chunk]}:
                found += here
                sentence += [len(document)] * len(here)
                document.append(d)
            else:
                plain[d] += 1
    found, sentence, document = (np.array(x, np.int64) for x in (found, sentence, document))
    weights, bias = np.full(len(index), 0.5), -8.0
    mean, square = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    importance = importance / importance.sum()
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[found], len(document)) + bias
        blame, base = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-bias))
        clean = np.bincount(document, np.logaddexp(0, z), len(texts)) + plain * np.logaddexp(0, bias)
        slope = importance * np.where(toxic == 1, -1 / np.expm1(np.maximum(clean, 1e-9)), 1.0)
        by_sentence = slope[document] * blame
        gradient = np.append(np.bincount(found, by_sentence[sentence], len(index)) + decay * weights / max(1, len(index)), by_sentence.sum() + (slope * plain).sum() * base)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return {f: float(weights[i]) for f, i in index.items()} | {"": float(bias)}


def train(documents: DataFrame, labels: DataFrame, max_docs: int = 3_000) -> dict[str, float]:
    """Fit a model to ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    About ``max_docs`` documents of each label are taken, chosen by a hash of
    their id and weighted to stand for all; one task fits the model to them.
    Labels without a document, null labels and null texts are not used. With
    only one label among them, every document scores alike.
    """
    known = durable(labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = []
    for label in (0, 1):
        rows = known.where(F.col("toxic") == label)
        share = max(1.0, rows.count() / max_docs)
        chosen.append(sample_by_id(rows, max_docs, "toxicity").withColumn("importance", F.lit(share)))
    chosen = durable(reduce(DataFrame.union, chosen))
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b["doc_id"].to_pylist(), b["text"].to_pylist(), b["toxic"].to_pylist(), b["importance"].to_pylist())]
        rows.sort(key=lambda r: r[:2])
        if rows:
            weights = fit([r[1] for r in rows], np.array([r[2] for r in rows]), np.array([r[3] for r in rows], float))
            yield pa.RecordBatch.from_pydict({"feature": list(weights), "weight": list(weights.values())})

    weights = {r["feature"]: r["weight"] for r in texts.repartition(1).mapInArrow(fitted, "feature string, weight double").collect()}
    return weights or {"": -8.0}


def toxicity(spark: SparkSession, weights: dict[str, float], blame_from: float = 0.5) -> Callable[[Column], Column]:
    """A column function: text -> struct(score, sentences).

    ``score`` is the probability that the text is toxic, and ``sentences`` are
    the start, end (code points) and probability of each sentence with at
    least ``blame_from``. A text without sentences, as a null one, scores 0.
    """
    shared = spark.sparkContext.broadcast(weights)

    def start():
        weights = shared.value
        bias = weights[""]
        of = Memo(lambda chunk: frozenset(f for f in features(chunk) if f in weights))
        plain = float(np.logaddexp(0, bias))

        def row(text: str) -> tuple:
            clean, blamed = 0.0, []
            for m in SENTENCE.finditer(text):
                if found := frozenset().union(*map(of.__getitem__, m[0].split())):
                    z = sum(map(weights.__getitem__, sorted(found))) + bias
                    clean += float(np.logaddexp(0, z))
                    chance = float(1 / (1 + np.exp(-z)))
                    if chance >= blame_from:
                        blamed.append({"start": m.start(), "end": m.end(), "score": chance})
                else:
                    clean += plain
            return float(-np.expm1(-clean)), blamed

        return lambda texts: [row(t) for t in texts]

    return text_function("score double, sentences array<struct<start:int,end:int,score:double>>", start)
