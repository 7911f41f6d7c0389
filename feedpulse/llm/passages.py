"""Removing passages that repeat across documents, by hashed runs of sentences.

Every run of ``RUN`` consecutive sentences is hashed, and where sentences are
long, shorter runs too, so that no passage of over 50 words is missed because
it begins or ends inside a sentence. A run that occurs more than once in all
documents keeps its first occurrence, by document id and place; the sentences
of every other occurrence go.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedpulse.llm.phrases import hashed_set, within
from feedpulse.llm.text import SENTENCE, row_key, text_function
from feedpulse.sources.sinks import durable

RUN = 3

#: A sentence of more words is cut after words chosen by their hash, so that equal passages are cut alike, or after this many.
LONG_SENTENCE = 24
WORD = re.compile(r"\S+")

#: Words that a passage of 51 still has after the part of a sentence that it may begin with.
WINDOW = 51 - (LONG_SENTENCE - 1)

CUT = pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("n_removed", pa.int32())])


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence, in code points."""
    spans = []
    for m in SENTENCE.finditer(text):
        start, end = m.span()
        if end - start > 2 * LONG_SENTENCE and text.count(" ", start, end) >= LONG_SENTENCE:
            length = 0
            for word in WORD.finditer(text, start, end):
                length += 1
                if word.end() < end and (length == LONG_SENTENCE or xxhash.xxh32_intdigest(word[0]) % 8 == 0):
                    spans.append((start, word.end()))
                    start, length = word.end() + 1, 0
        spans.append((start, end))
    return spans


def runs(words: list[int], run: int, least_words: int) -> list[tuple[int, int, int]]:
    """The runs to compare in a text whose sentences have so many ``words``: first sentence, end, and words if it ends inside a sentence.

    From each sentence on: ``run`` sentences, or more until they have
    ``least_words``; two sentences of over ``WINDOW`` words; and ``WINDOW``
    words, unless the first run is no longer. A sentence has at most
    ``LONG_SENTENCE`` words, so wherever a passage of over 50 words begins, it
    holds ``WINDOW`` words from the start of a sentence.
    """
    before = [0, *accumulate(words)]
    found, end = [], 0
    for start in range(len(words)):
        end = max(end, start + run)
        while end < len(words) and before[end] - before[start] < least_words:
            end += 1
        whole = end <= len(words) and before[end] - before[start] >= least_words
        if whole:
            found.append((start, end, 0))
        if not whole or before[end] - before[start] > WINDOW:
            if run > 2 and start + 2 <= len(words) and before[start + 2] - before[start] > WINDOW:
                found.append((start, start + 2, 0))
            inside = bisect_right(before, before[start] + WINDOW) - 1
            if before[-1] - before[start] >= WINDOW and inside > start:
                found.append((start, inside, WINDOW))
    return found


def run_hashes(text: str, run: int, least_words: int) -> list[int]:
    """A hash for each of the text's :func:`runs`. Case and white space don't count."""
    units = [text[a:b].lower().split() for a, b in sentences(text)]
    digests = [xxhash.xxh3_64_digest(" ".join(u)) for u in units]
    flat, before = list(chain.from_iterable(units)), [0, *accumulate(map(len, units))]
    keys = (" ".join(flat[before[a] : before[a] + n]) if n else b"".join(digests[a:b]) for a, b, n in runs(list(map(len, units)), run, least_words))
    return [int.from_bytes(xxhash.xxh3_64_digest(k), "little", signed=True) for k in keys]


def without_sentences(text: str, numbers: list[int], run: int, least_words: int) -> dict:
    """The text without the sentences wholly inside the runs of these ``numbers``, and the removed spans."""
    spans = sentences(text)
    gone = np.zeros(len(spans), bool)
    compared = runs([len(text[a:b].split()) for a, b in spans], run, least_words)
    for number in numbers:
        start, end, _ = compared[number]
        gone[start:end] = True
    removed: list[tuple[int, int]] = []
    for i in np.flatnonzero(gone):
        if removed and i and gone[i - 1]:
            removed[-1] = (removed[-1][0], spans[i][1])
        else:
            removed.append(spans[i])
    kept, at = [], 0
    for start, end in removed:
        kept.append(text[at:start])
        at = end
    return {"text": "".join([*kept, text[at:]]), "removed": [{"start": a, "end": b} for a, b in removed], "n_removed": int(gone.sum())}


def later_places(runs: DataFrame) -> DataFrame:
    """(doc, start) of every run in ``runs`` (doc, runs) but the first of its kind.

    Bare hashes are counted first. Only runs that may be repeated are then
    shuffled with their documents: those in a hashed set of fixed size. Runs
    with more than a thousandth of all places, so fewer than a thousand, meet
    their first place by a broadcast; no task has to take one whole.
    """
    counts = durable(runs.select(F.explode("runs").alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"))
    shared = runs.sparkSession.sparkContext.broadcast(hashed_set(counts.select("hash")))

    def repeated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes, lengths = batch.flatten().to_numpy(), batch.value_lengths().to_numpy()
            kept = within(shared.value, hashes.view(np.uint64))
            before = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], np.cumsum(lengths)))]
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            found = pa.StructArray.from_arrays([pa.array(place[kept].astype(np.int32)), pa.array(hashes[kept])], ["start", "hash"])
            yield pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), found)

    repeated.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kept = arrow_udf(repeated, returnType="array<struct<start:int,hash:bigint>>")
    places = durable(runs.select("doc", F.explode(kept("runs")).alias("place")).select("doc", "place.*"))
    firsts = places.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts, many = durable(firsts), places.count() / 1000
    frequent = F.broadcast(firsts.where(F.col("n") > many).select("hash", "first"))
    few = places.join(frequent, "hash", "left_anti").join(firsts.where(F.col("n") <= many).select("hash", "first"), "hash")
    return few.union(places.join(frequent, "hash").select(few.columns)).where(F.struct("doc", "start") != F.col("first")).select("doc", "start")


def remove_repeated_passages(docs: DataFrame, run: int = RUN, least_words: int = WINDOW) -> DataFrame:
    """Documents (doc_id, text) without the sentences of repeated runs.

    Returns ``doc_id``, ``n_removed`` (sentences), ``removed`` (spans of code
    points in the old text) and the new ``text``. Repeated are ``run`` or more
    sentences with ``least_words`` words or more, and fewer sentences inside
    ``WINDOW`` or more equal words. Shorter repeats, such as a stock phrase or
    two, are left alone. A null text stays null and loses nothing. There is one
    row for each of ``docs``. Rows equal in id and text count as one document
    and each lose the same runs; rows without an id come last.
    Runs are compared by 64-bit hashes. Other columns are ignored.
    """
    hashes = text_function("runs array<long>", lambda: lambda texts: [(run_hashes(t, run, least_words),) for t in texts])
    runs = durable(docs.select(row_key().alias("doc"), hashes(F.col("text"))["runs"].alias("runs")))
    starts = later_places(runs).groupBy(F.col("doc").alias("of")).agg(F.collect_set("start").alias("starts"))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array([without_sentences(t.as_py(), s.as_py(), run, least_words) if t.is_valid else None for t, s in zip(texts, found)], CUT)

    cut.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    clean = arrow_udf(cut, returnType="text string, removed array<struct<start:int,end:int>>, n_removed int")
    both = docs.select("doc_id", "text").join(starts, row_key() == F.col("of"), "left")
    both = both.withColumn("clean", clean(F.when(F.col("starts").isNotNull(), F.col("text")), F.col("starts")))
    return both.select(
        "doc_id",
        F.coalesce("clean.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("clean.removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"),
        F.when(F.col("clean").isNotNull(), F.col("clean.text")).otherwise(F.col("text")).alias("text"),
    )
