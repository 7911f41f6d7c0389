"""Phrases whose words belong together, mined best first.

A phrase scores ``floor(1000 * a * n / (l * r))``: how much more often it
occurs than its two parts would by chance, taking the cut that scores least.
No phrase can score more than ``1000 * n`` over the count of its first word, or
of its last. So phrases grow from the rarest words first, and a language is
done as soon as no word left can reach its last place, ties included. On a
large corpus nearly all common words are never grown from.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.text import CHARS_AT_ONCE
from feedpulse.sources.sinks import durable

#: Lower-cases A to Z, reads tabs as blanks and every mark that ends a piece as a line feed.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)

#: Bits of a hashed set (4 MB). Words beyond its capacity only make it filter less; counts stay exact.
SET_BITS = 1 << 25

#: The first wave grows from words with up to this many times the least count.
FIRST_WAVE = 16

#: Distinct words of a language that a task holds at once.
WORDS_AT_ONCE = 500_000

FOUND = "lang string, phrase string, a long, l long, r long, n long, score long"
COUNTED = "lang string, phrase string, n long, left_low long, left_high long, right_low long, right_high long"
LOW, HIGH = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, with a line feed between pieces."""
    return [w for w in text.translate(PLAIN).replace(b"\n", b" \n ").split(b" ") if w]


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, n) of every word; the empty phrase counts them all."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)

        def flush(lang: str) -> pa.RecordBatch:
            found = counts.pop(lang)
            found.pop(b"\n", None)
            found[b""] = found.total()
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in zip(*batch.columns):
                lang = lang.as_py()
                counts[lang].update(tokens(text.as_py()))
                if len(counts[lang]) > WORDS_AT_ONCE:
                    yield flush(lang)
        for lang in list(counts):
            yield flush(lang)

    found = texts.mapInArrow(rows, "lang string, phrase binary, n long")
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def hashed_set(codes: DataFrame) -> np.ndarray:
    """The set of a column of 64-bit codes, as ``SET_BITS`` bits; it may hold more than was put in, never less."""
    slot = F.col(codes.columns[0]).bitwiseAND(F.lit(SET_BITS - 1))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    masks = codes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(mask).alias("mask"))
    table, bits = masks.toArrow(), np.zeros(SET_BITS // 64, np.uint64)
    bits[table["at"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return bits


def within(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes & np.uint64(SET_BITS - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def pair_code(lang: Column, phrase: Column) -> Column:
    """The code of a phrase of two words, from those of its words."""
    first, last = (F.xxhash64(lang, F.split_part(phrase, F.lit(" "), F.lit(i))) for i in (1, 2))
    return F.shiftleft(first, 1).bitwiseXOR(last)


class Words(dict):
    """Numbers for the words of a language that may be part of a phrase; 0 for all others and the ends of pieces."""

    def __init__(self, lang: str, common: np.ndarray, grown: np.ndarray):
        super().__init__({b"\n": 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self.common, self.grown = memoryview(common), memoryview(grown)
        self.names, self.codes, self.grows = [b"\n"], [0], [False]

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed)
        at, bit = (code & SET_BITS - 1) >> 6, code & 63
        if not self.common[at] >> bit & 1:
            self[word] = 0
            return 0
        self[word] = number = len(self.names)
        self.names.append(word)
        self.codes.append(code)
        self.grows.append(self.grown[at] >> bit & 1 == 1)
        return number


def count_phrases(texts: DataFrame, common: np.ndarray, grown: np.ndarray, lengths: range, pairs: np.ndarray | None = None) -> DataFrame:
    """Count phrases of common words that begin or end with a word to grow from.

    Given ``pairs``, phrases with a rarer pair of words are left out. The
    least and greatest code of the words beside a phrase tell whether it
    always has the same neighbour.
    """
    sets = texts.sparkSession.sparkContext.broadcast((common, grown, pairs))

    def phrases(lang: str, words: Words, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs = sets.value[2]
        codes, grows = np.array(words.codes, np.uint64), np.array(words.grows)
        lows, highs = codes.view(np.int64).copy(), codes.view(np.int64).copy()
        lows[0], highs[0] = LOW, HIGH
        first, second = ids[:-1], ids[1:]
        joined = (first > 0) & (second > 0)
        if pairs is not None:
            counted = grows[first] | grows[second]
            joined &= ~counted | within(pairs, (codes[first] << np.uint64(1)) ^ codes[second])
        for length in lengths:
            here = max(len(ids) - length, 0)
            whole = grows[ids[:here]] | grows[ids[length - 1 : length - 1 + here]]
            for step in range(length - 1):
                whole &= joined[step : step + here]
            starts = np.flatnonzero(whole)
            if not len(starts):
                continue
            key = ids[starts]
            for step in range(1, length):
                key = (np.unique(key, return_inverse=True)[1] if step > 1 else key) << 32 | ids[starts + step]
            order = np.argsort(key, kind="stable")
            starts, key = starts[order], key[order]
            edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            left, right = ids[starts - 1], ids[starts + length]
            texts = [b" ".join([words.names[w] for w in phrase]) for phrase in ids[starts[edges][:, None] + np.arange(length)].tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(edges)),
                    pa.array(texts, pa.binary()),
                    pa.array(np.diff(np.append(edges, len(key)))),
                    pa.array(np.minimum.reduceat(lows[left], edges)),
                    pa.array(np.maximum.reduceat(highs[left], edges)),
                    pa.array(np.minimum.reduceat(lows[right], edges)),
                    pa.array(np.maximum.reduceat(highs[right], edges)),
                ],
                [f.split()[0] for f in COUNTED.split(", ")],
            )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs, size = {}, defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, run in runs.items():
                yield from phrases(lang, words[lang], np.concatenate([np.zeros(1, np.int64), *run]))
                if len(words[lang]) > WORDS_AT_ONCE:
                    del words[lang]
            runs.clear()

        for batch in batches:
            for lang, text in zip(*batch.columns):
                lang, text = lang.as_py(), text.as_py()
                if lang not in words:
                    words[lang] = Words(lang, *sets.value[:2])
                found = tokens(text)
                found.append(b"\n")
                runs[lang].append(np.fromiter(map(words[lang].__getitem__, found), np.int64, len(found)))
                size += len(text)
                if size >= 2 * CHARS_AT_ONCE:
                    yield from flush()
                    size = 0
        yield from flush()

    found = texts.mapInArrow(rows, COUNTED.replace("phrase string", "phrase binary"))
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("n").alias("n"), *[(F.min if side.endswith("low") else F.max)(side).alias(side) for side in ("left_low", "left_high", "right_low", "right_high")]
    )


def score(phrases: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """Score the phrases all of whose parts were counted, less those that always stand inside the same longer one."""
    size = F.size(F.split("phrase", " "))
    always_inside = (F.col("left_low") == F.col("left_high")) | (F.col("right_low") == F.col("right_high"))
    counts = phrases.select("lang", "phrase", "n").union(words.where("phrase != ''"))
    cuts = phrases.where(~always_inside | (size == longest)).select("lang", "phrase", F.col("n").alias("a"), size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) as first", "substring_index(phrase, ' ', k - size) as rest")
    known = parts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    whole = known.join(F.broadcast(words.where("phrase = ''").select("lang", F.col("n").alias("total"))), "lang")
    value = F.expr("(1000BD * cast(a as decimal(17, 0)) * cast(total as decimal(17, 0))) div (cast(l as decimal(17, 0)) * cast(r as decimal(17, 0)))")
    scored = whole.select("lang", "phrase", "a", "size", F.struct(value.alias("score"), "k", "l", "r", "total").alias("cut"))
    return (
        scored.groupBy("lang", "phrase", "a", "size")
        .agg(F.min("cut").alias("cut"), F.count("*").alias("cuts"))
        .where(F.col("cuts") == F.col("size") - 1)
        .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
    )


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (text, lang).

    Phrases have 2 to ``longest`` words, lie within a piece of text between
    punctuation marks or line ends, and occur at least ``least`` times. Those
    that a longer one contains whenever they occur are left out. Returns
    ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its parts at the cut that scores least (of equal ones the first), all
    words ``n`` of the language, and ``score``; ties go by count, then text.

    A null language is ``und``; null and empty texts hold no words, repeated
    rows count each time, and an empty table gives no rows. The driver holds
    one row per language and sets of fixed size.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = durable(count_words(texts).where(F.col("n") >= least))
    common = hashed_set(words.select(F.xxhash64("lang", "phrase")))
    totals = {r["lang"]: r["n"] for r in words.where("phrase = ''").collect()}
    reach = {lang: FIRST_WAVE * least for lang in totals}  # counts of the words to grow from
    done = spark.createDataFrame([], FOUND.replace("phrase", "rank int, phrase", 1))
    while reach:
        limits = F.broadcast(spark.createDataFrame(list(reach.items()), "lang string, reach long"))
        some = texts.where(F.col("lang").isin(list(reach)))
        grown = hashed_set(words.join(limits, "lang").where("n <= reach").select(F.xxhash64("lang", "phrase")))
        pairs = durable(count_phrases(some, common, grown, range(2, 3)).where(F.col("n") >= least))
        frequent = hashed_set(pairs.select(pair_code(F.col("lang"), F.col("phrase"))))
        longer = durable(count_phrases(some, common, grown, range(3, longest + 1), frequent).where(F.col("n") >= least))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = durable(score(pairs.union(longer), words, longest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        last = {r["lang"]: r["score"] for r in best.where(F.col("rank") == top).select("lang", "score").collect()}
        # A word grows no phrase that could still be placed if its count is above this.
        needed = {lang: 1000 * totals[lang] // last[lang] if last.get(lang) else totals[lang] for lang in reach}
        settled = [lang for lang in reach if needed[lang] <= reach[lang]]
        done = done.unionByName(best.where(F.col("lang").isin(settled)))
        reach = {lang: needed[lang] for lang in reach if lang not in settled}
    return done.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
