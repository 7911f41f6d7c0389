"""Benchmark passages inside documents, found by a prefix-filtered containment join.

A benchmark item is contained where a window of its words occurs, in order and
unbroken, in a document. Every shingle of such a window must occur too, so
looking for one is enough: the one that is rarest over all documents. Where it
occurs, the window's place follows from the shingle's; the place is checked
against the document's bounds, then word by word.

The benchmark's windows are sent to the documents in blocks of bounded size,
so texts are read where they lie and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.text import row_key
from feedpulse.sources.sinks import durable

WINDOW = 13
SHINGLE = 3

#: Windows sent to the executors at once, about 300 bytes each.
BLOCK = 50_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def shingle_key(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (window, items) of the benchmark; a shorter item is one window."""
    split = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))
    return (
        split.select("item_id", "w", F.explode(starts).alias("start"))
        .select("item_id", F.slice("w", F.col("start"), F.lit(WINDOW)).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def positions(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """Every word position of every document with the keys of the shingles that begin there."""
    split = documents.select(row_key().alias("doc"), words(F.col("text")).alias("w"))
    placed = split.select("doc", "w", F.posexplode_outer("w").alias("at", "word")).drop("word")
    keys = [shingle_key("w", F.col("at"), n) for n in sizes]
    return placed.withColumn("key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))


def contained_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document (doc_id, text) is benchmark text (item_id, text).

    Returns for each row ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``n_items`` and ``items`` (ids, as sorted strings, of the items
    with an occurring window). Null and wordless texts have no words and no
    hits, and items without words are never found. Ids may be null or repeat.
    Other columns are ignored.
    """
    size = F.least(F.lit(SHINGLE), F.size("window"))
    windows = durable(item_windows(benchmark).withColumn("number", F.monotonically_increasing_id()))
    sizes = [r[0] for r in windows.select(size).distinct().collect()] or [SHINGLE]
    offsets = windows.select("*", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
    keyed = offsets.withColumn("key", reduce(lambda other, n: F.when(size == n, shingle_key("window", F.col("offset"), n)).otherwise(other), sizes, F.lit(None).cast("long")))
    shingles = durable(keyed.select("key").distinct())
    places = positions(documents, sizes)

    counted = [places.join(F.broadcast(block), "key").groupBy("key").count() for block in blocks(shingles, "key", 20 * BLOCK)]
    rarity = reduce(DataFrame.union, counted)
    rarest = keyed.join(rarity, "key", "left").groupBy("number").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "offset")).alias("rarest"))
    sought = durable(windows.join(rarest.where("rarest.count > 0"), "number").select("rarest.key", "rarest.offset", "window", "items"))

    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("w"))
    same = F.slice("w", F.greatest(start + 1, F.lit(1)), F.size("window")) == F.col("window")
    found = []
    for block in blocks(sought, "key", BLOCK):
        block = block.withColumnRenamed("key", "sought")
        rows = places.join(F.broadcast(block), (F.col("key") == F.col("sought")) & fits & same, "left")
        found.append(
            rows.where("window is not null or at is null or at = 0").select(
                "doc", F.size("w").alias("n_words"), F.when(F.col("window").isNotNull(), start).alias("start"), (start + F.size("window")).alias("end"), "items"
            )
        )
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = reduce(DataFrame.union, found).withColumn("fresh", F.coalesce(F.when(F.col("start").isNotNull(), fresh), F.lit(0)))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    by_text = (
        hits.groupBy(F.col("doc").alias("of"))
        .agg(F.coalesce(F.max("n_words"), F.lit(0)).cast("long").alias("n_words"), F.sum("fresh").cast("long").alias("n_hit"), items.alias("items"))
        .select("of", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items")
    )
    return documents.select("doc_id", row_key().alias("doc")).join(by_text, F.col("doc") == F.col("of")).drop("doc", "of")


def blocks(rows: DataFrame, key: str, most: int) -> list[DataFrame]:
    """Split stored rows by a hash of ``key`` into parts of about ``most`` rows; one part if they are few."""
    parts = -(-rows.count() // most) or 1
    if parts == 1:
        return [rows]
    return [rows.where(F.pmod(F.xxhash64(F.lit("block"), key), F.lit(parts)) == i) for i in range(parts)]


def is_contaminated(hits: DataFrame, part: int = 20) -> Column:
    """Whether at least one word in ``part`` is benchmark text."""
    return (hits["n_hit"] > 0) & (part * hits["n_hit"] >= hits["n_words"])
