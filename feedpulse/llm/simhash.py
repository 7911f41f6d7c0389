"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Two fingerprints link if they differ in at most
``radius`` bits, and a document's component holds all that it reaches by links.

Candidates come from tables of masked fingerprints. Every bit position gets a
non-zero vector of ``radius + 1`` bits; the mask of a table ``v`` keeps the
positions whose vector has an odd product with ``v``. For any ``radius``
positions some ``v`` has even products with all of them, so the masked
fingerprints of a linked pair are equal in at least one table.

Fingerprints that share a table entry with another one are then linked exactly
and without comparing pairs: each lists all fingerprints within half the
radius, and two lists have a common member just when the pair is within the
radius. The work grows with the number of fingerprints, also in huge groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.llm.text import text_function
from feedpulse.sources.sinks import durable

BITS = 64
SEED = 42


def signed(value: int) -> int:
    """A 64-bit pattern as the long that Spark stores."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text as a signed long; 0 if it has no words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(first))
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any given ``radius`` bit positions."""
    vectors = (1 << (radius + 1)) - 1
    of_bit = [i % vectors + 1 for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in range(1, vectors + 1)]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (u, v), u > v, that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct ``print`` values with a ``node`` id each.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(signed(m))).alias("kept")) for t, m in enumerate(covering_masks(radius))])
    entries = prints.select("node", "print", F.explode(tables).alias("e")).select("node", "print", "e.*")
    shared = entries.groupBy("t", "kept").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    candidates = entries.join(shared, ["t", "kept"], "left_semi").select("node", "print").distinct()

    flips = [signed(sum(1 << i for i in c)) for n in range(radius // 2 + 1) for c in combinations(range(BITS), n)]
    around = candidates.select("node", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"), "print").select("node", F.col("print").bitwiseXOR(F.col("flip")).alias("near"))
    meeting = around.groupBy("near").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v < last").select("near", "v")
    return around.join(meeting, "near").where("node > v").select(F.col("node").alias("u"), "v").distinct()


def join_uneven(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join of stored ``rows`` with ``groups``, stored with one row per ``key`` and its number ``n`` of rows.

    Groups of more than a thousandth of all rows, so fewer than a thousand,
    are broadcast; no task has to take one whole.
    """
    many = rows.count() / 1000
    large = F.broadcast(groups.where(F.col("n") > many).drop("n"))
    others = rows.join(large, key, "left_anti").join(groups.where(F.col("n") <= many).drop("n"), key)
    return others.unionByName(rows.join(large, key))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component id is the smallest id among the documents reachable by
    links. Null, empty and blank texts have fingerprint zero and link like
    any other; a text of fewer words than a shingle is one shingle. Repeated
    rows stay. Rows with a null id link others but never name a component; one
    without any id has a null component id. Ids may be of any type with an order.
    """
    read = text_function("print long", lambda: lambda texts: [(fingerprint(t, shingle),) for t in texts])
    marked = durable(docs.select(F.col(id_column).alias("doc_id"), read(F.col(text_column))["print"].alias("print")))
    prints = durable(marked.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    roots = connected_components(links(prints.select(F.col("print").alias("node"), "print"), radius))
    linked = durable(prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("component", "print")))
    names = durable(linked.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")))
    named = durable(join_uneven(linked.select("print", F.col("n").alias("of_print"), "root"), names, "root").select("print", "component_id", F.col("of_print").alias("n")))
    return join_uneven(marked, named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
