"""Mixing sources to target weights that change over the course of training.

Every source has a weight at each moment of training, from 0 (start) to 1
(end). The integral of its weight sets its share of the words. Its documents,
in an order fixed by a hash, follow one another on a line of words that
repeats until the share is filled. The moment at which the source's demand has
used up the words before a document is that document's training position.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.sources.sinks import durable

#: Weights at moments of training, in order of time: [(0.0, 2.0), (1.0, 4.0)] rises from 2 to 4.
Schedule = Sequence[tuple[float, float]]

#: Slices of each source's documents, so that no task needs a whole source.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def areas(schedule: Schedule) -> list[float]:
    """The integral of a schedule up to each of its points; weights hold before the first and after the last."""
    sums = [0.0]
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        sums.append(sums[-1] + (t1 - t0) * (w0 + w1) / 2)
    return sums


def whole(schedule: Schedule) -> Schedule:
    """The schedule with points at 0 and 1."""
    first, last = schedule[0], schedule[-1]
    return [(0.0, first[1])] * (first[0] > 0) + list(schedule) + [(1.0, last[1])] * (last[0] < 1)


def targets(sizes: Mapping, weights: Mapping, share: float, most: float) -> dict:
    """Words to take from each source.

    ``share`` times all words are dealt out by weight. A source stops at
    ``most`` times its own words; what it leaves goes to the others by weight,
    until none is above.
    """
    left, open_sources, dealt = share * sum(sizes.values()), dict(weights), {}
    while open_sources:
        total = sum(open_sources.values())
        full = {s for s, w in open_sources.items() if total and left * w / total >= most * sizes[s]}
        if not full:
            return dealt | {s: left * w / total if total else 0.0 for s, w in open_sources.items()}
        dealt |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources = {s: w for s, w in open_sources.items() if s not in full}
    return dealt


def moment(demand: Column, times: Column, weights: Column, sums: Column) -> Column:
    """When the integral of a schedule reaches ``demand``: the inverse of cumulative demand."""
    k = F.greatest(F.size(F.filter(sums, lambda s: s <= demand)), F.lit(1))
    k = F.least(k, F.size(sums) - 1)
    t0, t1, w0, w1 = F.get(times, k - 1), F.get(times, k), F.get(weights, k - 1), F.get(weights, k)
    area = demand - F.get(sums, k - 1)
    root = w0 + F.sqrt(F.greatest(w0 * w0 + 2 * area * (w1 - w0) / (t1 - t0), F.lit(0.0)))
    return F.when(root > 0, F.least(t0 + 2 * area / root, t1)).otherwise(t0)


def mix(documents: DataFrame, schedules: Callable[[list], Mapping[str | None, Schedule]], share: float, most: int = 2, columns: Sequence[str] = ()) -> DataFrame:
    """Place documents (doc_id, source, text) in training order.

    Returns one row per document with its first ``position``, ``size`` (its
    words), ``source_size``, ``target`` (its source's), ``taken`` (the words
    used, repeats counted), ``copies`` (an array of position and words for
    each use) and ``row``, a struct of the input's ``columns``.

    ``share`` sets the words to use, as a multiple of all words; ``most``
    limits a source to so many times its words. The last use of a source is cut
    where its target ends. Documents not used, among them all without words,
    have a null position. ``schedules`` maps the names of all
    sources, of which a null one is one, to their schedules; the driver holds a
    row for each source. Repeated rows are placed one by one, and the order
    depends only on the rows.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    place = F.xxhash64(F.lit("mix"), "doc_id")
    keyed = documents.select(
        "doc_id", "source", key, place.alias("place"), F.pmod(place, F.lit(SLICES)).alias("slice"), word_count(F.col("text")).alias("size"),
        (F.struct(*columns) if columns else F.lit(None).cast("string")).alias("row"),
    )
    slices = durable(keyed.groupBy("source", "key", "slice").agg(F.sum("size").alias("n")))
    sizes = {r["source"]: r["n"] for r in slices.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    plans = {s: whole(p) for s, p in schedules(list(sizes)).items()}
    goal = targets(sizes, {s: areas(plans[s])[-1] for s in sizes}, share, most)
    sources = spark.createDataFrame(
        [("" if s is None else f"={s}", n, goal[s], [float(t) for t, _ in plans[s]], [float(w) for _, w in plans[s]], areas(plans[s])) for s, n in sizes.items()],
        "key string, source_size long, target double, times array<double>, weights array<double>, sums array<double>",
    )

    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = slices.select("key", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("key", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(begins, ["key", "slice"]).join(F.broadcast(sources), "key")

    begin = F.col("begin") + F.col("within")
    end = F.floor("target")

    def use(n: Column) -> Column:
        at = n * F.col("source_size") + begin
        words = F.greatest(F.lit(0), F.least("size", end - at)).cast("long")
        return F.struct(moment(at / F.greatest("target", F.lit(1.0)) * F.element_at("sums", -1), F.col("times"), F.col("weights"), F.col("sums")).alias("position"), words.alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(most).cast("long")), use), lambda c: c["words"] > 0)
    return (
        placed.withColumn("copies", F.when(F.col("target") > 0, copies).otherwise(F.array().cast("array<struct<position:double,words:bigint>>")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]).alias("taken"),
            "source",
            F.get("copies", F.lit(0))["position"].alias("position"),
            "copies",
            "row",
        )
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """Range-sort the rows of :func:`mix`, or their single uses, by position."""
    return mixed.orderBy("position", "doc_id")
