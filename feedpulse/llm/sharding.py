"""Shards that hold neighbours in several columns at once.

Each column is cut into steps that hold about equally many rows, which places
every row in a cell of a grid. A Hilbert curve visits all cells, each next to
the one before. Cut into runs, it gives shards that each span a short range of
every column, so a reader that filters by any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.sources.sinks import durable


def running_total(rows: DataFrame, order: Sequence[str], amount: Column) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all rows earlier in ``order``, which must not have ties.

    Ranges of rows are summed apart; one row for each is then added up.
    """
    ranged = durable(rows.withColumn("amount", amount).repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("amount").alias("all")).select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("within", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    return summed.join(F.broadcast(parts), "part").withColumn("before", F.col("begin") + F.col("within")).drop("part", "amount", "begin", "within")


def steps(rows: DataFrame, column: str, count: int) -> Column:
    """The step of ``column``, from 0 to ``count`` - 1, as an expression.

    A value's step follows from the share of rows below it. At most one value
    for each step reaches the driver. Nulls are in the lowest.
    """
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    placed = durable(running_total(values, ["value"], F.col("n")))
    total = placed.agg(F.sum("n")).first()[0] or 1
    step = F.floor(F.col("before") * count / total)
    begins = placed.where("value is not null").groupBy(step.alias("step")).agg(F.min("value").alias("value")).collect()
    place = F.lit(0)
    for begin in sorted(begins, key=lambda r: r["step"]):
        place = F.when(F.col(column) >= F.lit(begin["value"]), F.lit(begin["step"])).otherwise(place)
    return place.cast("int")


def hilbert_index(axes: Sequence[Column], bits: int) -> Column:
    """How far along the Hilbert curve the cell at ``axes`` lies, each from 0 to 2^bits - 1, for 2 bits or more (Skilling, 2004)."""
    n = len(axes)
    turns = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, at: Column) -> Column:
        own, first, low = F.get(x, at["axis"]), F.get(x, F.lit(0)), at["bit"] - 1
        is_set = own.bitwiseAND(at["bit"]) != 0
        change = F.when(is_set, low).otherwise(first.bitwiseXOR(own).bitwiseAND(low))
        return F.transform(x, lambda v, i: F.when((i == 0) & (is_set | (at["axis"] != 0)) | (i != 0) & (i == at["axis"]) & ~is_set, v.bitwiseXOR(change)).otherwise(v))

    def woven(x: Column) -> Column:
        places = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, -1, -1) for i in range(n)])
        # Each bit of the index is that of the curve's Gray code, turned by the one before.
        return F.aggregate(places, F.lit(0).cast("long"), lambda index, at: index * 2 + (F.call_function("shiftright", F.get(x, at["axis"]), at["bit"]) + index).bitwiseAND(1))

    return F.aggregate(turns, F.array(*[a.cast("int") for a in axes]), turn, woven)


def shards(rows: DataFrame, columns: Sequence[str], count: int, bits: int = 4) -> DataFrame:
    """Add ``shard``, from 0 to ``count`` - 1, and ``slot``, the row's place in it from 0.

    ``columns`` are cut into 2^``bits`` steps each. Rows follow the curve, and
    within a cell the values of ``columns``; shards differ by at most one row.
    Nulls sort lowest. Repeated rows are placed one by one, so a large group
    of equal rows spreads over as many shards as it fills. An empty table
    gives no rows. Columns of ``rows`` called ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    numbered = durable(rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("number"), *[F.col(c).alias(f"axis{i}") for i, c in enumerate(columns)]))
    axes = [f"axis{i}" for i in range(len(columns))]
    cell = hilbert_index([steps(numbered, a, 1 << bits) for a in axes], bits)
    placed = running_total(numbered.withColumn("cell", cell), ["cell", *axes, "number"], F.lit(1))
    total = numbered.count()
    shard = F.expr(f"before * {count} div {max(total, 1)}")
    begin = F.expr(f"(shard * {total} + {count - 1}) div {count}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("before") - begin).alias("slot"))


def write_shards(rows: DataFrame, columns: Sequence[str], count: int, path: str) -> None:
    """Write :func:`shards` as one file for each, in the folders ``shard=0`` and so on."""
    placed = shards(rows, columns, count)
    placed.repartitionByRange(count, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
