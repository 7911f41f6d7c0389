"""Exact quantiles without gathering a group into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not hold for a group of millions of users. Here an
approximate sketch (``percentile_approx``) first brackets each wanted order
statistic; one pass then counts the values below the bracket and groups the
few values inside it, and a small window over those finds the exact order
statistics. Brackets that the sketch missed are recomputed over all of that
group's values, so the result is always exact. With the sketch's rank error
of at most ``N / accuracy`` and brackets ``3 / accuracy`` wide on each side,
a miss is possible only when ``N < (1 + p) * accuracy / 6`` (under 3,000
values at the default accuracy), so the full recomputation never meets a large
group; inside a hit bracket about ``6 N / accuracy`` values are ranked. Quantiles interpolate linearly between order statistics, as
``percentile`` and NumPy's default do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.spread import join_spread
from feedpulse.sources.sinks import durable


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and one column per quantile.

    Groups without a non-null value give no row.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    eps = 3.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))

    lows = [max(0.0, p - eps) for p in probs]
    highs = [min(1.0, p + eps) for p in probs]
    sketch = vals.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", lows + highs, accuracy).alias("_edges"),
    )
    k = len(probs)
    prob_rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(p).alias("_p"),
                F.col("_edges")[i].alias("_lo"),
                F.col("_edges")[k + i].alias("_hi"),
            )
            for i, p in enumerate(probs)
        ]
    )
    brackets = (
        sketch.select(*keys, "n", F.explode(prob_rows).alias("_b"))
        .select(*keys, "n", "_b.*")
        .withColumn("_pos", F.col("_p") * (F.col("n") - 1))
        .withColumn("_r0", F.floor("_pos").cast("long"))
        .withColumn("_r1", F.least(F.col("_r0") + 1, F.col("n") - 1))
        .withColumn("_frac", F.col("_pos") - F.col("_r0"))
    )

    def ranked(rows: DataFrame, zone: F.Column) -> DataFrame:
        # Rows are tagged -1 (below the bracket), 0 (inside) or 1 (above);
        # inside values are grouped by value, so a window over them is small.
        tagged = rows.withColumn("_zone", zone).withColumn("_val", F.when(F.col("_zone") == 0, F.col("_v")))
        # The bracket's own columns depend only on (keys, _i); carrying them
        # through the grouping saves joining the brackets back.
        counted = tagged.groupBy(*keys, "_i", "n", "_r0", "_r1", "_frac", "_zone", "_val").agg(F.sum("_members").alias("_c"))
        w = Window.partitionBy(*keys, "_i").orderBy("_zone", "_val").rowsBetween(Window.unboundedPreceding, 0)
        return counted.withColumn("_end", F.sum("_c").over(w) - 1).withColumn("_start", F.col("_end") - F.col("_c") + 1)

    # Each distinct value meets the bracket of every wanted quantile through an
    # equi-join on the quantile index (and the group keys), spread by value.
    distinct = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_members"))
    per_quantile = distinct.withColumn("_i", F.explode(F.array(*[F.lit(i) for i in range(k)])))
    joined = join_spread(per_quantile, brackets, [*keys, "_i"], "_v")
    first = ranked(
        joined,
        F.when(F.col("_v") < F.col("_lo"), F.lit(-1)).when(F.col("_v") > F.col("_hi"), F.lit(1)).otherwise(F.lit(0)),
    )

    def pick(ranks: DataFrame) -> DataFrame:
        picked = ranks
        hit0 = (F.col("_zone") == 0) & (F.col("_start") <= F.col("_r0")) & (F.col("_r0") <= F.col("_end"))
        hit1 = (F.col("_zone") == 0) & (F.col("_start") <= F.col("_r1")) & (F.col("_r1") <= F.col("_end"))
        return picked.groupBy(*keys, "_i", "n", "_frac").agg(
            F.max(F.when(hit0, F.col("_val"))).alias("_x0"),
            F.max(F.when(hit1, F.col("_val"))).alias("_x1"),
            F.count_if(hit0).alias("_h0"),
            F.count_if(hit1).alias("_h1"),
        )

    # One row per group and quantile: small, and read again below.
    found = durable(pick(first))
    hit = (F.col("_h0") == 1) & (F.col("_h1") == 1)
    exact = found.where(hit)
    missed = found.where(~hit).select(*keys, "_i")
    if missed.limit(1).count():
        # Recompute missed brackets over all values of their group.
        retry_rows = per_quantile.join(brackets.join(missed, [*keys, "_i"], "left_semi"), [*keys, "_i"], "inner")
        exact = exact.unionByName(pick(ranked(retry_rows, F.lit(0))))
    result = exact.withColumn("_q", F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0")))
    return result.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
