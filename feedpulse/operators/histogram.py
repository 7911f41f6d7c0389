"""Equal-width histograms as counts: the data behind distribution charts.

Bins run from the minimum to the maximum of the values binned together (the
*scope*); bin ``b`` (from 1) covers ``[lo, hi)`` and the last bin also holds
the maximum. ``bins='auto'`` takes the smaller of the Freedman-Diaconis width
``2 * IQR * N^(-1/3)`` and the Sturges width ``range / (log2 N + 1)`` (Sturges
alone when the IQR is 0) and uses ``ceil(range / width)`` bins. A zero range
gives one bin. Every bin of every group is returned, empty ones with count 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.quantiles import exact_quantiles
from feedpulse.operators.spread import join_spread
from feedpulse.sources.sinks import durable


def bin_layout(df: DataFrame, value: str, scope: Sequence[str] = (), bins: int | str = "auto") -> DataFrame:
    """Per scope: ``n, lo_edge, hi_edge, bins`` of the shared equal-width layout."""
    scope = list(scope)
    vals = df.where(F.col(value).isNotNull())
    extent = vals.groupBy(*scope).agg(
        F.count(value).alias("n"),
        F.min(F.col(value).cast("double")).alias("lo_edge"),
        F.max(F.col(value).cast("double")).alias("hi_edge"),
    )
    span = F.col("hi_edge") - F.col("lo_edge")
    if bins == "auto":
        quartiles = exact_quantiles(vals, value, [0.25, 0.75], ["q25", "q75"], scope).drop("n")
        extent = _attach(extent, quartiles, scope)
        sturges = span / (F.log2(F.col("n").cast("double")) + F.lit(1.0))
        iqr = F.col("q75") - F.col("q25")
        fd = F.lit(2.0) * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
        width = F.when(iqr > 0, F.least(fd, sturges)).otherwise(sturges)
        count = F.greatest(F.lit(1), F.ceil(span / width).cast("int"))
        extent = extent.withColumn("bins", F.when(span > 0, count).otherwise(F.lit(1))).drop("q25", "q75")
    else:
        extent = extent.withColumn("bins", F.lit(int(bins)))
        extent = extent.withColumn("bins", F.when(span > 0, F.col("bins")).otherwise(F.lit(1)))
    return extent


def _attach(df: DataFrame, per_scope: DataFrame, scope: list[str], spread_by: str | None = None) -> DataFrame:
    """Adds the columns of ``per_scope`` (one row per scope) to each row of ``df``.

    With no scope the single row is read as a scalar subquery, so no join is
    planned. ``spread_by`` names a column that spreads a scope's many rows
    over the tasks of the join.
    """
    if scope:
        return join_spread(df, per_scope, scope, spread_by) if spread_by else df.join(per_scope, scope)
    fields = [c for c in per_scope.columns]
    row = per_scope.select(F.struct(*fields).alias("_s")).scalar()
    return df.select("*", *[row.getField(c).alias(c) for c in fields])


def _edge(i: F.Column) -> F.Column:
    step = (F.col("hi_edge") - F.col("lo_edge")) / F.col("bins")
    return F.when(i >= F.col("bins"), F.col("hi_edge")).otherwise(i * step + F.col("lo_edge"))


def histogram(
    df: DataFrame,
    value: str,
    scope: Sequence[str] = (),
    group: str | None = None,
    bins: int | str = "auto",
) -> DataFrame:
    """Counts per ``scope``, ``group`` and bin, with ``bin, lo, hi, count``.

    Values of all groups of a scope share one set of bins. NULL values are
    left out. Groups are those present in ``df`` for the scope.
    """
    scope = list(scope)
    keys = scope + ([group] if group else [])
    # One row per scope, read by both the binning and the bin grid: computed once.
    layout = durable(bin_layout(df, value, scope, bins))

    vals = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    placed = _attach(vals, layout, scope, spread_by="_v")
    span = F.col("hi_edge") - F.col("lo_edge")
    raw = F.floor((F.col("_v") - F.col("lo_edge")) * (F.col("bins") / span)).cast("int")
    b0 = F.when(span > 0, F.least(raw, F.col("bins") - 1)).otherwise(F.lit(0))
    placed = placed.withColumn("_b0", b0)
    # Correct floating-point misplacement within an ulp of an edge.
    placed = placed.withColumn(
        "_b0",
        F.when(F.col("_v") < _edge(F.col("_b0")), F.col("_b0") - 1)
        .when((F.col("_v") >= _edge(F.col("_b0") + 1)) & (F.col("_b0") != F.col("bins") - 1), F.col("_b0") + 1)
        .otherwise(F.col("_b0")),
    )
    counts = placed.groupBy(*keys, (F.col("_b0") + 1).alias("bin")).agg(F.sum("_n").alias("count"))

    grid = _attach(df.select(*keys).distinct(), layout, scope) if keys else layout
    grid = grid.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("bins"))))
    grid = grid.withColumn("lo", _edge(F.col("bin") - 1)).withColumn("hi", _edge(F.col("bin")))
    out = grid.join(counts, [*keys, "bin"], "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), "lo", "hi", "count")
