"""Experiment analysis: unit tables, pooled CTR, linearization, Welch's test,
A/A resampling and the Poisson bootstrap.

The unit of analysis is a user of one experiment group. Every operator here
takes the unit table and aggregates it on the executors; resampling is
expressed as an ``explode`` of replicate ids followed by aggregation, with
draws that are hash functions of ``(seed, replicate, group, user)``, so
results do not depend on partitioning and survive task retries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import columns as C
from feedpulse.functions import random as R
from feedpulse.functions.stats import chi_square_p_value, normal_p_value, student_t_p_value, welch_moments, welch_statistics
from feedpulse.operators.spread import join_spread

WELCH_COLUMNS = ("n1", "n2", "mean1", "mean2", "var1", "var2", "t", "df", "p_value")


def user_ctr(feed: DataFrame, first: dt.date, last: dt.date, groups: Sequence[int]) -> DataFrame:
    """Likes, views and CTR per (exp_group, user) over ``first..last`` (UTC dates)."""
    rows = feed.where(C.on_days("time", C.as_date(first), C.as_date(last)) & F.col("exp_group").isin(list(groups)))
    return _units(rows, ["exp_group", "user_id"])


def _units(rows: DataFrame, keys: list[str]) -> DataFrame:
    agg = rows.groupBy(*keys).agg(C.count_action("like").alias("likes"), C.count_action("view").alias("views"))
    return agg.withColumn("ctr", C.ratio("likes", "views"))


def complete_experiments(experiments: DataFrame, kind: str | None = None) -> DataFrame:
    """Registry rows with both groups set and a period that starts before it ends (drafts left out)."""
    rows = experiments.where(
        (F.col("start_date") <= F.col("end_date"))
        & F.col("control_group").isNotNull()
        & F.col("treatment_group").isNotNull()
    )
    return rows.where(F.col("kind") == kind) if kind else rows


def experiment_groups(experiments: DataFrame) -> DataFrame:
    """One row per (experiment, group) with the period: the join side of the unit scan."""
    return experiments.select(
        "experiment_id",
        "start_date",
        "end_date",
        "control_group",
        "treatment_group",
        F.explode(F.array_distinct(F.array("control_group", "treatment_group"))).alias("exp_group"),
    )


def experiment_days(experiments: DataFrame) -> DataFrame:
    """One row per (experiment, group, day of its period)."""
    return experiment_groups(experiments).select(
        "experiment_id", "exp_group", F.explode(F.sequence("start_date", "end_date")).alias("_date")
    )


def experiment_user_ctr(feed: DataFrame, experiments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The unit table of every complete experiment, tagged with ``experiment_id``.

    ``by`` splits each unit by further columns of the log, such as platform.

    The feed scan keeps the overall span of all periods (pushed to Parquet)
    and is first reduced to likes and views per (group, user, day), a
    map-side combined aggregate. Those user-days join the registry expanded
    to (experiment, group, day) on both keys, so experiments may overlap and
    no range condition is needed. A last aggregate sums each experiment's days
    per user.
    """
    days = experiment_days(experiments)
    span = days.agg(F.min("_date").alias("lo"), F.max("_date").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if span is None or span["n"] == 0:
        unit = "experiment_id bigint, exp_group int, user_id bigint, likes bigint, views bigint, ctr double"
        attributes = [f"{c} {feed.schema[c].dataType.simpleString()}" for c in by]
        return feed.sparkSession.createDataFrame([], ", ".join([unit, *attributes]))
    rows = feed.where(C.on_days("time", span["lo"], span["hi"])).withColumn("_date", C.utc_date("time"))
    user_days = rows.groupBy("exp_group", "user_id", "_date", *by).agg(
        C.count_action("like").alias("likes"), C.count_action("view").alias("views")
    )
    joined = user_days.join(days, ["exp_group", "_date"])
    agg = joined.groupBy("experiment_id", "exp_group", "user_id", *by).agg(
        F.sum("likes").alias("likes"), F.sum("views").alias("views")
    )
    return agg.withColumn("ctr", C.ratio("likes", "views")).select(
        "experiment_id", "exp_group", "user_id", "likes", "views", "ctr", *by
    )


def group_ctr(units: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pooled CTR per group: summed likes over summed views (not a mean of user CTRs)."""
    agg = units.groupBy(*keys, "exp_group").agg(
        F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views")
    )
    return agg.withColumn("ctr", C.ratio("likes", "views"))


def linearize(units: DataFrame, control: int) -> DataFrame:
    """Adds ``linearized_likes = likes - views * control_ctr`` to every unit.

    ``control_ctr`` is the pooled CTR of group ``control``, used for both
    groups: a single value, read as a scalar subquery.
    """
    rate = units.where(F.col("exp_group") == control).agg(C.ratio(F.sum("likes"), F.sum("views"))).scalar()
    return units.withColumn("linearized_likes", F.col("likes") - F.col("views") * rate)


def linearize_experiments(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """As :func:`linearize` for units of many experiments, each with its own control's CTR.

    An experiment's users are spread over many join keys, so a large
    experiment is never gathered into one task.
    """
    pooled = group_ctr(units, ["experiment_id"]).withColumnRenamed("exp_group", "control_group")
    rates = experiments.select("experiment_id", "control_group").join(pooled, ["experiment_id", "control_group"], "left")
    joined = join_spread(units, rates.select("experiment_id", F.col("ctr").alias("_rate")), ["experiment_id"], "user_id")
    return joined.withColumn("linearized_likes", F.col("likes") - F.col("views") * F.col("_rate")).drop("_rate")


def welch_test(
    units: DataFrame,
    metric: str,
    control: int | Column,
    treatment: int | Column,
    keys: Sequence[str] = (),
    group: str = "exp_group",
) -> DataFrame:
    """Welch's two-sample t-test of ``metric`` between two groups, per ``keys``.

    Returns sizes, means and sample variances of both groups with ``t``,
    ``df`` and the two-sided ``p_value``; statistics are NULL when a group has
    fewer than two values or both variances are zero.
    """
    moments = units.groupBy(*keys).agg(*welch_moments(F.col(metric), F.col(group), control, treatment))
    return with_welch(moments)


def with_welch(moments: DataFrame) -> DataFrame:
    """Adds ``t, df, p_value`` to rows holding ``n1, n2, mean1, mean2, var1, var2``."""
    t, dof = welch_statistics(*(F.col(c) for c in ("n1", "n2", "mean1", "mean2", "var1", "var2")))
    out = moments.withColumn("t", t).withColumn("df", dof)
    return out.withColumn("p_value", student_t_p_value(F.col("t"), F.col("df")))


def compare_metrics(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch tests of ``ctr`` and ``linearized_likes`` for each experiment.

    ``units`` is the unit table tagged with ``experiment_id``; each
    experiment's own control CTR ``r`` linearizes its likes. The test needs
    only the mean and variance of ``likes - r * views``, which follow from the
    moments of likes and views, so the users are reduced to one row per group
    before anything is joined.
    """
    likes, views = F.col("likes").cast("double"), F.col("views").cast("double")
    moments = units.groupBy("experiment_id", "exp_group").agg(
        C.ratio(F.sum("likes"), F.sum("views")).alias("rate"),
        F.struct(F.count("ctr").alias("n"), F.avg("ctr").alias("mean"), F.var_samp("ctr").alias("var")).alias("ctr"),
        F.count(F.lit(1)).alias("n"),
        F.avg(likes).alias("likes"),
        F.avg(views).alias("views"),
        F.var_samp(likes).alias("var_likes"),
        F.var_samp(views).alias("var_views"),
        F.covar_samp(likes, views).alias("covar"),
    )
    keys = ["experiment_id", "control_group", "treatment_group"]
    group = F.struct(*[c for c in moments.columns if c != "experiment_id"])
    pairs = (
        moments.join(experiments.select(*keys), "experiment_id")
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("exp_group") == F.col("control_group"), group)).alias("control"),
            F.max(F.when(F.col("exp_group") == F.col("treatment_group"), group)).alias("treatment"),
        )
    )
    rate = F.col("control.rate")

    def linearized(side: Column) -> Column:
        scale = side["var_likes"] + rate * rate * side["var_views"]
        var = scale - 2 * rate * side["covar"]
        # Below the rounding error of its terms, the variance is zero.
        var = F.when(var > 1e-12 * scale, var).when(var.isNotNull(), F.lit(0.0))
        return F.struct(F.when(rate.isNotNull(), side["n"]).alias("n"), (side["likes"] - rate * side["views"]).alias("mean"), var.alias("var"))

    control, treatment = F.col("control"), F.col("treatment")
    tests = F.array(
        F.struct(F.lit("ctr").alias("metric"), control["ctr"].alias("a"), treatment["ctr"].alias("b")),
        F.struct(F.lit("linearized_likes").alias("metric"), linearized(control).alias("a"), linearized(treatment).alias("b")),
    )
    sides = [
        F.coalesce(F.col(f"t.{side}.n"), F.lit(0)).alias(f"n{i}") if field == "n" else F.col(f"t.{side}.{field}").alias(f"{field}{i}")
        for field in ("n", "mean", "var")
        for i, side in enumerate("ab", 1)
    ]
    both = pairs.select(*keys, F.explode(tests).alias("t")).select(*keys, "t.metric", *sides)
    return with_welch(both).select("experiment_id", "metric", "control_group", "treatment_group", *WELCH_COLUMNS)


def rank_test(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Mann-Whitney's test of ``ctr`` between the groups of each experiment.

    Users are first counted by experiment and distinct rate. A running sum over
    the rates then tells how many controls lie below each, so users are never
    sorted and ties need no special care.
    """
    group, rated = F.col("exp_group"), F.col("ctr").isNotNull()
    counts = (
        units.join(experiments.select("experiment_id", "control_group", "treatment_group"), "experiment_id")
        .groupBy("experiment_id", "ctr")
        .agg(F.count_if(rated & (group == F.col("control_group"))).alias("c"), F.count_if(rated & (group == F.col("treatment_group"))).alias("t"))
    )
    below = Window.partitionBy("experiment_id").orderBy("ctr").rowsBetween(Window.unboundedPreceding, -1)
    same = (F.col("c") + F.col("t")).cast("double")
    sums = (
        counts.withColumn("below", F.coalesce(F.sum("c").over(below), F.lit(0)))
        .groupBy("experiment_id")
        .agg(
            F.sum("c").alias("n1"),
            F.sum("t").alias("n2"),
            F.sum(F.col("t").cast("double") * (F.col("below") + F.col("c") / 2)).alias("u"),
            F.sum(same * same * same - same).alias("ties"),
        )
    )
    pairs, n = F.col("n1").cast("double") * F.col("n2"), (F.col("n1") + F.col("n2")).cast("double")
    variance = F.when((pairs > 0) & (n > 1), pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    # Below the rounding error of its terms, the variance is zero.
    z = F.when(variance > 1e-12 * pairs * n, (F.col("u") - pairs / 2) / F.sqrt(variance))
    tested = sums.withColumn("superiority", C.ratio(F.col("u"), pairs)).withColumn("z", z).withColumn("p_value", normal_p_value(F.col("z")))
    return tested.select("experiment_id", "n1", "n2", "u", "superiority", "z", "p_value")


def with_earlier_behaviour(units: DataFrame, feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add ``likes_before`` and ``views_before``: each user's counters in as many days before the experiment as it has.

    The log is reduced to one row per user and day before it meets the
    experiments' days; rows of any group count.
    """
    length = F.datediff("end_date", "start_date") + 1
    days = experiments.select("experiment_id", F.explode(F.sequence(F.date_sub("start_date", length), F.date_sub("start_date", F.lit(1)))).alias("_date"))
    span = days.agg(F.min("_date").alias("lo"), F.max("_date").alias("hi")).first()
    rows = feed.where(C.on_days("time", span["lo"], span["hi"]) if span["lo"] else F.lit(False))
    user_days = rows.groupBy("user_id", C.utc_date("time").alias("_date")).agg(C.count_action("like").alias("likes"), C.count_action("view").alias("views"))
    before = user_days.join(days, "_date").groupBy("experiment_id", "user_id").agg(F.sum("likes").alias("likes_before"), F.sum("views").alias("views_before"))
    return units.join(before, ["experiment_id", "user_id"], "left").fillna(0, subset=["likes_before", "views_before"])


def adjusted_test(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch's test of linearized likes less what earlier behaviour explains.

    ``y`` is a unit's linearized likes and ``x`` the same of the days before.
    ``theta``, the slope of ``y`` over ``x`` in both groups together, removes
    the part of ``y`` that users brought along. The test needs only the
    groups' moments of ``x`` and ``y``, so users are reduced to one row per
    group.
    """
    keys = ["experiment_id", "control_group", "treatment_group"]
    pooled = group_ctr(units, ["experiment_id"]).select("experiment_id", F.col("exp_group").alias("control_group"), F.col("ctr").alias("_rate"))
    rates = experiments.select(*keys).join(pooled, ["experiment_id", "control_group"], "left")
    x, y = F.col("likes_before") - F.col("views_before") * F.col("_rate"), F.col("likes") - F.col("views") * F.col("_rate")
    values = join_spread(units, rates, ["experiment_id"], "user_id").select(*keys, "exp_group", x.alias("x"), y.alias("y"))
    x, y = F.col("x"), F.col("y")
    sides = []
    for side, group in enumerate(("control_group", "treatment_group"), 1):
        own_x, own_y = (F.when(F.col("exp_group") == F.col(group), v) for v in (x, y))
        moments = (F.count(own_y), F.avg(own_x), F.avg(own_y), F.var_samp(own_x), F.var_samp(own_y), F.covar_samp(own_x, own_y))
        sides += [m.alias(f"{name}{side}") for name, m in zip(("n", "x", "y", "xx", "yy", "xy"), moments)]
    both = values.groupBy(*keys).agg(F.covar_samp(x, y).alias("xy"), F.var_samp(x).alias("xx"), F.avg(x).alias("x"), F.count(y).alias("n"), *sides)
    theta = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).when(F.col("n") > 0, F.lit(0.0))
    tested = both.withColumn("theta", theta)
    t, df = welch_statistics(*(F.col(c) for c in ("n1", "n2", "y1", "y2", "yy1", "yy2")))
    tested = tested.withColumn("p_unadjusted", student_t_p_value(t, df))
    for side in "12":
        mean = F.col(f"y{side}") - F.col("theta") * (F.col(f"x{side}") - F.col("x"))
        scale = F.col(f"yy{side}") + F.col("theta") * F.col("theta") * F.col(f"xx{side}")
        var = scale - 2 * F.col("theta") * F.col(f"xy{side}")
        # Below the rounding error of its terms, the variance is zero.
        var = F.when(var > 1e-12 * scale, var).when(var.isNotNull(), F.lit(0.0))
        tested = tested.withColumn(f"mean{side}", mean).withColumn(f"var{side}", var)
    return with_welch(tested).select(*keys, "theta", *WELCH_COLUMNS, "p_unadjusted")


class GroupTooSmall(ValueError):
    """Raised when a group has fewer units than the requested sample size."""


def dense_index(units: DataFrame, group: str = "exp_group", order: str = "user_id", partitions: int | None = None) -> DataFrame:
    """Adds ``idx``: the 0-based rank of each row by ``order`` within its group.

    Rows are range-partitioned by (group, order) and sorted within each
    partition; each row's rank is its partition's offset within the group
    plus its position there. No group is gathered into one task, and the
    rank depends only on the data, not on how it was partitioned. The
    positions are stored before they are counted: range boundaries are
    sampled, so partitioning a second time would move rows.
    """
    from feedpulse.sources.sinks import durable

    spark = units.sparkSession
    parts = partitions or spark.sparkContext.defaultParallelism
    ordered = units.repartitionByRange(parts, group, order).sortWithinPartitions(group, order)
    positioned = durable(ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()))
    counts = positioned.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    indexed = positioned.join(offsets.select(group, "_pid", "_offset", "_first"), [group, "_pid"])
    idx = F.col("_offset") + F.col("_pos") - F.col("_first")
    return indexed.withColumn("idx", idx).drop("_pid", "_pos", "_offset", "_first")


def sample_indices(spark, sizes: dict, sample_size: int, replicates: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``(replicate, exp_group, idx)``: per replicate and group, ``sample_size``
    distinct indices drawn uniformly from ``[0, size)`` without replacement.

    Replicate ids are spread over the cluster and each task draws its
    replicates with NumPy, seeded by ``(seed, replicate, group)``, so a draw
    is the same on any layout and after any retry. Work and output grow with
    ``replicates * sample_size``, not with the group sizes.
    """
    import numpy as np
    import pandas as pd

    parts = partitions or spark.sparkContext.defaultParallelism
    groups = sorted(sizes)

    def draw(batches):
        for batch in batches:
            frames = []
            for r in batch["replicate"].to_numpy():
                for g in groups:
                    rng = np.random.default_rng([seed, int(r), int(g)])
                    picked = rng.choice(sizes[g], size=sample_size, replace=False)
                    frames.append(pd.DataFrame({"replicate": np.int32(r), "exp_group": np.int32(g), "idx": picked.astype("int64")}))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    reps = spark.range(replicates).select(F.col("id").cast("int").alias("replicate")).repartition(parts)
    return reps.mapInPandas(draw, "replicate int, exp_group int, idx bigint")


def aa_pvalues(
    units: DataFrame,
    control: int,
    treatment: int,
    sample_size: int = 500,
    replicates: int = 10_000,
    seed: int = 1,
    metric: str = "ctr",
    partitions: int | None = None,
) -> DataFrame:
    """Welch tests on ``replicates`` independent samples of ``sample_size``
    units per group, drawn uniformly without replacement.

    Units get a dense index per group (see :func:`dense_index`), which is
    checkpointed so every replicate sees one fixed numbering; the drawn
    indices (:func:`sample_indices`) are joined back to the units and each
    replicate's two samples are tested. Fails with :class:`GroupTooSmall`
    when a group has fewer than ``sample_size`` units.
    """
    from feedpulse.sources.sinks import durable

    k = int(sample_size)
    pool = units.where(F.col("exp_group").isin(control, treatment)).select("exp_group", "user_id", F.col(metric).alias("_m"))
    indexed = durable(dense_index(pool, partitions=partitions))
    # One row per group: the sizes decide the draws.
    sizes = {r["exp_group"]: r["n"] for r in indexed.groupBy("exp_group").agg(F.count(F.lit(1)).alias("n")).collect()}
    for g in (control, treatment):
        if sizes.get(g, 0) < k:
            raise GroupTooSmall(f"group {g} has {sizes.get(g, 0)} units, fewer than the sample size {k}")
    draws = sample_indices(units.sparkSession, {control: sizes[control], treatment: sizes[treatment]}, k, replicates, seed, partitions)
    # The draw count is only known at run time (the planner would estimate it
    # from the replicate ids), so the join is pinned to a sort-merge join,
    # which can spill, instead of broadcasting the draws.
    sample = draws.join(indexed.hint("merge"), ["exp_group", "idx"])
    tests = welch_test(sample, "_m", control, treatment, keys=["replicate"])
    return tests.select("replicate", "n1", "n2", "mean1", "mean2", "t", "df", "p_value")


def false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Replicates, those with ``p_value <= alpha``, and their share.

    NULL p-values count as replicates and are not significant.
    """
    agg = pvalues.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.count_if(F.col("p_value") <= F.lit(alpha)).alias("significant"),
    )
    return agg.withColumn("rate", C.ratio("significant", "replicates"))


def poisson_bootstrap(
    units: DataFrame,
    replicates: int = 2000,
    seed: int = 1234,
    keys: Sequence[str] = ("exp_group",),
    partitions: int | None = None,
) -> DataFrame:
    """Pooled CTR of each group in ``replicates`` Poisson(1) bootstrap replicates.

    Each unit gets an independent Poisson(1) weight per replicate, shared by
    its likes and views; the replicate CTR is ``sum(w*likes) / sum(w*views)``.

    Units with the same (group, likes, views) contribute ``(likes, views)``
    times the sum of their weights, and a sum of ``m`` independent Poisson(1)
    weights is Poisson(``m``). So the units are first counted per such class
    (a map-side combined aggregate), and each class draws one Poisson(``m``)
    weight per replicate: the replicate sums have exactly the distribution of
    the per-unit bootstrap, while the work grows with the number of distinct
    classes instead of the number of users. Each class draws its replicates
    with NumPy from a generator seeded by ``seed`` and a hash of the class,
    so draws do not depend on partitioning or retries; each task adds its
    classes up per (group, replicate) before the shuffle.
    """
    return bootstrap_classes(unit_classes(units, keys), replicates, seed, keys, partitions)


def unit_classes(units: DataFrame, keys: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Units counted (``members``) per distinct likes and views of each group."""
    return units.groupBy(*keys, "likes", "views").agg(F.count(F.lit(1)).alias("members"))


def bootstrap_classes(
    classes: DataFrame, replicates: int, seed: int, keys: Sequence[str] = ("exp_group",), partitions: int | None = None
) -> DataFrame:
    """The replicates of :func:`poisson_bootstrap` from the counts of :func:`unit_classes`."""
    import numpy as np
    import pandas as pd

    keys = list(keys)
    parts = partitions or classes.sparkSession.sparkContext.defaultParallelism
    classes = classes.withColumn("class_seed", R.hash64(seed, *[F.col(c) for c in keys], F.col("likes"), F.col("views")))
    key_types = {f.name: f.dataType.simpleString() for f in classes.schema.fields if f.name in keys}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + ["replicate int", "_likes bigint", "_views bigint"])

    def draw(batches):
        totals: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            key_values = zip(*[batch[k].tolist() for k in keys])
            columns = zip(key_values, batch["class_seed"].tolist(), batch["members"].tolist(), batch["likes"].tolist(), batch["views"].tolist())
            for key, class_seed, members, like_count, view_count in columns:
                rng = np.random.default_rng([seed, class_seed & 0xFFFFFFFF, (class_seed >> 32) & 0xFFFFFFFF])
                w = rng.poisson(members, size=replicates).astype(np.int64)
                likes, views = totals.setdefault(key, (np.zeros(replicates, np.int64), np.zeros(replicates, np.int64)))
                likes += w * like_count
                views += w * view_count
        for key, (likes, views) in totals.items():
            frame = {k: [v] * replicates for k, v in zip(keys, key)}
            frame.update(replicate=np.arange(replicates, dtype=np.int32), _likes=likes, _views=views)
            yield pd.DataFrame(frame)

    partial = classes.repartition(parts).mapInPandas(draw, schema)
    agg = partial.groupBy(*keys, "replicate").agg(F.sum("_likes").alias("_likes"), F.sum("_views").alias("_views"))
    return agg.select(*keys, "replicate", C.ratio("_likes", "_views").alias("ctr"))


def ctr_difference(
    units: DataFrame, experiments: DataFrame, replicates: int = 2000, seed: int = 1234, level: float = 0.95
) -> DataFrame:
    """Treatment minus control pooled CTR of each experiment, with a bootstrap interval.

    ``lo`` and ``hi`` bound the central ``level`` of the replicate differences.
    Replicates without views in a group are skipped; an experiment without
    units keeps its row, with NULL rates.
    """
    from feedpulse.sources.sinks import durable

    keys = ["experiment_id", "exp_group"]
    classes = durable(unit_classes(units, keys))
    pooled = classes.groupBy(*keys).agg(
        C.ratio(F.sum(F.col("likes") * F.col("members")), F.sum(F.col("views") * F.col("members"))).alias("ctr")
    )
    replicated = bootstrap_classes(classes, replicates, seed, keys)
    rates = pooled.withColumn("replicate", F.lit(None).cast("int")).unionByName(replicated)
    pairs = ["experiment_id", "control_group", "treatment_group"]
    registry = experiments.select(*pairs)
    sides = (
        rates.join(registry, "experiment_id")
        .groupBy(*pairs, "replicate")
        .agg(
            F.max(F.when(F.col("exp_group") == F.col("control_group"), F.col("ctr"))).alias("control_ctr"),
            F.max(F.when(F.col("exp_group") == F.col("treatment_group"), F.col("ctr"))).alias("treatment_ctr"),
        )
        .withColumn("difference", F.col("treatment_ctr") - F.col("control_ctr"))
    )
    measured = F.col("replicate").isNull()
    drawn = F.when(~measured, F.col("difference"))
    tail = (1 - level) / 2
    found = sides.groupBy(*pairs).agg(
        *[F.max(F.when(measured, F.col(c))).alias(c) for c in ("control_ctr", "treatment_ctr", "difference")],
        F.percentile(drawn, tail).alias("lo"),
        F.percentile(drawn, 1 - tail).alias("hi"),
    )
    return registry.join(found, pairs, "left")


def split_balance(feed: DataFrame, experiments: DataFrame, attributes: Sequence[str] = ("os", "gender", "age")) -> DataFrame:
    """Chi-square checks of each experiment's split: equal sizes, and the same mix of attributes.

    Row ``users`` compares the sizes of the two groups. Each attribute's row
    tests whether both groups have the same share of every value; a user
    counts once per group under each value on their rows, NULL being a value.
    A mix is not tested (NULL) if a group is empty or only one value occurs.
    """
    registry = experiments.select("experiment_id", "control_group", "treatment_group")
    values = [F.struct(F.lit("users").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    values += [F.struct(F.lit(a).alias("dimension"), F.col(a).cast("string").alias("value")) for a in attributes]
    seen = (
        experiment_user_ctr(feed, experiments, by=attributes)
        .select("experiment_id", "exp_group", "user_id", F.explode(F.array(*values)).alias("v"))
        .groupBy("experiment_id", "v.dimension", "v.value", "user_id")
        .agg(F.collect_set("exp_group").alias("groups"))
    )
    # Users alike in dimension, value and groups are counted before the registry is joined.
    alike = seen.groupBy("experiment_id", "dimension", "value", F.sort_array("groups").alias("groups")).agg(F.count(F.lit(1)).alias("users"))
    in_control = F.array_contains("groups", F.col("control_group"))
    in_treatment = F.array_contains("groups", F.col("treatment_group"))
    counts = (
        alike.join(registry, "experiment_id")
        .groupBy("experiment_id", "dimension", "value")
        .agg(*[
            F.sum(F.when(c, F.col("users")).otherwise(0)).alias(n)
            for n, c in (("o1", in_control), ("o2", in_treatment), ("both", in_control & in_treatment))
        ])
    )
    table = Window.partitionBy("experiment_id", "dimension")
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    gap = F.col("o1") * n2 - F.col("o2") * n1
    tests = (
        counts.withColumn("n1", F.sum("o1").over(table))
        .withColumn("n2", F.sum("o2").over(table))
        .groupBy("experiment_id", "dimension", "n1", "n2")
        .agg(
            F.sum(F.try_divide(gap * gap, n1 * n2 * (F.col("o1") + F.col("o2")))).alias("mix"),
            (F.count(F.lit(1)) - 1).cast("int").alias("values"),
            F.max("both").alias("both"),
        )
    )
    sizes = F.col("dimension") == "users"
    testable = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("values") > 0)
    judged = tests.select(
        "experiment_id",
        "dimension",
        *[
            F.max(F.when(sizes, F.col(c))).over(Window.partitionBy("experiment_id")).alias(name)
            for c, name in (("n1", "control_users"), ("n2", "treatment_users"), ("both", "users_in_both"))
        ],
        F.when(sizes, (n1 - n2) * (n1 - n2) / (n1 + n2)).when(testable, F.col("mix")).alias("chi2"),
        F.when(sizes, F.lit(1)).when(testable, F.col("values")).alias("df"),
    )
    return judged.withColumn("p_value", chi_square_p_value(F.col("chi2"), F.col("df")))


# Standard normal quantiles of a two-sided test at level 0.05 with power 0.8.
SIGNIFICANCE_QUANTILE = 1.959964
POWER_QUANTILE = 0.841621


def duration_plan(feed: DataFrame, last: dt.date, longest: int = 28, control: int = 0) -> DataFrame:
    """The smallest change each run length could detect, for user CTR and likes per user.

    Takes the users of group ``control`` over the 1 to ``longest`` days ending
    with ``last``. The log is scanned once: each user's totals are summed day
    by day, going back from ``last``, and stand for every length up to their
    next active day.
    """
    rows = feed.where(C.on_days("time", last - dt.timedelta(days=longest - 1), last) & (F.col("exp_group") == control))
    length = (F.datediff(F.lit(last), C.utc_date("time")) + 1).alias("length")
    by_day = rows.groupBy("user_id", length).agg(C.count_action("like").alias("likes"), C.count_action("view").alias("views"))
    back = Window.partitionBy("user_id").orderBy("length")
    until = F.coalesce(F.lead("length").over(back) - 1, F.lit(longest))
    totals = by_day.select(
        F.sum("likes").over(back).alias("likes"), F.sum("views").over(back).alias("views"), F.sequence("length", until).alias("lengths")
    )
    series = F.array(
        F.struct(F.lit("ctr").alias("metric"), C.ratio("likes", "views").alias("value")),
        F.struct(F.lit("likes").alias("metric"), F.col("likes").cast("double").alias("value")),
    )
    values = totals.select("lengths", F.explode(series).alias("s")).select(F.explode("lengths").alias("days"), "s.*")
    moments = values.groupBy("metric", "days").agg(
        F.count("value").alias("users"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance")
    )
    grid = feed.sparkSession.range(1, longest + 1).select(
        F.explode(F.array(F.lit("ctr"), F.lit("likes"))).alias("metric"), F.col("id").cast("int").alias("days")
    )
    out = grid.join(moments, ["metric", "days"], "left").fillna(0, ["users"])
    detectable = (SIGNIFICANCE_QUANTILE + POWER_QUANTILE) * F.sqrt(F.try_divide(2 * F.col("variance"), F.col("users")))
    return out.withColumn("detectable", detectable).withColumn("relative", C.ratio("detectable", "mean"))
