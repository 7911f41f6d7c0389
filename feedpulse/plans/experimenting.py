"""Experiment analyses over the feed log and the experiment registry, as jobs.

The registry gives each experiment's period and groups; a job looks up its
experiment (one row), builds the per-user unit table on the executors and
runs its tests, resampling and histograms there. The report jobs store their
replicate, test and histogram tables and return a one-line summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import columns as C
from feedpulse.operators import experiments as X
from feedpulse.operators.histogram import histogram
from feedpulse.sources import sinks, tables

PERIOD = (dt.date(2022, 11, 2), dt.date(2022, 11, 8))
GROUPS = (1, 2)
AA_EXPERIMENT = 101
AB_EXPERIMENT = 102


def experiment(spark: SparkSession, data_dir: str, experiment_id: int) -> dict:
    """One complete registry row as a dict; fails for unknown or draft experiments."""
    registry = X.complete_experiments(tables.read_experiments(spark, data_dir))
    rows = registry.where(F.col("experiment_id") == experiment_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"experiment {experiment_id} is not a single complete registry row")
    return rows[0].asDict()


def _units_of(spark: SparkSession, data_dir: str, exp: dict) -> DataFrame:
    return X.user_ctr(
        tables.read_feed(spark, data_dir), exp["start_date"], exp["end_date"], [exp["control_group"], exp["treatment_group"]]
    )


def user_ctr(spark: SparkSession, data_dir: str, first: dt.date = PERIOD[0], last: dt.date = PERIOD[1], groups=GROUPS) -> DataFrame:
    """Per-user likes, views and CTR of two groups over a period."""
    return X.user_ctr(tables.read_feed(spark, data_dir), first, last, groups).select(
        "exp_group", "user_id", "likes", "views", "ctr"
    )


def experiment_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit table of every complete experiment of the registry."""
    registry = X.complete_experiments(tables.read_experiments(spark, data_dir))
    return X.experiment_user_ctr(tables.read_feed(spark, data_dir), registry)


def group_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled CTR of each group of the default unit table."""
    return X.group_ctr(user_ctr(spark, data_dir)).select("exp_group", "users", "likes", "views", "ctr")


def linearize(spark: SparkSession, data_dir: str, control: int = GROUPS[0]) -> DataFrame:
    """Linearized likes of every unit, with the control's pooled CTR.

    The units are stored first: both the rate and the result read them, and the log is scanned once.
    """
    return X.linearize(sinks.durable(user_ctr(spark, data_dir)), control)


def welch_test(spark: SparkSession, data_dir: str, metric: str = "ctr", control: int = GROUPS[0], treatment: int = GROUPS[1]) -> DataFrame:
    """Welch's test of a unit metric between two groups."""
    tests = X.welch_test(user_ctr(spark, data_dir), metric, control, treatment)
    return tests.select(
        F.lit(metric).alias("metric"),
        F.lit(control).alias("control_group"),
        F.lit(treatment).alias("treatment_group"),
        *X.WELCH_COLUMNS,
    )


def _ab_units(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    registry = X.complete_experiments(tables.read_experiments(spark, data_dir), kind="ab")
    return X.experiment_user_ctr(tables.read_feed(spark, data_dir), registry), registry


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests of CTR and linearized likes for every A/B experiment."""
    units, registry = _ab_units(spark, data_dir)
    return X.compare_metrics(units, registry)


def experiment_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney's test of user CTR between the groups of every complete experiment."""
    registry = X.complete_experiments(tables.read_experiments(spark, data_dir))
    return X.rank_test(X.experiment_user_ctr(tables.read_feed(spark, data_dir), registry), registry)


def experiment_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's test of linearized likes, adjusted by the same users' earlier behaviour, for every A/B experiment."""
    units, registry = _ab_units(spark, data_dir)
    known = sinks.durable(X.with_earlier_behaviour(units, tables.read_feed(spark, data_dir), registry))
    return X.adjusted_test(known, registry)


def ab_ctr_difference(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = 1234) -> DataFrame:
    """Difference of pooled CTR between the groups of every A/B experiment, with its 95% bootstrap interval."""
    units, _ = _ab_units(spark, data_dir)
    planned = tables.read_experiments(spark, data_dir).where(F.col("kind") == "ab")
    planned = planned.dropna(subset=["start_date", "end_date", "control_group", "treatment_group"])
    return X.ctr_difference(units, planned, replicates, seed)


def experiment_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sizes, users seen in both groups and chi-square checks of every experiment's split."""
    registry = X.complete_experiments(tables.read_experiments(spark, data_dir))
    return X.split_balance(tables.read_feed(spark, data_dir), registry)


def experiment_duration_plan(spark: SparkSession, data_dir: str, last: dt.date = dt.date(2022, 12, 13), longest: int = 28) -> DataFrame:
    """The smallest change in user CTR and likes per user that runs of 1 to ``longest`` days could detect."""
    return X.duration_plan(tables.read_feed(spark, data_dir), last, longest)


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    experiment_id: int = AA_EXPERIMENT,
    sample_size: int = 500,
    replicates: int = 10_000,
    seed: int = 1,
) -> DataFrame:
    """Welch p-values of repeated fixed-size samples from an A/A split."""
    exp = experiment(spark, data_dir, experiment_id)
    units = _units_of(spark, data_dir, exp)
    return X.aa_pvalues(units, exp["control_group"], exp["treatment_group"], sample_size, replicates, seed)


def aa_false_positive_rate(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Share of A/A replicates significant at ``alpha``."""
    return X.false_positive_rate(aa_pvalues(spark, data_dir), alpha)


def poisson_bootstrap(
    spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, replicates: int = 2000, seed: int = 1234
) -> DataFrame:
    """Poisson bootstrap replicates of each group's pooled CTR."""
    exp = experiment(spark, data_dir, experiment_id)
    return X.poisson_bootstrap(_units_of(spark, data_dir, exp), replicates, seed)


def group_ctr_by_os(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Pooled CTR and distinct users of each group per operating system."""
    exp = experiment(spark, data_dir, experiment_id)
    rows = tables.read_feed(spark, data_dir).where(
        C.on_days("time", exp["start_date"], exp["end_date"])
        & F.col("exp_group").isin(exp["control_group"], exp["treatment_group"])
    )
    agg = rows.groupBy("exp_group", "os").agg(
        F.count_distinct("user_id").alias("users"),
        C.count_action("like").alias("likes"),
        C.count_action("view").alias("views"),
    )
    return agg.withColumn("ctr", C.ratio("likes", "views"))


def user_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """User CTR histogram per group on bins shared by both groups.

    The unit table is read several times (extent, quartiles, binning), so it
    is checkpointed once instead of re-aggregating the feed scan each time.
    """
    return histogram(sinks.durable(user_ctr(spark, data_dir)), "ctr", group="exp_group")


def _ab_histograms(units: DataFrame, registry: DataFrame) -> DataFrame:
    values = sinks.durable(_ab_values(units, registry))
    return histogram(values, "value", scope=["experiment_id", "metric"], group="exp_group")


def _ab_values(units: DataFrame, registry: DataFrame) -> DataFrame:
    """Unit values of CTR and linearized likes per A/B experiment, in long form."""
    return X.linearize_experiments(units, registry).select(
        "experiment_id",
        "exp_group",
        F.explode(
            F.array(
                F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
                F.struct(F.lit("linearized_likes").alias("metric"), F.col("linearized_likes").alias("value")),
            )
        ).alias("_m"),
    ).select("experiment_id", "_m.metric", "exp_group", "_m.value")


def ab_metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of user CTR and linearized likes per A/B experiment and group."""
    return _ab_histograms(*_ab_units(spark, data_dir))


def pvalue_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Forty-bin histogram of the A/A replicate p-values."""
    return histogram(sinks.durable(aa_pvalues(spark, data_dir)), "p_value", bins=bins)


def bootstrap_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each group's bootstrap CTRs, each group on its own range."""
    return histogram(sinks.durable(poisson_bootstrap(spark, data_dir)), "ctr", scope=["exp_group"])


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write a report table (replacing it) and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def aa_test_report(
    spark: SparkSession,
    data_dir: str,
    experiment_id: int = AA_EXPERIMENT,
    sample_size: int = 500,
    replicates: int = 10_000,
    seed: int = 1,
    alpha: float = 0.05,
    folder: str | None = None,
) -> DataFrame:
    """The A/A check job: replicate p-values, their histogram, the false
    positive rate and a conclusion message. The replicate table is stored
    first; the rate and histogram are computed from the stored rows."""
    folder = folder or f"{sinks.dataset_folder(spark, data_dir)}/aa_test_{experiment_id}"
    exp = experiment(spark, data_dir, experiment_id)
    units = _units_of(spark, data_dir, exp)
    pvalues = _store(
        X.aa_pvalues(units, exp["control_group"], exp["treatment_group"], sample_size, replicates, seed), f"{folder}/pvalues"
    )
    _store(histogram(pvalues, "p_value", bins=40), f"{folder}/pvalue_histogram")
    rate = X.false_positive_rate(pvalues, alpha)
    text = F.concat(
        F.lit(f"A/A test of experiment {experiment_id}: "),
        C.percent("rate", 2),
        F.lit(f" of {replicates} replicates had p <= {alpha}; the split works if this is near {alpha:.0%}."),
    )
    return rate.select(F.lit(experiment_id).cast("bigint").alias("experiment_id"), "replicates", "significant", "rate", text.alias("text"))


def ab_bootstrap_report(
    spark: SparkSession,
    data_dir: str,
    experiment_id: int = AB_EXPERIMENT,
    replicates: int = 2000,
    seed: int = 1234,
    folder: str | None = None,
) -> DataFrame:
    """The A/B bootstrap job: unit CTR histogram, bootstrap replicates and
    their histogram are stored; the pooled CTR per group is returned."""
    folder = folder or f"{sinks.dataset_folder(spark, data_dir)}/ab_bootstrap_{experiment_id}"
    exp = experiment(spark, data_dir, experiment_id)
    units = sinks.durable(_units_of(spark, data_dir, exp))
    _store(histogram(units, "ctr", group="exp_group"), f"{folder}/user_ctr_histogram")
    boot = _store(X.poisson_bootstrap(units, replicates, seed), f"{folder}/bootstrap")
    _store(histogram(boot, "ctr", scope=["exp_group"]), f"{folder}/bootstrap_histogram")
    pooled = X.group_ctr(units)
    text = F.concat(F.lit("Pooled CTR of group "), F.col("exp_group").cast("string"), F.lit(": "), C.significant("ctr", 3))
    return pooled.select(
        F.lit(experiment_id).cast("bigint").alias("experiment_id"), "exp_group", "users", "likes", "views", "ctr", text.alias("text")
    )


def linearized_likes_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The linearization job: Welch tests of CTR and linearized likes for
    every A/B experiment, stored with their histograms; one summary line per
    experiment is returned."""
    folder = folder or f"{sinks.dataset_folder(spark, data_dir)}/linearized_likes"
    units, registry = _ab_units(spark, data_dir)
    units = sinks.durable(units)
    tests = _store(X.compare_metrics(units, registry), f"{folder}/tests")
    _store(_ab_histograms(units, registry), f"{folder}/histograms")
    wide = tests.groupBy("experiment_id", "control_group", "treatment_group").agg(
        F.max(F.when(F.col("metric") == "ctr", F.col("p_value"))).alias("p_ctr"),
        F.max(F.when(F.col("metric") == "linearized_likes", F.col("p_value"))).alias("p_linearized"),
    )
    text = F.concat(
        F.lit("Experiment "),
        F.col("experiment_id").cast("string"),
        F.lit(": p-value of CTR "),
        C.significant("p_ctr", 3),
        F.lit(", of linearized likes "),
        C.significant("p_linearized", 3),
        F.lit("."),
    )
    return wide.select("experiment_id", "control_group", "treatment_group", "p_ctr", "p_linearized", text.alias("text"))
