"""Alerts joined to incidents that open, continue and close.

The alert stream hands over each micro-batch's alerts and newly closed
buckets. Incidents still open, at most one for each metric, are the state:
every batch stores the incidents it touched, and the next one starts from
those left open. A replayed batch replaces its own rows and reads the ones of
the batch before, so no notice is sent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from feedpulse.sources import sinks

INCIDENTS = StructType(
    [
        StructField("metric", StringType()),
        StructField("opened_at", TimestampType()),
        StructField("last_alert_at", TimestampType()),
        StructField("alerts", LongType()),
        StructField("peak_deviation", DoubleType()),
        StructField("is_open", BooleanType()),
    ]
)

NOTICES = StructType([StructField("notice", StringType()), *INCIDENTS.fields[:-1], StructField("text", StringType())])

#: Alerts at most this far apart belong together.
QUIET = "interval 60 minutes"


def join_incidents(opened: DataFrame, alerts: DataFrame, closed_until) -> DataFrame:
    """Continue the incidents in ``opened`` with ``alerts`` (metric, ts, deviation).

    An incident closes once a bucket at least an hour after its latest alert
    has closed; ``closed_until`` is the start of the newest closed bucket.
    """
    new = alerts.select("metric", F.col("ts").alias("opened_at"), F.col("ts").alias("last_alert_at"), F.lit(1).cast("long").alias("alerts"), F.col("deviation").alias("peak_deviation"))
    parts = opened.drop("is_open").unionByName(new)
    order = Window.partitionBy("metric").orderBy("opened_at")
    apart = F.coalesce(F.col("opened_at") > F.lag("last_alert_at").over(order) + F.expr(QUIET), F.lit(True))
    numbered = parts.withColumn("apart", apart).withColumn("incident", F.count_if("apart").over(order))
    joined = numbered.groupBy("metric", "incident").agg(
        F.min("opened_at").alias("opened_at"), F.max("last_alert_at").alias("last_alert_at"), F.sum("alerts").alias("alerts"), F.max("peak_deviation").alias("peak_deviation")
    )
    ends = F.lit(closed_until).cast("timestamp")
    followed = F.lead("opened_at").over(order).isNotNull()
    is_open = ~followed & F.coalesce(F.col("last_alert_at") + F.expr(QUIET) > ends, F.lit(True))
    return joined.withColumn("is_open", is_open).select(*INCIDENTS.fieldNames())


def notices(opened: DataFrame, incidents: DataFrame) -> DataFrame:
    """One notice for each incident that is new, and one for each that closed."""
    known = opened.select("metric", "opened_at", F.lit(True).alias("known"))
    told = incidents.join(known, ["metric", "opened_at"], "left")
    kinds = F.array_compact(F.array(F.when(F.col("known").isNull(), F.lit("opened")), F.when(~F.col("is_open"), F.lit("closed"))))
    text = F.concat_ws(" ", F.lit("Incident"), "notice", F.concat("metric", F.lit(":")), F.col("alerts").cast("string"), F.lit("alerts since"), F.date_format("opened_at", "yyyy-MM-dd HH:mm"))
    return told.withColumn("notice", F.explode(kinds)).withColumn("text", text).select(*NOTICES.fieldNames())


def on_alerts(table: str, outbox: str):
    """The step that the alert stream runs after each batch: ``table`` keeps incidents, ``outbox`` gets notices."""

    def step(alerts: DataFrame, buckets: DataFrame, batch_id: int) -> None:
        spark = buckets.sparkSession
        opened = sinks.read_table(spark, f"{table}/batch={batch_id - 1}", INCIDENTS).where("is_open")
        newest = buckets.agg(F.max("ts")).first()[0]
        join_incidents(opened, alerts, newest).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        stored = spark.read.schema(INCIDENTS).parquet(f"{table}/batch={batch_id}")
        notices(opened, stored).write.mode("overwrite").parquet(f"{outbox}/batch={batch_id}")

    return step


def read_incidents(spark: SparkSession, table: str) -> DataFrame:
    """Every incident as its latest batch left it."""
    stored = sinks.read_table(spark, table, StructType([*INCIDENTS.fields, StructField("batch", LongType())]))
    latest = stored.groupBy("metric", "opened_at").agg(F.max_by(F.struct(*INCIDENTS.fieldNames()[2:]), "batch").alias("i"))
    return latest.select("metric", "opened_at", "i.*")
