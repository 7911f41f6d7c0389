"""Ingest jobs: schema-checked validation with quarantine, and deduplication.

Validation reads a log with its declared schema (failing before any write if
a column is missing or retyped), judges every row and writes both outcomes
in one pass to one table partitioned by ``reason``. ``reason=clean`` holds the
passing rows unchanged and is a table of its own; the other partitions are the
quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedpulse.operators import hygiene
from feedpulse.sources import schemas, sinks, tables

CLEAN = "clean"


def _validate(df: DataFrame, rules, declared: StructType, folder: str) -> DataFrame:
    tagged = df.withColumn("reason", F.coalesce(hygiene.first_broken_rule(rules), F.lit(CLEAN)))
    tagged.write.mode("overwrite").partitionBy("reason").parquet(folder)
    with_reason = StructType(declared.fields + [StructField("reason", StringType())])
    spark = df.sparkSession
    return sinks.read_table(spark, folder, with_reason).where(F.col("reason") != CLEAN)


def clean_rows(spark: SparkSession, folder: str, declared: StructType) -> DataFrame:
    """The passing rows written by a validation run, with the log's columns."""
    return sinks.read_table(spark, f"{folder}/reason={CLEAN}", declared)


def feed_ingest_validate(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Validate the feed log; returns the quarantined rows with their reason."""
    folder = folder or f"{sinks.dataset_folder(spark, data_dir)}/feed_actions_validated"
    feed = tables.read_feed(spark, data_dir)
    return _validate(feed, hygiene.feed_rules(), schemas.FEED_ACTIONS, folder)


def message_ingest_validate(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Validate the message log; returns the quarantined rows with their reason."""
    folder = folder or f"{sinks.dataset_folder(spark, data_dir)}/message_actions_validated"
    messages = tables.read_messages(spark, data_dir)
    return _validate(messages, hygiene.message_rules(), schemas.MESSAGE_ACTIONS, folder)


def _dedup(df: DataFrame, columns, declared: StructType, path: str) -> DataFrame:
    """Each file holds one range of event times, so that later day filters skip the rest.

    Many rows may share one time, as those of devices with an unset clock do;
    the user then decides, so that they are spread over several files.
    """
    rows = hygiene.deduplicate(df, columns).select(*declared.fieldNames())
    rows.repartitionByRange("time", "user_id").sortWithinPartitions("time").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(declared).parquet(path)


def feed_actions_dedup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the feed log with repeated deliveries collapsed; returns the written table."""
    path = path or f"{sinks.dataset_folder(spark, data_dir)}/feed_actions_dedup"
    return _dedup(tables.read_feed(spark, data_dir), hygiene.FEED_EVENT_COLUMNS, schemas.FEED_ACTIONS, path)


def message_actions_dedup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the message log with repeated deliveries collapsed; returns the written table."""
    path = path or f"{sinks.dataset_folder(spark, data_dir)}/message_actions_dedup"
    return _dedup(tables.read_messages(spark, data_dir), hygiene.MESSAGE_EVENT_COLUMNS, schemas.MESSAGE_ACTIONS, path)
