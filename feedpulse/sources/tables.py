"""Schema-checked readers for the logs and the registry.

A data directory holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of part files). Readers check the
stored schema against the declared one before any row is read, so a job
fails fast, writing nothing, when a column is missing or retyped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources import schemas


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_checked(spark: SparkSession, path: str, declared, name: str) -> DataFrame:
    """Read a Parquet dataset and conform it to its declared schema."""
    return schemas.conform(spark.read.parquet(path), declared, name)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "feed_actions"), schemas.FEED_ACTIONS, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(
        spark, table_path(data_dir, "message_actions"), schemas.MESSAGE_ACTIONS, "message_actions"
    )


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "experiments"), schemas.EXPERIMENTS, "experiments")


def stream_source_path(path: str) -> str:
    """Path form accepted by the file stream source.

    The stream source needs a directory or a glob; a glob on the dataset
    name matches both a single Parquet file and a directory of part files.
    """
    return path if any(ch in path for ch in "*?[") else path.rstrip("/") + "*"


def stream_feed(spark: SparkSession, path: str, **options) -> DataFrame:
    """The feed log at ``path`` as a stream; ``options`` go to the file source."""
    schemas.conform(spark.read.parquet(path), schemas.FEED_ACTIONS, "feed_actions")
    return spark.readStream.schema(schemas.FEED_ACTIONS).options(**options).parquet(stream_source_path(path))


def stream_messages(spark: SparkSession, path: str, **options) -> DataFrame:
    """The message log at ``path`` as a stream; ``options`` go to the file source."""
    schemas.conform(spark.read.parquet(path), schemas.MESSAGE_ACTIONS, "message_actions")
    return spark.readStream.schema(schemas.MESSAGE_ACTIONS).options(**options).parquet(stream_source_path(path))
