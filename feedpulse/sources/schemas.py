"""Declared schemas of the input logs, the registry and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_ACTIONS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("time", TimestampType()),
        StructField("action", StringType()),
        StructField("os", StringType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("exp_group", IntegerType()),
        StructField("inserted_at", TimestampType()),
    ]
)

MESSAGE_ACTIONS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("receiver_id", LongType()),
        StructField("time", TimestampType()),
        StructField("os", StringType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("inserted_at", TimestampType()),
    ]
)

EXPERIMENTS = StructType(
    [
        StructField("experiment_id", LongType()),
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("control_group", IntegerType()),
        StructField("treatment_group", IntegerType()),
        StructField("metric", StringType()),
        StructField("description", StringType()),
    ]
)

# The six per-user counters of the daily load, in their stored order.
COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

DIMENSION_SLICES = StructType(
    [
        StructField("event_date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
    ]
    + [StructField(name, IntegerType()) for name in COUNTERS]
)


class SchemaMismatch(ValueError):
    """Raised when a table lacks a declared column or stores it with another type."""


def schema_problems(actual: StructType, declared: StructType) -> list[str]:
    """List the declared columns that are missing or typed differently."""
    found: dict[str, DataType] = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def conform(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Check ``df`` against ``declared`` and return its declared columns in order.

    Extra columns are dropped; a missing or retyped column raises
    :class:`SchemaMismatch` before any data is read.
    """
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])
