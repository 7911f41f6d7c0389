"""Writers for the result tables: the partitioned slice table and the outboxes.

Tables are Parquet datasets in Hive-style partition folders. Day loads
replace whole partitions, so a rerun or a run after a failure leaves the
table as one successful run would; outbox writes replace the partition of
their run, so a message is delivered once per run key.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "feedpulse.warehouse"


def warehouse(spark: SparkSession) -> str:
    """Root folder of result tables: ``feedpulse.warehouse`` if set, else the
    session's ``spark.sql.warehouse.dir`` (shared storage on a cluster)."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/feedpulse"
    return root.rstrip("/")


def dataset_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables derived from the logs in ``data_dir``.

    Results of different input datasets never share a table.
    """
    name = os.path.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{warehouse(spark)}/{name}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared checkpoint folder")
        spark.sparkContext.setCheckpointDir(configured)
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def stream_checkpoint(sink: str) -> str:
    """The checkpoint folder of the streaming query writing to ``sink``.

    It sits next to the sink table, so offsets, state and output are kept
    (or removed) together: a restarted query resumes exactly where its
    output stops.
    """
    return f"{sink.rstrip('/')}_checkpoint"


def durable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder, cutting its lineage.

    Used for small results that are both written and returned, so the
    returned rows are exactly the written ones and a lost executor does not
    recompute the scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _missing(spark: SparkSession, path: str, schema: StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return False
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return True
        raise


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result table with its declared schema; a missing table is empty."""
    if _missing(spark, path, schema):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Create an empty partitioned table at ``path`` if none exists."""
    if _missing(spark, path, schema):
        spark.createDataFrame([], schema).write.partitionBy(*partition_by).mode("overwrite").parquet(path)


def _partition_folder(path: str, column: str, value) -> str:
    return f"{path}/{column}={value}"


def overwrite_partitions(df: DataFrame, path: str, column: str, values, schema: StructType) -> None:
    """Replace the partitions ``column = v`` for every ``v`` in ``values``.

    Partitions with rows in ``df`` are replaced by one dynamic-overwrite
    write; partitions in ``values`` without rows are replaced by empty ones.
    Other partitions are never touched. ``df`` should be materialized
    (see :func:`durable`), since its partition values are read first.
    """
    spark = df.sparkSession
    ensure_table(spark, path, schema, [column])
    present = {r[0] for r in df.select(column).distinct().collect()}
    if present:
        (
            df.select(*schema.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )
    rest = [f for f in schema.fields if f.name != column]
    for value in values:
        if value not in present:
            spark.createDataFrame([], StructType(rest)).write.mode("overwrite").parquet(_partition_folder(path, column, value))


def append_rows(df: DataFrame, path: str, column: str, schema: StructType) -> None:
    """Append ``df`` to the table partitioned by ``column``, removing nothing."""
    ensure_table(df.sparkSession, path, schema, [column])
    df.select(*schema.fieldNames()).write.mode("append").partitionBy(column).parquet(path)


def replace_run(df: DataFrame, path: str, partition: dict, schema: StructType) -> None:
    """Write ``df`` as the whole content of one run's partition.

    ``partition`` maps partition columns to this run's values (e.g. report
    name and run key); a rerun replaces the partition instead of adding to it.
    """
    folder = path
    for column, value in partition.items():
        folder = _partition_folder(folder, column, value)
    rest = [f.name for f in schema.fields if f.name not in partition]
    df.select(*rest).write.mode("overwrite").parquet(folder)


def run_key(moment) -> str:
    """A partition-safe text key for a run time, e.g. ``20221214T110000``."""
    return moment.strftime("%Y%m%dT%H%M%S")


def read_run(spark: SparkSession, path: str, partition: dict, schema: StructType) -> DataFrame:
    """Read back one run's partition with its partition columns restored."""
    folder = path
    for column, value in partition.items():
        folder = _partition_folder(folder, column, value)
    rest = StructType([f for f in schema.fields if f.name not in partition])
    df = spark.read.schema(rest).parquet(folder)
    for column, value in partition.items():
        df = df.withColumn(column, F.lit(value))
    return df.select(*schema.fieldNames())
