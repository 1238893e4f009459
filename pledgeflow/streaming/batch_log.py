"""Exactly-once outputs for ``foreachBatch`` streams: one folder per micro-batch.

Structured Streaming replays a micro-batch after a failure with the same batch
id. Writing each batch to ``<table>/batch_id=<id>`` in overwrite mode makes the
replay replace, never duplicate, what the failed attempt left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"
#: Folders with the latest rows of all batches up to a batch id.
SUMMARY = "summary_to"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def _complete(spark: SparkSession, table: str, kind: str) -> dict[int, str]:
    """Folders ``<kind>=<batch id>`` that were written to the end, by batch id."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    done = [f for f in folders if f.getName().startswith(f"{kind}=") and fs.exists(f.suffix("/_SUCCESS"))]
    return {int(f.getName()[len(kind) + 1 :]): f.toString() for f in done}


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of complete batches, with their ``batch_id``; empty when there is none yet.

    Batches that were compacted are read from their summary.
    """
    full = StructType([*schema.fields, StructField(BATCH, LongType(), True)])
    summaries = _complete(spark, table, SUMMARY)
    last = max(summaries, default=-1)
    folders = [path for batch, path in _complete(spark, table, BATCH).items() if batch > last]
    rows = spark.read.schema(full).option("basePath", table).parquet(*folders) if folders else spark.createDataFrame([], full)
    return rows.unionByName(spark.read.schema(full).parquet(summaries[last])) if summaries else rows


def compact_batches(spark: SparkSession, table: str, schema: StructType, key: str) -> None:
    """Write the latest row of every ``key`` in all complete batches as one summary that replaces them for readers.

    The batches' folders stay, for readers that have begun. A summary that failed is ignored.
    """
    last = max(_complete(spark, table, BATCH), default=-1)
    if last > max(_complete(spark, table, SUMMARY), default=-1):
        rows = latest_per_key(read_batches(spark, table, schema).where(F.col(BATCH) <= last), key)
        rows.withColumn(BATCH, F.lit(last).cast("bigint")).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{SUMMARY}={last}")


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """For each ``key``, the row of the latest batch (running totals: the current value)."""
    others = [c for c in rows.columns if c not in (key, BATCH)]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("__row"))
    return best.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])
