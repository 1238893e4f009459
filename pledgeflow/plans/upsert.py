"""Keyed upsert of prepared campaigns: each campaign's latest exported state wins.

Merging a batch writes only the batch, to ``<table>/version=<n>``. Readers take the row
with the greatest ``state_changed_at`` per ``project_id`` of all merged batches.
Compaction now and then writes these rows as ``<table>/compacted_to=<n>``, which readers
use in place of the batches up to ``n``. Folders are never changed once complete and a
failed one is never read, so readers always see whole merges. The winner depends only on
the set of rows: batch order, repeated batches and compaction do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgeflow.functions.casts import INT64, lenient_int
from pledgeflow.operators import campaigns as C

KEY = "project_id"
VERSION = "state_changed_at"
UPSERT_COLUMNS = [*C.PREPARED_COLUMNS, VERSION]
_BATCH, _COMPACTED = "version=", "compacted_to="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _folders(spark: SparkSession, table: str, kind: str, complete: bool = True) -> dict[int, str]:
    """Paths of the batches or compacted rows of ``table`` by number; with ``complete`` false also failed ones."""
    fs, root = _fs(spark, table)
    found = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    found = [f for f in found if f.getName().startswith(kind) and (not complete or fs.exists(f.suffix("/_SUCCESS")))]
    return {int(f.getName()[len(kind) :]): f.toString() for f in found}


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest state of every campaign, or None for a table into which nothing was merged yet."""
    compacted = _folders(spark, table, _COMPACTED)
    last = max(compacted, default=0)
    paths = [path for n, path in _folders(spark, table, _BATCH).items() if n > last]
    if last:
        paths.append(compacted[last])
    if not paths:
        return None
    rows = spark.read.parquet(*paths).select(*UPSERT_COLUMNS)
    return rows if len(paths) == 1 else C.latest_by_key(rows, KEY, VERSION).select(*UPSERT_COLUMNS)


def prepare_batch(raw: DataFrame) -> DataFrame:
    """Prepared rows of a raw batch with their parsed ``state_changed_at``."""
    return C.prepare(raw, extra={VERSION: lenient_int(VERSION, INT64)})


def merge_batch(spark: SparkSession, table: str, raw_batch: DataFrame) -> int:
    """Upsert one raw batch into ``table`` and return its number; earlier rows are neither read nor rewritten."""
    latest = C.latest_by_key(prepare_batch(raw_batch), KEY, VERSION).select(*UPSERT_COLUMNS)
    # A failed merge leaves its folder behind; its number is not used again.
    number = max(_folders(spark, table, _BATCH, complete=False), default=0) + 1
    latest.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/{_BATCH}{number}")
    return number


def compact(spark: SparkSession, table: str) -> None:
    """Write the current rows as one folder, so that readers need not merge the batches so far.

    No batch may be merged meanwhile. Old folders stay, for readers that have begun; a compaction that failed is
    ignored and may be repeated.
    """
    last = max(_folders(spark, table, _BATCH), default=0)
    if last > max(_folders(spark, table, _COMPACTED), default=0):
        read_current(spark, table).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{_COMPACTED}{last}")
