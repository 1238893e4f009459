"""Shared-storage locations for jobs that write intermediate or final tables.

Jobs that cut lineage or write scratch tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared storage
(HDFS, S3, a network mount) so that a lost executor never takes a table with it.
Only in local mode, where every task runs on this machine, does an unset setting
fall back to a fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if it is unset in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is unset; point it at a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="pledgeflow-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pledgeflow/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and return a plan that reads it.

    A reliable checkpoint survives executor loss; later stages recompute from the
    written files, not from the original sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder on shared storage, and read back.

    Like ``cut_lineage``, but compressed and read by column: for large tables of a job.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into parts of about ``rows`` rows, if it has more than that.

    A task that reads well-compressed Parquet may get many millions of rows; what it
    keeps in memory for each of them then grows with the table.
    """
    parts = df.count() // rows + 1
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys) if parts > 1 else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's default parallelism when it has fewer partitions.

    A small table stored as one Parquet row group is read by a single task;
    heavy per-row work (tokenizing, model fitting) then runs on one core. Inputs
    that already have enough partitions are returned unchanged, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
