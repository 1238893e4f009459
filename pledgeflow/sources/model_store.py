"""A place for the current version of a fitted model, which readers never see half written.

Each version has a folder of its own, ``<store>/model=<n>``, marked as complete after its last
file. Readers take the newest complete one; a failed save is never read.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

_VERSION, _COMPLETE = "model=", "_COMPLETE"


def _versions(spark: SparkSession, store: str, complete: bool) -> tuple[object, list[int]]:
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    found = [f for f in folders if f.getName().startswith(_VERSION) and (not complete or fs.exists(f.suffix(f"/{_COMPLETE}")))]
    return fs, sorted(int(f.getName()[len(_VERSION) :]) for f in found)


def publish(model: PipelineModel, store: str) -> str:
    """Save ``model`` as the newest version in ``store`` and return its path."""
    spark = SparkSession.active()
    fs, versions = _versions(spark, store, complete=False)
    path = f"{store.rstrip('/')}/{_VERSION}{max(versions, default=0) + 1}"
    model.save(path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{_COMPLETE}")).close()
    return path


def current(spark: SparkSession, store: str) -> PipelineModel:
    """The newest complete version in ``store``."""
    _, versions = _versions(spark, store, complete=True)
    if not versions:
        raise FileNotFoundError(f"no complete model in {store}")
    return PipelineModel.load(f"{store.rstrip('/')}/{_VERSION}{versions[-1]}")
