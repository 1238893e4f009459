"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the one before it kept, and its result is written before the next
begins, so a stage that fails or loses executors never repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgeflow.llm.decontamination import remove_contaminated
from pledgeflow.llm.near_duplicates import remove_near_duplicates
from pledgeflow.llm.packing import pack_documents
from pledgeflow.llm.secrets import mask_secrets
from pledgeflow.llm.toxicity import remove_toxic
from pledgeflow.session import scratch_path
from pledgeflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic, as learnt from the labelled ones."""
    return remove_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return remove_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secret scan", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
