"""Reading the campaign tables from a folder of Parquet files.

The folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAMPAIGNS = "campaigns"
OPEN_CAMPAIGNS = "open_campaigns"
TRAINING_SET = "training_set"
CSV_LINES = "csv_lines"
TEXT_LINES = "text_lines"

# Columns of the raw campaign export, in header order.
RAW_CAMPAIGN_COLUMNS = [
    "project_id",
    "name",
    "desc",
    "goal",
    "keywords",
    "disable_communication",
    "country",
    "currency",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
