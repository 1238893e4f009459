"""Ingest of exported campaign CSV files given as a table of physical lines.

``csv_lines`` holds ``(file_name, line_no, line)``. The ingest job parses every
file as a CSV document with doubled-quote escaping and multi-line fields, writes
records with the header's fourteen fields to a raw table and every other record
to a quarantine table, keyed by file name and the record's first line number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.plans import prepare as prepare_job
from pledgeflow.session import scratch_path
from pledgeflow.sources import csv_records, files
from pledgeflow.sources.tables import CSV_LINES, RAW_CAMPAIGN_COLUMNS, read_table


@dataclass
class IngestRun:
    accepted: DataFrame
    malformed: DataFrame
    raw_path: str
    quarantine_path: str


def ingest_lines(lines: DataFrame, raw_path: str, quarantine_path: str, mode: str = "errorifexists") -> IngestRun:
    """Parse ``lines`` and write accepted and malformed records to their tables."""
    spark = lines.sparkSession
    # Both tables come from the same records; keep them for the second write.
    recs = csv_records.records(lines).persist()
    try:
        accepted, malformed = csv_records.split_records(recs, RAW_CAMPAIGN_COLUMNS)
        files.write_parquet(accepted, raw_path, mode)
        files.write_parquet(malformed, quarantine_path, mode)
    finally:
        recs.unpersist()
    return IngestRun(
        accepted=spark.read.parquet(raw_path),
        malformed=spark.read.parquet(quarantine_path),
        raw_path=raw_path,
        quarantine_path=quarantine_path,
    )


def ingest_files(spark: SparkSession, path: str, raw_path: str, quarantine_path: str) -> IngestRun:
    """Parse the CSV export files under ``path``, like ``ingest_lines``."""
    return ingest_lines(files.read_numbered_lines(spark, path), raw_path, quarantine_path)


def load_folder(spark: SparkSession, folder: str, raw_path: str, quarantine_path: str) -> IngestRun:
    """Load all CSV exports under ``folder`` into one raw table, each value by the header of its own file.

    Headers may differ in order and leave columns out, which are then null. Values come back
    character for character. Records whose field count differs from their header's go to the
    quarantine with their file's name; an unknown column is an error that names the file.
    """
    recs = csv_records.records(files.read_numbered_lines(spark, folder), keep_returns=True).persist()
    try:
        accepted, malformed = csv_records.split_records(recs, RAW_CAMPAIGN_COLUMNS, all_needed=False)
        files.write_parquet(accepted.select(*RAW_CAMPAIGN_COLUMNS), raw_path)
        files.write_parquet(malformed, quarantine_path)
    finally:
        recs.unpersist()
    return IngestRun(spark.read.parquet(raw_path), spark.read.parquet(quarantine_path), raw_path, quarantine_path)


def _run(spark: SparkSession, data_dir: str) -> IngestRun:
    lines = read_table(spark, data_dir, CSV_LINES)
    return ingest_lines(lines, scratch_path(spark, "campaigns_raw"), scratch_path(spark, "campaigns_quarantine"))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted campaign records of the exported CSV files, keyed by file and first line."""
    return _run(spark, data_dir).accepted


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the exported CSV files whose field count differs from the header's."""
    return _run(spark, data_dir).malformed


def prepare_campaigns_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preparation job run on the accepted records of the exported CSV files."""
    ingest = _run(spark, data_dir)
    raw = ingest.accepted.select(*RAW_CAMPAIGN_COLUMNS)
    return prepare_job.prepare_table(raw, scratch_path(spark, "prepared_from_csv")).prepared


def csv_parse_backslash_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported lines parsed one by one with Spark's default backslash escape.

    A doubled quote is then not an escaped quote, so fields after it shift, and a newline
    inside quotes begins another row. This reproduces how shifted rows such as
    ``country = 'False'`` arise in older exports. Headers and empty lines are left out.
    """
    lines = read_table(spark, data_dir, CSV_LINES)
    text = F.regexp_replace("line", r"\r\z", "")
    schema = ", ".join(f"`{name}` string" for name in RAW_CAMPAIGN_COLUMNS)
    parsed = lines.where(F.col("line_no") > 1).where(F.trim(text) != "").select(F.from_csv(text, schema).alias("row"))
    return parsed.select("row.*")
