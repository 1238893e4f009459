"""The preparation job: raw campaign export -> typed, repaired, leakage-free Parquet.

Steps: report the input shape and a numeric summary of the parsed goal, backers
count and label; drop the near-constant flag and the outcome-leaking columns;
parse, repair, merge text, derive UTC day counts, fill; write Parquet, failing if
the target exists. The preparation itself is one projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pledgeflow.operators import campaigns as C
from pledgeflow.operators import profile as P
from pledgeflow.session import scratch_path
from pledgeflow.sources import files
from pledgeflow.sources.tables import RAW_CAMPAIGN_COLUMNS

# Columns summarized before preparation.
SUMMARY_COLUMNS = ["goal", "backers_count", "final_status"]


@dataclass
class PreparationRun:
    """What one preparation run reports and where it wrote the prepared rows."""

    shape: DataFrame
    numeric_summary: DataFrame
    prepared: DataFrame
    output_path: str


def numeric_summary(raw: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of the parsed goal, backers count and label."""
    parsed = C.cast_lenient(raw.select(*SUMMARY_COLUMNS), int32=SUMMARY_COLUMNS, int64=[])
    return P.describe(parsed, SUMMARY_COLUMNS)


def prepare_table(raw: DataFrame, output_path: str, mode: str = "errorifexists") -> PreparationRun:
    """Prepare ``raw`` and write it to ``output_path``; the default mode fails if the target exists."""
    prepared = C.prepare(C.drop_leakage(raw))
    files.write_parquet(prepared, output_path, mode)
    return PreparationRun(
        shape=P.shape(raw),
        numeric_summary=numeric_summary(raw),
        prepared=raw.sparkSession.read.parquet(output_path),
        output_path=output_path,
    )


def run(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> PreparationRun:
    """Entry point: prepare the export at ``input_path`` (Parquet, or CSV with a header) into ``output_path``.

    CSV records with too few or too many fields go to ``<output_path>_quarantine`` instead.
    """
    if input_format == "csv":
        from pledgeflow.plans.csv_ingest import ingest_files

        ingested = ingest_files(spark, input_path, scratch_path(spark, "campaigns_raw"), f"{output_path.rstrip('/')}_quarantine")
        raw = ingested.accepted.select(*RAW_CAMPAIGN_COLUMNS)
    else:
        raw = spark.read.parquet(input_path)
    return prepare_table(raw, output_path)
