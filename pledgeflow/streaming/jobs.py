"""Restartable streaming jobs over files landing in folders.

Every job keeps its progress (and, for word counts, its running state) in a
checkpoint folder on shared storage, so a stopped or failed query resumes where
it left off with no row lost or counted twice:

* word counts: case-folded counts of story lines, a stateful aggregation whose
  changed totals are appended per micro-batch; the current table is the latest
  total per word;
* campaign preparation: raw rows prepared and appended to a Parquet folder by
  the file sink, whose commit log makes each batch appear exactly once;
* CSV ingest: export files parsed as whole documents by many tasks, accepted records and the
  quarantine appended per micro-batch;
* scoring: unfinished campaigns scored with a model loaded once at start;
* monitoring: launches and outcomes, two streams matched by campaign in running state,
  for monthly counts of how often the model was right.

Sources are folders (or glob patterns) of files; ``max_files_per_trigger``
bounds each micro-batch. ``available_now`` processes what has landed and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pledgeflow.functions.casts import INT64, lenient_int
from pledgeflow.functions.dates import MAX_EPOCH, MIN_EPOCH, epoch_to_utc_string
from pledgeflow.operators import campaigns as C
from pledgeflow.operators import words as W
from pledgeflow.plans.models import score_rows
from pledgeflow.sources import csv_records, files
from pledgeflow.sources.tables import RAW_CAMPAIGN_COLUMNS
from pledgeflow.streaming.batch_log import compact_batches, latest_per_key, read_batches, write_batch

WORD_COUNT_SCHEMA = StructType([StructField("word", StringType(), True), StructField("count", LongType(), True)])


def _file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_word_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running case-folded word counts of story lines (``value`` column) landing under ``source``."""
    lines = _file_stream(spark, source, schema, max_files_per_trigger)
    counts = W.word_count_folded(lines.select("value"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
    )
    return _trigger(writer, available_now).start()


def current_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """``[word, count]``: the latest running total of every word seen so far."""
    return latest_per_key(read_batches(spark, output, WORD_COUNT_SCHEMA), "word")


def compact_word_counts(spark: SparkSession, output: str) -> None:
    """Sum up the batches written so far, so that readers no longer go through each of them."""
    compact_batches(spark, output, WORD_COUNT_SCHEMA, "word")


def start_preparation(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Prepare raw campaign rows landing under ``source`` and append them to the Parquet folder ``output``."""
    raw = _file_stream(spark, source, schema, max_files_per_trigger)
    writer = (
        C.prepare(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def relative_name(watch: str) -> Callable[[Column], Column]:
    """File name relative to the watched folder, from a file's full path."""
    spark = SparkSession.getActiveSession()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(watch)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(hpath).toUri().getPath().rstrip("/") + "/"

    def name(path: Column) -> Column:
        # Drop the scheme and authority of the file URI, keeping its path.
        plain = F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
        return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(plain)

    return name


def start_csv_ingest(
    spark: SparkSession,
    watch: str,
    raw_output: str,
    quarantine_output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_name: Callable[[Column], Column] | None = None,
) -> StreamingQuery:
    """Parse CSV export files landing anywhere under ``watch`` and append records and quarantine.

    A file is the unit that lands; many tasks read the lines of a large one. Records
    are then parsed as in ``pledgeflow.sources.csv_records``.
    ``file_name`` maps a file's full path to the name recorded with its rows,
    by default its path relative to ``watch``.
    """
    name_of = file_name or relative_name(watch)
    reader = spark.readStream.format("text").option("lineSep", files.LINE_END).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.load(watch).selectExpr(*files.LINE_PLACES)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        lines = files.number_lines(batch).withColumn("file_name", name_of(F.col("file_name"))).persist()
        try:
            accepted, malformed = csv_records.parse(lines, RAW_CAMPAIGN_COLUMNS)
            write_batch(accepted, raw_output, batch_id)
            write_batch(malformed, quarantine_output, batch_id)
        finally:
            lines.unpersist()

    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_batch)
    return _trigger(writer, available_now).start()


def start_scoring(
    spark: SparkSession,
    source: str,
    schema: StructType,
    model_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score unfinished raw campaigns landing under ``source`` with the model saved at ``model_path``.

    The model is loaded once; each micro-batch is prepared, scored and written
    to its own folder under ``output``.
    """
    model = PipelineModel.load(model_path)
    raw = _file_stream(spark, source, schema, max_files_per_trigger)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_rows(model, batch), output, batch_id)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score_batch)
    return _trigger(writer, available_now).start()


MATCHED_SCHEMA = StructType(
    [StructField("project_id", StringType()), StructField("prediction", LongType()), StructField("outcome", LongType())]
)


def start_monitoring(
    spark: SparkSession,
    launches: str,
    launch_schema: StructType,
    outcomes: str,
    outcome_schema: StructType,
    model_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score raw campaigns landing under ``launches`` and match them with ``outcomes`` that land at any time.

    Running state keeps each campaign's prediction and its latest outcome. Both only ever grow, so
    repeated records, another order and replayed batches change nothing. An outcome counts if
    its status is 0 or 1 and its time lies in the years 1 to 9999; of equal times the funded one
    counts. Changed campaigns are written per micro-batch; see ``monthly_accuracy``.
    """
    model = PipelineModel.load(model_path)
    scored = score_rows(model, _file_stream(spark, launches, launch_schema, max_files_per_trigger))
    launched = scored.select("project_id", F.col("prediction").cast("bigint").alias("prediction"), F.lit(None).cast("bigint").alias("outcome"))
    changed, status = lenient_int("state_changed_at", INT64), lenient_int("final_status")
    decided = _file_stream(spark, outcomes, outcome_schema, max_files_per_trigger).where(
        status.isin(0, 1) & changed.between(MIN_EPOCH, MAX_EPOCH)
    )
    # Time and status in one number, so that the greatest is the latest, and funded among equals.
    decided = decided.select("project_id", F.lit(None).cast("bigint").alias("prediction"), (changed * 2 + status).alias("outcome"))
    matched = launched.unionByName(decided).groupBy("project_id").agg(F.max("prediction").alias("prediction"), F.max("outcome").alias("outcome"))

    def write_matched(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("prediction is not null and outcome is not null"), output, batch_id)

    writer = matched.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_matched)
    return _trigger(writer, available_now).start()


def monthly_accuracy(spark: SparkSession, output: str) -> DataFrame:
    """``[month, final_status, campaigns, predicted_funded]`` of the campaigns matched so far, by month of their outcome in UTC."""
    matched = latest_per_key(read_batches(spark, output, MATCHED_SCHEMA), "project_id")
    month = F.substring(epoch_to_utc_string(F.floor(F.col("outcome") / 2)), 1, 7)
    return matched.groupBy(month.alias("month"), F.pmod("outcome", F.lit(2)).cast("int").alias("final_status")).agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("prediction").alias("predicted_funded")
    )


def compact_matches(spark: SparkSession, output: str) -> None:
    """Sum up the batches that monitoring has written so far."""
    compact_batches(spark, output, MATCHED_SCHEMA, "project_id")
