"""Reports over raw campaigns and the prepared campaign table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Reports on prepared rows prepare on the fly: preparation is a
projection, so it fuses into the report's scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.functions.casts import INT32, INT64, lenient_int
from pledgeflow.functions.dates import epoch_to_utc_string
from pledgeflow.functions.text import merge_text as merged_text
from pledgeflow.functions.text import merge_text_skip_nulls as merged_text_skip_nulls
from pledgeflow.operators import campaigns as C
from pledgeflow.operators import profile as P
from pledgeflow.plans import prepare as job
from pledgeflow.session import scratch_path
from pledgeflow.sources import files
from pledgeflow.sources.tables import CAMPAIGNS, RAW_CAMPAIGN_COLUMNS, TRAINING_SET, read_table

QUANTILE_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9]


def raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAMPAIGNS)


def prepared_campaigns(spark: SparkSession, data_dir: str, fill_numbers: bool = True) -> DataFrame:
    return C.prepare(raw_campaigns(spark, data_dir), fill_numbers=fill_numbers)


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw campaigns without the near-constant flag and the two outcome-leaking columns."""
    return C.drop_leakage(raw_campaigns(spark, data_dir))


def epoch_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date-time strings of the deadline, creation and launch epochs."""
    raw = raw_campaigns(spark, data_dir)
    return raw.select(
        "project_id",
        *[epoch_to_utc_string(lenient_int(c, INT64)).alias(c) for c in C.EPOCH_COLUMNS],
    )


def durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign length and preparation time in UTC calendar days, unfilled."""
    raw = raw_campaigns(spark, data_dir)
    days = C.day_counts(
        lenient_int("deadline", INT64), lenient_int("launched_at", INT64), lenient_int("created_at", INT64)
    )
    return raw.select("project_id", *[v.alias(k) for k, v in days.items()])


def repair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and currency codes repaired from shifted CSV fields, unfilled."""
    raw = raw_campaigns(spark, data_dir)
    return raw.select("project_id", *[v.alias(k) for k, v in C.repaired_codes().items()])


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier input with -1 for missing numbers and 'unknown' for missing codes."""
    training = read_table(spark, data_dir, TRAINING_SET)
    return C.fill_prepared(training, ["days_campaign", "hours_prepa", "goal"], ["country2", "currency2"])


def merge_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased name, description and keywords; null when any part is missing."""
    raw = raw_campaigns(spark, data_dir)
    return raw.select("project_id", merged_text("name", "desc", "keywords").alias("text"))


def merge_text_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased campaign text that skips missing parts."""
    raw = raw_campaigns(spark, data_dir)
    return raw.select("project_id", merged_text_skip_nulls("name", "desc", "keywords").alias("text"))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export without exact repeated rows."""
    return C.drop_duplicate_rows(raw_campaigns(spark, data_dir))


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-bearing raw columns parsed leniently."""
    parsed = C.cast_lenient(raw_campaigns(spark, data_dir))
    return parsed.select("project_id", *C.INT32_COLUMNS, *C.INT64_COLUMNS)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer-bearing column: present values, values failing lenient parsing, an example."""
    parsers = {c: lenient_int(c, INT32) for c in C.INT32_COLUMNS}
    parsers.update({c: lenient_int(c, INT64) for c in C.INT64_COLUMNS})
    return P.parse_failures(raw_campaigns(spark, data_dir), parsers)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw export."""
    return P.shape(raw_campaigns(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of parsed goal, backers count and label."""
    return job.numeric_summary(raw_campaigns(spark, data_dir))


def describe_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the prepared day counts and goal, after the -1 fill."""
    return P.describe(prepared_campaigns(spark, data_dir), ["days_campaign", "days_prepa", "goal"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empty strings and distinct values of every raw column."""
    return P.column_profile(raw_campaigns(spark, data_dir), RAW_CAMPAIGN_COLUMNS)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten raw rows in a stable order over all columns."""
    return P.head_rows(raw_campaigns(spark, data_dir), 10)


def label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by label state (zero, one, null, other) before training."""
    return P.label_states(raw_campaigns(spark, data_dir), lenient_int("final_status", INT32))


def value_counts_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent prepared currencies."""
    return P.value_counts(prepared_campaigns(spark, data_dir), "currency", "currency", 100)


def value_counts_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent prepared countries."""
    return P.value_counts(prepared_campaigns(spark, data_dir), "country", "country", 100)


def value_counts_prep_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent preparation times in days, after the -1 fill."""
    return P.value_counts(prepared_campaigns(spark, data_dir), "days_prepa", "days_prepa", 100)


def country_currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed (country, currency) pair of prepared campaigns."""
    return P.pair_counts(prepared_campaigns(spark, data_dir), "country", "currency")


def prepared_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the prepared table before the -1 fill: counts, nulls, sentinels and sums."""
    p = prepared_campaigns(spark, data_dir, fill_numbers=False)

    def nulls(c: str):
        return F.count(F.when(F.col(c).isNull(), F.lit(1))).cast("bigint")

    def total(c: str):
        return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint")

    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("final_status").isin(0, 1), F.lit(1))).cast("bigint").alias("n_labelled"),
        nulls("text").alias("null_text"),
        nulls("goal").alias("null_goal"),
        nulls("days_campaign").alias("null_days_campaign"),
        nulls("days_prepa").alias("null_days_prepa"),
        F.count(F.when(F.col("country") == F.lit("unknown"), F.lit(1))).cast("bigint").alias("unknown_country"),
        F.count(F.when(F.col("currency") == F.lit("unknown"), F.lit(1))).cast("bigint").alias("unknown_currency"),
        total("days_campaign").alias("sum_days_campaign"),
        total("days_prepa").alias("sum_days_prepa"),
        total("goal").alias("sum_goal"),
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of goal and day counts, nulls ignored."""
    p = prepared_campaigns(spark, data_dir, fill_numbers=False)
    return P.approx_quantiles(p, ["goal", "days_campaign", "days_prepa"], QUANTILE_PROBABILITIES)


def prepare_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job into a new folder under the checkpoint root and read the result."""
    out = scratch_path(spark, "prepared_campaigns")
    return job.prepare_table(raw_campaigns(spark, data_dir), out).prepared


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prepared rows as Parquet, read them back, and check a second write is refused."""
    out = scratch_path(spark, "parquet_roundtrip")
    files.write_parquet(prepared_campaigns(spark, data_dir), out)
    try:
        files.write_parquet(prepared_campaigns(spark, data_dir), out)
    except Exception as refused:
        if "already exists" not in str(refused).lower() and "PATH_ALREADY_EXISTS" not in str(refused):
            raise
    else:
        raise RuntimeError(f"a second write to {out} was not refused")
    return spark.read.parquet(out)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw campaigns as CSV files with a header and read them back as strings."""
    out = scratch_path(spark, "csv_roundtrip")
    files.write_csv(raw_campaigns(spark, data_dir), out)
    return files.read_campaign_csv(spark, out)


def prepare_campaigns_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw export into an empty keyed table; the latest state of each campaign wins."""
    from pledgeflow.plans import upsert

    table = scratch_path(spark, "prepared_upsert")
    upsert.merge_batch(spark, table, raw_campaigns(spark, data_dir))
    return upsert.read_current(spark, table)


DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def funded_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared country: labelled campaigns, funded campaigns and the funded share."""
    p = prepared_campaigns(spark, data_dir).where(F.col("final_status").isin(0, 1))
    return p.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("final_status") == F.lit(1), F.lit(1))).alias("n_funded"),
        F.avg(F.col("final_status").cast("double")).alias("funded_share"),
    )


def goal_deciles_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate goal deciles of funded and of unfunded campaigns (goal unfilled, nulls ignored)."""
    p = prepared_campaigns(spark, data_dir, fill_numbers=False).where(F.col("final_status").isin(0, 1))
    probs = F.array(*[F.lit(q) for q in DECILES])
    per_label = p.groupBy("final_status").agg(F.percentile_approx("goal", probs, 10000).alias("goals"))
    return per_label.select(
        "final_status",
        F.posexplode("goals").alias("i", "goal"),
    ).select("final_status", F.element_at(probs, F.col("i") + 1).alias("p"), F.col("goal").cast("bigint"))
