"""Campaigns seen from their launch day: what was then known, and goals in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.functions.casts import INT64, lenient_int
from pledgeflow.functions.codes import filled_code, repaired_country, repaired_currency
from pledgeflow.operators.lookup import bounded
from pledgeflow.operators.timeline import known_at_launch, latest_rates
from pledgeflow.sources.tables import CAMPAIGNS, OPEN_CAMPAIGNS, read_table

DOLLARS = "USD"
DAY_SECONDS = 86400


def launch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each finished and open campaign, how many others were live at its launch and how those decided had ended."""
    country = filled_code(repaired_country("country", "currency")).alias("country")
    times = [lenient_int(c, INT64).alias(c) for c in ("launched_at", "deadline")]
    raw = read_table(spark, data_dir, CAMPAIGNS)
    outcome = [lenient_int("state_changed_at", INT64).alias("state_changed_at"), lenient_int("final_status").alias("final_status")]
    rows = raw.select("project_id", country, *times)
    unfinished = read_table(spark, data_dir, OPEN_CAMPAIGNS).select("project_id", country, *times)
    return known_at_launch(rows.unionByName(unfinished), raw.select("project_id", country, *outcome))


def goals_in_dollars(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Goals of raw campaigns in US dollars, at the latest rate known on the launch day.

    ``rates`` hold ``currency, day, rate``: dollars for one unit, by days since 1970. Dollars
    need no rate. Without a currency, a launch or an early enough rate, the rate is null.
    """
    day = F.floor(lenient_int("launched_at", INT64) / F.lit(DAY_SECONDS)).cast("bigint")
    rows = raw.select("project_id", lenient_int("goal").alias("goal"), repaired_currency("currency").alias("currency"), day.alias("day"))
    foreign = rates.where(F.col("currency") != F.lit(DOLLARS))
    latest = bounded(latest_rates(rows.select("currency", "day").distinct(), foreign))
    rate = F.when(F.col("currency") == F.lit(DOLLARS), F.lit(1.0)).otherwise(F.col("rate"))
    return rows.join(latest, ["currency", "day"], "left").select(
        "project_id", "goal", "currency", "rate_day", rate.alias("rate"), (F.col("goal") * rate).alias("goal_usd")
    )
