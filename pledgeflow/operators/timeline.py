"""What was known at a moment: counts of running and decided campaigns, and the latest rate of a currency.

All figures come from running totals over changes in time, cut into chunks
(``pledgeflow.operators.scan``), so no row is compared with all others and no task
holds a whole country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeflow.operators.lookup import bounded
from pledgeflow.operators.scan import running, with_chunks


def _launches(rows: DataFrame) -> DataFrame:
    """``[project_id, launched_at, start, end]``: the time each launch adds to those of its campaign before it.

    The pieces of one campaign do not overlap, so it counts once wherever its rows
    do. ``end`` is at or before ``start`` where a launch adds nothing, and null without a deadline.
    """
    launches = rows.where(F.col("launched_at").isNotNull()).groupBy("project_id", "launched_at").agg(F.max("deadline").alias("deadline"))
    in_time = Window.partitionBy("project_id").orderBy("launched_at")
    before = F.max("deadline").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    end = F.max("deadline").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return launches.select("project_id", "launched_at", F.greatest("launched_at", before).alias("start"), end.alias("end"))


def _change(time: Column | str, amount: int) -> Column:
    return F.struct((F.col(time) if isinstance(time, str) else time).alias("time"), F.lit(amount).alias("change"))


def live_at_launch(rows: DataFrame) -> DataFrame:
    """``[project_id, launched_at, live]``: how many other campaigns were running at each launch.

    A campaign runs from a row's ``launched_at`` until just before its ``deadline``.
    """
    launches = _launches(rows)
    changes = F.when(
        F.col("end") > F.col("start"), F.array(_change("launched_at", 0), _change("start", 1), _change("end", -1))
    ).otherwise(F.array(_change("launched_at", 0)))
    per_time = launches.select(F.inline(changes)).groupBy("time").agg(F.sum("change").alias("change"))
    totals = running(per_time.withColumn("everywhere", F.lit(0)), "everywhere", "time", F.col("change"), "running")
    itself = F.coalesce(F.col("end") > F.col("launched_at"), F.lit(False)).cast("bigint")
    there = bounded(totals.select(F.col("time").alias("launched_at"), "running"))
    return launches.join(there, "launched_at").select("project_id", "launched_at", (F.col("running") - itself).alias("live"))


def _first_outcomes(finished: DataFrame) -> DataFrame:
    """``[project_id, country, decided_at, funded_at]``: when each campaign was first known as decided and as funded."""
    decided = finished.where(F.col("final_status").isin(0, 1) & F.col("state_changed_at").isNotNull())
    funded_at = F.min(F.when(F.col("final_status") == F.lit(1), F.col("state_changed_at")))
    return decided.groupBy("project_id", "country").agg(F.min("state_changed_at").alias("decided_at"), funded_at.alias("funded_at"))


def _outcomes_before(outcomes: DataFrame, moments: DataFrame) -> DataFrame:
    """``[country, launched_at, decided, funded]`` for each of ``moments``: outcomes strictly before it."""

    def changes(rows: DataFrame, time: str, decided: int, funded: int) -> DataFrame:
        return rows.where(F.col(time).isNotNull()).select(
            "country", F.col(time).alias("time"), F.lit(decided).alias("decided"), F.lit(funded).alias("funded")
        )

    every = changes(moments, "launched_at", 0, 0).union(changes(outcomes, "decided_at", 1, 0)).union(changes(outcomes, "funded_at", 0, 1))
    totals = every.groupBy("country", "time").agg(F.sum("decided").alias("decided_now"), F.sum("funded").alias("funded_now"))
    totals = with_chunks(totals, "time", out="chunk")
    for name in ("decided", "funded"):
        totals = running(totals, "country", "time", F.col(f"{name}_now"), name, inclusive=False, chunk_col="chunk")
    return totals.select("country", F.col("time").alias("launched_at"), "decided", "funded")


def known_at_launch(rows: DataFrame, finished: DataFrame) -> DataFrame:
    """``[project_id, launched_at, live, decided, funded]``, one row per row of ``rows``.

    ``rows`` hold ``project_id, country, launched_at, deadline``; ``finished`` hold
    ``project_id, country, state_changed_at, final_status``. Other campaigns are counted once each: those
    running at the launch, and those of the same country decided, and funded, before
    it. Without a launch time the counts are null.
    """
    outcomes = _first_outcomes(finished)
    moments = rows.select("country", "launched_at").distinct()
    joined = (
        rows.select("project_id", "country", "launched_at")
        .join(live_at_launch(rows), ["project_id", "launched_at"], "left")
        .join(outcomes, ["project_id", "country"], "left")
        .join(bounded(_outcomes_before(outcomes, moments)), ["country", "launched_at"], "left")
    )

    def others(total: str, own: str) -> Column:
        itself = F.coalesce(F.col(own) < F.col("launched_at"), F.lit(False)).cast("bigint")
        return (F.col(total) - itself).alias(total)

    return joined.select("project_id", "launched_at", "live", others("decided", "decided_at"), others("funded", "funded_at"))


def latest_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``[currency, day, rate_day, rate]``: for each distinct currency and day, the latest rate not after that day.

    ``rates`` hold ``currency, day, rate``; of several rates for one day the highest
    counts. Only distinct days are sorted, so a common currency is no more work than a rare one.
    """
    wanted = days.select("currency", "day", F.lit(None).cast("double").alias("rate"))
    known = wanted.unionByName(rates.select("currency", "day", "rate")).dropna(subset=["currency", "day"])
    per_day = known.groupBy("currency", "day").agg(F.max("rate").alias("rate"))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.col("rate").isNotNull(), F.struct(F.col("day").alias("rate_day"), "rate")), ignorenulls=True)
    return per_day.select("currency", "day", latest.over(so_far).alias("latest")).select("currency", "day", "latest.*")
