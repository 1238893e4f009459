"""How far the values of a column have moved between old and new rows, from 0 to 1."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.operators.features import text_terms
from pledgeflow.operators.scan import running


def _counts(old: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``[feature, value, gap]``: for each value the difference of its shares, times both row counts.

    Whole numbers keep equal shares at exactly 0.
    """
    sides = []
    for rows, is_new in ((old, 0), (new, 1)):
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]))
        sides.append(rows.select(values.alias("v")).select("v.*", F.lit(is_new).alias("is_new")))
    counted = sides[0].unionByName(sides[1]).groupBy("feature", "value")
    counted = counted.agg(F.sum(1 - F.col("is_new")).alias("old"), F.sum("is_new").alias("new"))
    exact = "decimal(19,0)"
    gap = F.col("old").cast(exact) * F.lit(new.count()).cast(exact) - F.col("new").cast(exact) * F.lit(old.count()).cast(exact)
    return counted.select("feature", "value", gap.alias("gap"))


def _shares(drifts: DataFrame, old: DataFrame, new: DataFrame, columns: list[str], most: Column) -> DataFrame:
    """Divide by both row counts; null when a side has no rows."""
    whole = float(old.count()) * float(new.count())
    features = old.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(drifts.groupBy("feature").agg(most.alias("most")), "feature", "left").select(
        "feature", (F.col("most").cast("double") / F.lit(whole or None)).alias("drift")
    )


def category_drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """``[feature, drift]``: half the summed differences between the shares of each value."""
    return _shares(_counts(old, new, columns, "string"), old, new, columns, F.sum(F.abs("gap")) / 2)


def number_drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """``[feature, drift]``: the largest difference between the shares of rows up to any value.

    Columns hold whole numbers without nulls. Shares are summed up in order of the values in
    many tasks (``pledgeflow.operators.scan``).
    """
    summed = running(_counts(old, new, columns, "bigint"), "feature", "value", F.col("gap"), "through")
    return _shares(summed, old, new, columns, F.max(F.abs("through")))


def text_drift(old: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """``[feature, drift]``: the share of word occurrences in new rows whose word no old row has."""
    words = [text_terms(rows.select(column), column).select(F.explode("tokens").alias("word")) for rows in (old, new)]
    counts = words[1].groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = words[0].distinct().withColumn("known", F.lit(1))
    share = F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)) / F.sum("n")
    drift = F.when(F.lit(not old.isEmpty()), share)
    return counts.join(known, "word", "left").agg(drift.alias("drift")).select(F.lit(column).alias("feature"), "drift")


def drift(old: DataFrame, new: DataFrame, categories: list[str], numbers: list[str], text: str) -> DataFrame:
    """``[feature, drift]`` of all named columns, which both tables have."""
    parts = [category_drift(old, new, categories), number_drift(old, new, numbers), text_drift(old, new, text)]
    return reduce(DataFrame.unionByName, parts)
