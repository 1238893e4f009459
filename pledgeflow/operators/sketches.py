"""Approximate word statistics with stated error bounds and bounded shuffle volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.operators.ranking import top_k

# Words that a sketch follows at once; counts are off by at most a few ten-thousandths of all words.
TRACKED_WORDS = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, column: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct values of ``column``.

    Each task keeps a fixed-size register array, so memory and shuffle do not grow
    with the data; ``rsd`` 0.01 puts 5% at five standard deviations.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(out))


def approx_top_words(words: DataFrame, k: int = 10, tracked: int = TRACKED_WORDS) -> DataFrame:
    """``[rank, word, count]``: the ``k`` words with the highest estimated counts.

    Every task keeps a frequent-items sketch of at most ``tracked`` words, and the sketches
    are merged, so memory and shuffle do not grow with the number of distinct words. Ties
    by word in binary order.
    """
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked))
    listed = words.where(F.col("word").isNotNull()).agg(top.alias("top")).select(F.inline("top"))
    return top_k(listed.select(F.col("item").alias("word"), "count"), [F.col("count").desc(), F.col("word").asc()], k)
