"""Word counting over text lines: case-sensitive, map-and-reduce, case-folded, per page.

Every count is one ``explode`` followed by a hash aggregation with a map-side
partial phase, so a very frequent word (or a page holding a third of all lines)
is pre-summed inside each task before the shuffle and never lands in one task
as raw occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.text import space_words, space_words_trimmed
from pledgeflow.operators.ranking import global_rank, top_k

RAW = "raw"
FOLDED = "folded"


def words(lines: DataFrame, value: str = "value", trimmed: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, in column ``word``, with ``keep`` columns carried along."""
    split = space_words_trimmed(value) if trimmed else space_words(value)
    return lines.select(*keep, F.explode(split).alias("word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``[word, count]``: exact, case-sensitive counts; empty words included."""
    return words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_trimmed(lines: DataFrame, value: str = "value") -> DataFrame:
    """``[word, count]`` with trailing empty words of each line dropped before counting."""
    return words(lines, value, trimmed=True).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def fold_counts(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Regroup already-counted words by their lower-cased form and sum the counts."""
    return counts.groupBy(F.lower(F.col(word)).alias("word")).agg(F.sum(count).cast("bigint").alias("count"))


def word_count_folded(lines: DataFrame, value: str = "value") -> DataFrame:
    """``[word, count]`` by lower-cased word.

    Lower-casing each occurrence before counting gives the same sums as folding
    the case-sensitive counts, with one shuffle instead of two.
    """
    occurrences = words(lines, value).select(F.lower("word").alias("word"))
    return occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_group(lines: DataFrame, group: str, value: str = "value") -> DataFrame:
    """``[group, word, count]`` of lower-cased words within each group (for example a page).

    The aggregation key is the pair, so a huge group spreads over many tasks by
    word, and the partial phase sums repeats inside each task first.
    """
    occurrences = words(lines, value, keep=(group,)).select(group, F.lower("word").alias("word"))
    return occurrences.groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``[rank, word, count]``: the ``k`` highest counts, ties by word in binary order."""
    return top_k(counts.select("word", "count"), [F.col("count").desc(), F.col("word").asc()], k)


def word_frequencies(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """``[mode, rank, word, count]``: top ``k`` case-sensitive (``raw``) and case-folded words.

    The folded list reuses the case-sensitive counts, so the text is split and
    exploded once.
    """
    raw = word_count(lines, value)
    folded = fold_counts(raw)
    return top_words(raw, k).select(F.lit(RAW).alias("mode"), "rank", "word", "count").unionByName(
        top_words(folded, k).select(F.lit(FOLDED).alias("mode"), "rank", "word", "count")
    )


def words_sorted(counts: DataFrame) -> DataFrame:
    """``[rank, word, count]``: every word ranked by count descending, then word."""
    ranked = global_rank(counts.select("word", "count"), [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("bigint"), "word", "count")


def vocabulary_size(lines: DataFrame, value: str = "value") -> DataFrame:
    """``[raw_words, folded_words, total_words]``: distinct words, distinct lower-cased words, occurrences.

    Counts distinct words from the case-sensitive counts, so each distinct word is
    shuffled once rather than each occurrence.
    """
    raw = word_count(lines, value)
    return raw.agg(
        F.count(F.lit(1)).alias("raw_words"),
        F.count_distinct(F.lower("word")).alias("folded_words"),
        F.sum("count").cast("bigint").alias("total_words"),
    )
