"""Text and category features as DataFrame operations: tokens, vocabulary, TF-IDF, indexes.

These compute the same values as the fitted Spark ML stages of the classifier
(``pledgeflow.operators.model``), but as rows, so reports can name each term and
category. Per-document term counts are computed inside each row (sort and run
lengths), so counting needs no shuffle; corpus statistics are one hash
aggregation with a map-side phase. Lookups of the vocabulary, IDF weights and
category indexes go through ``pledgeflow.operators.lookup.bounded``: they are
broadcast only after their measured size proves small, because their keys (a
frequent term, a dominant country) can be hot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.stopwords import ENGLISH_STOP_WORDS
from pledgeflow.functions.text import with_term_frequencies, word_tokens
from pledgeflow.operators.lookup import bounded
from pledgeflow.operators.ranking import global_rank, largest
from pledgeflow.session import cut_lineage

# Largest vocabulary the classifier keeps, by total term count.
MAX_VOCABULARY = 262144


def english_stop_words() -> list[str]:
    """The English stop-word list (181 words), matched ignoring case."""
    return list(ENGLISH_STOP_WORDS)


def tokenize(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``: lower-cased word tokens split at non-word characters; null text gives none."""
    return df.withColumn(out, word_tokens(text))


def remove_stop_words(df: DataFrame, tokens: str = "tokens", out: str = "tokens") -> DataFrame:
    """Drop English stop words (ignoring case) from ``tokens``, keeping order and repeats."""
    tmp = f"__{out}_kept"
    remover = StopWordsRemover(inputCol=tokens, outputCol=tmp, stopWords=english_stop_words(), caseSensitive=False)
    return remover.transform(df).drop(out).withColumnRenamed(tmp, out)


def text_terms(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Tokenize ``text`` and remove stop words: the terms the classifier counts."""
    return remove_stop_words(tokenize(df, text, out), out, out)


def term_frequencies(df: DataFrame, tokens: str = "tokens", out: str = "tf") -> DataFrame:
    """Add ``out``: array of ``(term, count)`` for each distinct token of the row."""
    return with_term_frequencies(df, tokens, out)


def _term_rows(docs: DataFrame, keep: list[str], tf: str) -> DataFrame:
    """``[*keep, term, count]``: one row per document and distinct term.

    ``explode_outer`` plus a null filter, rather than ``explode``: for a plain
    explode the optimizer infers a non-empty filter below the scan that would
    evaluate the whole tokenize-and-count expression a second time per row.
    """
    exploded = docs.select(*keep, F.explode_outer(tf).alias("t")).where(F.col("t").isNotNull())
    return exploded.select(*keep, F.col("t.term").alias("term"), F.col("t.count").alias("count"))


def corpus_term_stats(docs: DataFrame, tf: str = "tf") -> DataFrame:
    """``[term, doc_freq, total_count]`` over all documents (one row per document)."""
    return (
        docs.select(F.explode_outer(tf).alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy(F.col("t.term").alias("term"))
        .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("t.count").cast("bigint").alias("total_count"))
    )


def fit_vocabulary(
    docs: DataFrame,
    tf: str = "tf",
    vocab_size: int = MAX_VOCABULARY,
    min_df: int = 1,
    materialize: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """``[term, doc_freq, total_count]`` of the kept terms.

    Keeps terms in at least ``min_df`` documents, then the ``vocab_size`` with the
    highest total count (ties at the cut-off by term). The cut-off is found from a
    histogram of counts, so no task gathers ``vocab_size`` rows from every other.
    The corpus statistics are read several times, so ``materialize`` stores them
    first: a reliable checkpoint by default, or a cache when the caller collects
    the result at once and can release it.
    """
    stats = materialize(corpus_term_stats(docs, tf).where(F.col("doc_freq") >= F.lit(min_df)))
    return largest(stats, "total_count", "term", vocab_size)


def idf_weights(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """``[term, doc_freq, idf]`` with ``idf = ln((N + 1) / (doc_freq + 1))`` for ``N = n_docs``."""
    n = F.lit(int(n_docs))
    return vocabulary.select(
        "term", "doc_freq", F.log((n + F.lit(1)).cast("double") / (F.col("doc_freq") + F.lit(1))).alias("idf")
    )


def term_counts(docs: DataFrame, vocabulary: DataFrame, keep: list[str], tf: str = "tf") -> DataFrame:
    """``[*keep, term, count]`` for every document and vocabulary term it holds."""
    return _term_rows(docs, keep, tf).join(bounded(vocabulary.select("term")), "term").select(*keep, "term", "count")


def tf_idf(docs: DataFrame, idf: DataFrame, keep: list[str], tf: str = "tf") -> DataFrame:
    """``[*keep, term, tf_idf]``: term count times the term's idf, no normalization."""
    return _term_rows(docs, keep, tf).join(bounded(idf.select("term", "idf")), "term").select(
        *keep, "term", (F.col("count") * F.col("idf")).alias("tf_idf")
    )


def top_terms_per_document(
    docs: DataFrame, idf: DataFrame, keep: list[str], k: int = 5, tf: str = "tf"
) -> DataFrame:
    """``[*keep, rank, term, tf_idf]``: each document's ``k`` highest weights, ties by term.

    Each input row gets its own id, so repeated rows each give their own list.
    The weights are gathered per document (a shuffle keyed by the unique row id,
    so no key is hot) and the top ``k`` come from sorting that small list.
    """
    with_id = docs.withColumn("__doc", F.monotonically_increasing_id())
    weights = tf_idf(with_id, idf, ["__doc", *keep], tf)
    per_doc = weights.groupBy("__doc", *keep).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("tf_idf")).alias("neg"), "term", "tf_idf"))).alias("w")
    )
    best = per_doc.select(*keep, F.posexplode(F.slice("w", 1, k)).alias("pos", "x"))
    return best.select(
        *keep, (F.col("pos") + F.lit(1)).cast("int").alias("rank"), F.col("x.term").alias("term"), F.col("x.tf_idf").alias("tf_idf")
    )


def fixed_term_counts(df: DataFrame, tokens: str, vocabulary: list[str], out: str = "counts") -> DataFrame:
    """Add ``out``: occurrences of each given term in ``tokens``, in vocabulary order.

    Counts a fixed term list without fitting: one pass per row, no shuffle.
    """

    def occurrences(term: str):
        return F.size(F.filter(F.col(tokens), lambda t: t == F.lit(term))).cast("bigint")

    return df.withColumn(out, F.array(*[occurrences(term) for term in vocabulary]))


def category_index(df: DataFrame, column: str) -> DataFrame:
    """``[value, idx, n_rows]``: values by frequency, most frequent at 0.0, ties by value.

    Counting is a hash aggregation; the ranking runs over distinct values only,
    range-partitioned, never in one task.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = global_rank(counts, [F.col("n_rows").desc(), F.col("value").asc_nulls_first()], "rank")
    return ranked.select("value", (F.col("rank") - F.lit(1)).cast("double").alias("idx"), "n_rows")


def one_hot_slots(
    df: DataFrame, column: str, index: DataFrame, slot: str, size: str, drop_last: bool = True
) -> DataFrame:
    """Add ``slot`` (set position or null) and ``size`` (number of slots) for ``column``.

    With ``drop_last`` a column of k categories has k-1 slots and the last index
    sets none; without it, k slots. Values missing from ``index`` set none.
    """
    width = index.count() - (1 if drop_last else 0)
    lookup = bounded(index.select(F.col("value").alias("__v"), F.col("idx").cast("int").alias("__i")))
    joined = df.join(lookup, df[column].eqNullSafe(lookup["__v"]), "left")
    return (
        joined.withColumn(slot, F.when(F.col("__i") < F.lit(width), F.col("__i")))
        .withColumn(size, F.lit(width).cast("int"))
        .drop("__v", "__i")
    )
