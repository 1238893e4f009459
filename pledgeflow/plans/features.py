"""Feature reports over the classifier input (``training_set``), as named rows.

Vectors are reported as rows of (campaign, term or feature, value) rather than as
slot numbers, so every value can be traced to a word or a code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.functions.text import term_frequencies
from pledgeflow.operators import features as X
from pledgeflow.operators import split as S
from pledgeflow.operators.lookup import bounded
from pledgeflow.operators.model import CATEGORIES, LABEL, NUMERIC, labelled
from pledgeflow.session import spread
from pledgeflow.sources.tables import TRAINING_SET, read_table

KEY = "project_id"
# Terms counted by the fixed-vocabulary report, in output order.
FIXED_VOCABULARY = ["game", "album", "film", "music", "art", "book", "card", "design", "coffee", "community"]
# Pruned vocabulary: minimum document frequency and size.
PRUNED_MIN_DF = 2
PRUNED_VOCAB_SIZE = 10000
TOP_TERMS = 5


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAINING_SET)


def documents(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``[*keep, tf]``: per-row counts of the stop-word-free tokens of ``text``."""
    keep = keep or [KEY]
    terms = X.text_terms(spread(df.select(*keep, "text")))
    return terms.select(*keep, term_frequencies("tokens").alias("tf"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows (final_status 0 or 1) with their key-hash split."""
    return S.key_hash_split(labelled(training_rows(spark, data_dir)), KEY)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of each campaign's text."""
    return X.tokenize(training_rows(spark, data_dir).select(KEY, "text")).select(KEY, "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words."""
    return X.text_terms(training_rows(spark, data_dir).select(KEY, "text")).select(KEY, "tokens")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts of vocabulary terms per campaign, vocabulary fitted on all rows."""
    docs = documents(training_rows(spark, data_dir))
    return X.term_counts(docs, X.fit_vocabulary(docs), [KEY])


def _idf(docs: DataFrame) -> DataFrame:
    return X.idf_weights(X.fit_vocabulary(docs), docs.count())


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency of each vocabulary term."""
    return _idf(documents(training_rows(spark, data_dir)))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term count times idf per campaign and term."""
    docs = documents(training_rows(spark, data_dir))
    return X.tf_idf(docs, _idf(docs), [KEY])


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five terms with the highest TF-IDF weight in each campaign."""
    docs = documents(training_rows(spark, data_dir))
    return X.top_terms_per_document(docs, _idf(docs), [KEY], TOP_TERMS)


def vocabulary_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least two campaigns, then the ten thousand most frequent."""
    docs = documents(training_rows(spark, data_dir))
    return X.fit_vocabulary(docs, vocab_size=PRUNED_VOCAB_SIZE, min_df=PRUNED_MIN_DF)


def term_counts_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a fixed term list per campaign, without fitting."""
    terms = X.text_terms(training_rows(spark, data_dir).select(KEY, "text"))
    return X.fixed_term_counts(terms, "tokens", FIXED_VOCABULARY).select(KEY, "counts")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of country and currency codes, with row counts."""
    rows = training_rows(spark, data_dir)
    parts = [
        X.category_index(rows, c).select(F.lit(c).alias("column_name"), "value", "idx", "n_rows") for c in CATEGORIES
    ]
    return reduce(DataFrame.unionByName, parts)


def _one_hot(rows: DataFrame, fitted_on: DataFrame, drop_last: bool) -> DataFrame:
    out = rows
    for c, name in zip(CATEGORIES, ["country", "currency"]):
        out = X.one_hot_slots(out, c, X.category_index(fitted_on, c), f"{name}_slot", f"{name}_size", drop_last)
    return out.select(KEY, "country_slot", "country_size", "currency_slot", "currency_size")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots of country and currency, last category all zeros, fitted on all rows."""
    rows = training_rows(spark, data_dir)
    return _one_hot(rows, rows, drop_last=True)


def one_hot_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots of test rows, fitted on training rows; unseen values set no slot."""
    rows = split_rows(spark, data_dir)
    train = rows.where(F.col("split") == S.TRAIN)
    return _one_hot(rows.where(F.col("split") == S.TEST), train, drop_last=False)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled campaigns with a repeatable 80/20 split by key hash."""
    return split_rows(spark, data_dir).select(KEY, LABEL, "split")


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and label."""
    return split_rows(spark, data_dir).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n_rows"))


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled campaigns split at random, seeded, about 80/20."""
    rows = labelled(training_rows(spark, data_dir)).select(KEY, LABEL)
    return S.random_split(rows, 0.8, seed)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and currency values of test rows that no training row holds."""
    rows = split_rows(spark, data_dir)
    parts = []
    for c in CATEGORIES:
        seen = bounded(rows.where(F.col("split") == S.TRAIN).select(F.col(c).alias("value")).distinct())
        test = rows.where(F.col("split") == S.TEST).select(F.col(c).alias("value"))
        unseen = test.join(seen, test["value"].eqNullSafe(seen["value"]), "left_anti")
        parts.append(
            unseen.groupBy("value").agg(F.count(F.lit(1)).alias("test_rows")).select(
                F.lit(c).alias("column_name"), "value", "test_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def assembled_feature_rows(rows: DataFrame, train: DataFrame, keep: list[str]) -> DataFrame:
    """``[*keep, feature, value]`` of the classifier's features, fitted on ``train``.

    TF-IDF per vocabulary term, the numeric columns with null as -1, and one
    indicator per training category value; zero values give no row.
    """
    train_docs = documents(train)
    idf = X.idf_weights(X.fit_vocabulary(train_docs), train_docs.count())
    docs = documents(rows, keep)
    text = X.tf_idf(docs, idf, keep).select(
        *keep, F.concat(F.lit("tf_idf:"), F.col("term")).alias("feature"), F.col("tf_idf").alias("value")
    )
    numbers = rows.select(
        *keep,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(-1)).cast("double").alias("value"))
                    for c in NUMERIC
                ]
            )
        ),
    )
    codes = []
    for c in CATEGORIES:
        seen = bounded(train.select(F.col(c).alias("__seen")).distinct())
        hit = rows.join(seen, rows[c] == seen["__seen"], "left_semi")
        codes.append(hit.select(*keep, F.concat(F.lit(f"{c}:"), F.col(c)).alias("feature"), F.lit(1.0).alias("value")))
    out = reduce(DataFrame.unionByName, [text, numbers, *codes])
    return out.where(F.col("value") != F.lit(0.0))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named feature rows of every labelled campaign, fitted on training rows."""
    rows = split_rows(spark, data_dir)
    train = rows.where(F.col("split") == S.TRAIN)
    return assembled_feature_rows(rows, train, [KEY, "split"]).select(KEY, "split", "feature", "value")
