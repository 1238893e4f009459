from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from pledgeflow.functions.stopwords import ENGLISH_STOP_WORDS
from pledgeflow.operators import features as X
from pledgeflow.plans import features as plans
from pledgeflow.plans import features_sql as sql
from tests.conftest import duck, duck_rows, rows_of

SQL_CHECKED = [
    ("tokenize", sql.TOKENIZE),
    ("remove_stop_words", sql.REMOVE_STOP_WORDS),
    ("term_counts", sql.TERM_COUNTS),
    ("idf_weights", sql.IDF_WEIGHTS),
    ("tf_idf", sql.TF_IDF),
    ("tfidf_top_terms", sql.TFIDF_TOP_TERMS),
    ("vocabulary_pruned", sql.VOCABULARY_PRUNED),
    ("term_counts_fixed", sql.TERM_COUNTS_FIXED),
    ("category_index", sql.CATEGORY_INDEX),
    ("one_hot", sql.ONE_HOT),
    ("one_hot_keep", sql.ONE_HOT_KEEP),
    ("train_test_split", sql.TRAIN_TEST_SPLIT),
    ("split_label_counts", sql.SPLIT_LABEL_COUNTS),
    ("unseen_categories", sql.UNSEEN_CATEGORIES),
    ("assemble_features", sql.ASSEMBLE_FEATURES),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, query", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
def test_feature_reports_match_sql(spark, table_dir, name, query):
    got = rows_of(getattr(plans, name)(spark, table_dir))
    assert got == duck_rows(duck(table_dir), query)


def test_stop_words_are_the_standard_list(spark):
    assert len(ENGLISH_STOP_WORDS) == 181
    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def small_docs(spark):
    texts = ["The Café_1 isn't big, BIG!", "big dog", "", "dog cat", "cat", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return X.term_frequencies(X.text_terms(df)).drop("text")


def test_tokens_and_stop_words(spark):
    got = {r.id: r.tokens for r in small_docs(spark).collect()}
    assert got[0] == ["caf", "_1", "isn", "big", "big"]
    assert got[1] == ["big", "dog"] and got[2] == [] and got[5] == []


def test_term_frequencies_and_idf(spark):
    docs = small_docs(spark)
    tf = {r.id: {t.term: t["count"] for t in r.tf} for r in docs.collect()}
    assert tf[0] == {"caf": 1, "_1": 1, "isn": 1, "big": 2} and tf[2] == {}
    idf = {r.term: round(r.idf, 6) for r in X.idf_weights(X.fit_vocabulary(docs), 6).collect()}
    # Six documents: big, cat and dog appear in two each, the rest in one.
    assert idf["big"] == round(__import__("math").log(7 / 3), 6)
    assert idf["caf"] == round(__import__("math").log(7 / 2), 6)


def test_fixed_vocabulary_counts(spark):
    df = spark.createDataFrame([(["a", "c", "a", "z"],)], "tokens array<string>")
    assert X.fixed_term_counts(df, "tokens", ["a", "b", "c"]).first().counts == [2, 0, 1]


def test_category_index_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in "abacba"], "c string")
    got = {r.value: (r.idx, r.n_rows) for r in X.category_index(df, "c").collect()}
    assert got == {"a": (0.0, 3), "b": (1.0, 2), "c": (2.0, 1)}


def test_term_counts_sum_to_token_total(spark, medium_dir):
    total = plans.term_counts(spark, medium_dir).agg(F.sum("count")).first()[0]
    tokens = plans.remove_stop_words(spark, medium_dir).agg(F.sum(F.size("tokens"))).first()[0]
    assert total == tokens


def test_random_split_is_complete_seeded_and_near_eighty_percent(spark, medium_dir):
    first = plans.random_split(spark, medium_dir).collect()
    again = plans.random_split(spark, medium_dir).collect()
    labelled = plans.training_rows(spark, medium_dir).where("final_status IN (0, 1)").count()
    assert len(first) == labelled
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    n_train = sum(r.split == "train" for r in first)
    assert abs(n_train - 0.8 * labelled) <= 4 * (0.16 * labelled) ** 0.5
    assert {r.split for r in first} <= {"train", "test"}


def test_one_hot_keep_slots_for_unseen_and_null(spark):
    index = X.category_index(spark.createDataFrame([(v,) for v in "abacba"], "c string"), "c")
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "c string")
    kept = {r.c: (r.slot, r.size) for r in X.one_hot_slots(rows, "c", index, "slot", "size", drop_last=False).collect()}
    assert kept == {"a": (0, 3), "b": (1, 3), "c": (2, 3), "z": (None, 3), None: (None, 3)}
    dropped = {r.c: r.slot for r in X.one_hot_slots(rows, "c", index, "slot", "size", drop_last=True).collect()}
    assert dropped == {"a": 0, "b": 1, "c": None, "z": None, None: None}


def test_largest_keeps_top_counts_and_breaks_ties_by_term(spark):
    from pledgeflow.operators.ranking import largest

    rows = [("a", 9), ("b", 7), ("c", 7), ("d", 5), ("e", 5), ("f", 5), ("g", 1)]
    df = spark.createDataFrame(rows, "term string, total_count bigint").repartition(3)
    for k, want in [(1, "a"), (3, "abc"), (4, "abcd"), (5, "abcde"), (7, "abcdefg"), (50, "abcdefg")]:
        got = "".join(sorted(r.term for r in largest(df, "total_count", "term", k).collect()))
        assert got == want
