from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from pledgeflow.functions.text import space_words, space_words_trimmed
from pledgeflow.operators import words as W
from pledgeflow.streaming import jobs
from pledgeflow.streaming.batch_log import read_batches, write_batch


def test_space_split_keeps_and_trims_empty_words(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), (" a",)], "v string")
    got = df.select(space_words("v").alias("k"), space_words_trimmed("v").alias("t")).collect()
    assert [r.k for r in got] == [["a", "", "b", ""], [""], ["", "", ""], ["", "a"]]
    assert [r.t for r in got] == [["a", "", "b"], [""], [], ["", "a"]]


def test_folded_counts_sum_raw_counts(spark):
    lines = spark.createDataFrame([("The the THE",), ("Été été x",), ("x\tY y ",)], "value string")
    raw = {r.word: r["count"] for r in W.word_count(lines).collect()}
    folded = {r.word: r["count"] for r in W.word_count_folded(lines).collect()}
    expected = Counter()
    for w, n in raw.items():
        expected[w.lower()] += n
    assert folded == dict(expected)
    assert folded["the"] == 3 and folded["été"] == 2 and folded[""] == 1


def test_words_sorted_ranks_are_dense_and_ordered(spark):
    text = ["b a a", "c c c ", "  ", "", "a"] * 3
    lines = spark.createDataFrame([(t,) for t in text], "value string").repartition(3)
    got = W.words_sorted(W.word_count_trimmed(lines)).orderBy("rank").collect()
    counts = Counter()
    for t in text:
        ws = t.split(" ") if t else [""]
        while ws and ws[-1] == "" and t:
            ws.pop()
        counts.update(ws)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    assert [(r.word, r["count"]) for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))


def test_approx_top_words_with_few_tracked_words(spark):
    from pledgeflow.operators.sketches import approx_top_words

    words = ["a"] * 50 + ["b"] * 30 + [f"w{i}" for i in range(40)] + ["c"] * 20 + [None] * 60
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = approx_top_words(df, 2, tracked=64).orderBy("rank").collect()
    assert [(r.word, r["count"]) for r in got] == [("a", 50), ("b", 30)]


def test_compacted_batches_give_the_same_counts(spark, scratch):
    schema = jobs.WORD_COUNT_SCHEMA
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 3)], [("c", 2)]]):
        if batch == 2:
            jobs.compact_word_counts(spark, scratch)
        write_batch(spark.createDataFrame(rows, schema), scratch, batch)
    want = [("a", 3), ("b", 1), ("c", 2)]
    assert sorted(map(tuple, jobs.current_word_counts(spark, scratch).collect())) == want
    assert read_batches(spark, scratch, schema).count() == 3
    jobs.compact_word_counts(spark, scratch)
    jobs.compact_word_counts(spark, scratch)
    assert sorted(map(tuple, jobs.current_word_counts(spark, scratch).collect())) == want
