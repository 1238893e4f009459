"""What single stages do to odd tables. The key below is made up for the test."""

from __future__ import annotations

from pledgeflow.llm.decontamination import remove_contaminated
from pledgeflow.llm.near_duplicates import remove_near_duplicates
from pledgeflow.llm.secrets import mask_secrets
from pledgeflow.llm.toxicity import remove_toxic

BODY = "\n".join("QUJD" * 16 for _ in range(3)) + "\nQUI="


def test_keeps_one_row_of_each_id_and_group(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " end"), (3, "alone here"), (3, "alone here"), (None, text), (4, None), (5, "")]
    kept = remove_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(kept.collect(), key=repr) == sorted([(1, text), (3, "alone here"), (None, text), (4, None), (5, "")], key=repr)


def test_near_duplicates_share_runs_of_five_words(spark):
    # Swapping every sixth word leaves most pairs of words, but hardly any run of five.
    words = [f"w{i}" for i in range(120)]
    other = [w if i % 12 else "x" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id bigint, text string")
    assert remove_near_duplicates(docs).count() == 2
    assert remove_near_duplicates(docs.withColumn("text", docs.text), shingle_words=1).count() == 1


def test_masks_a_key_but_not_the_prose_before_a_later_end_marker(spark):
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    prose = "A key starts with this marker, and ends with another one further down in the file."
    texts = [f"a {begin}\n{BODY}\n{end} b", f"{begin}\n{prose}\n{end}", f"{begin}\n{BODY}", f"{begin}{end}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    masked = [r.text for r in mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == ["a [private_key] b", f"[private_key]\n{prose}\n{end}", "[private_key]", "[private_key]"]


def test_columns_of_the_input_survive_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "plain text", "a", "b", "c")], "doc_id bigint, text string, toxicity string, Matches string, secret_spans string")
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    items = spark.createDataFrame([(1, "another text")], "item_id bigint, text string")
    for out in (remove_toxic(docs, labels), remove_contaminated(docs, items), mask_secrets(docs)):
        assert out.columns == docs.columns
        assert out.collect() == docs.collect()
