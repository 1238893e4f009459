from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pledgeflow.plans import features as feature_plans
from pledgeflow.operators.split import with_folds
from pledgeflow.plans import models as plans
from tests.conftest import duck, duck_rows


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return plans.train_classifier(spark, small_dir).collect()


def test_training_predictions_follow_probability(trained):
    assert trained
    for r in trained:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1 if r.probability > 0.3 else 0)


def test_training_log_loss_beats_constant(trained):
    eps = 1e-15
    share = sum(r.final_status for r in trained) / len(trained)

    def loss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(r.probability, r.final_status) for r in trained) / len(trained)
    constant = sum(loss(share, r.final_status) for r in trained) / len(trained)
    assert model <= constant


def test_feature_weights_reproduce_probabilities(spark, small_dir, trained):
    weights = {r.feature: r.weight for r in plans.feature_weights(spark, small_dir).collect()}
    assert len(weights) == len(set(weights))
    rows = feature_plans.assemble_features(spark, small_dir).where(F.col("split") == "train").collect()
    margin = {}
    for r in rows:
        margin[r.project_id] = margin.get(r.project_id, 0.0) + weights[r.feature] * r.value
    probs = {r.project_id: r.probability for r in trained}
    for pid, m in margin.items():
        expected = 1.0 / (1.0 + math.exp(-(weights["(intercept)"] + m)))
        assert math.isclose(probs[pid], expected, rel_tol=1e-9, abs_tol=1e-12)


def test_model_roundtrip_scores_identically(spark, small_dir):
    rows = plans.model_roundtrip(spark, small_dir).collect()
    assert rows and all(r.same for r in rows)


def test_unfitted_roundtrip_agrees(spark, small_dir):
    rows = plans.unfitted_model_roundtrip(spark, small_dir).collect()
    assert rows and all(r.prediction_original == r.prediction_loaded for r in rows)


def test_train_and_evaluate_counts_cover_test_rows(spark, small_dir):
    counts = plans.train_and_evaluate(spark, small_dir).collect()
    n_test = duck_rows(
        duck(small_dir),
        "SELECT count(*) FROM training_set WHERE final_status IN (0, 1) AND "
        "CAST('0x' || substr(md5('42:' || project_id), 1, 8) AS BIGINT) % 100 >= 80",
    )[0][0]
    for model in ("base", "tuned"):
        assert sum(r["count"] for r in counts if r.model == model) == n_test


def test_tune_holdout_chooses_one(spark, small_dir):
    rows = plans.tune_holdout(spark, small_dir).collect()
    assert sorted(r.elastic_net for r in rows) == [0.0, 0.5, 1.0]
    assert sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: (r.rmse, r.elastic_net))
    assert best.chosen and all(0.0 <= r.rmse <= 1.0 for r in rows)


def test_score_open_campaigns_scores_every_row(spark, small_dir):
    rows = plans.score_open_campaigns(spark, small_dir).collect()
    n_open = duck_rows(duck(small_dir), "SELECT count(*) FROM open_campaigns")[0][0]
    assert len(rows) == n_open
    assert all(r.prediction == (1 if r.probability > 0.3 else 0) for r in rows)


def test_shared_features_equal_a_full_pipeline_per_candidate(spark, small_dir):
    from pledgeflow.operators import model as ML

    train, test = plans._training_sets(spark, small_dir)
    settings = ML.ClassifierSettings(reg_param=ML.TUNING_REG, elastic_net=0.5)
    pipeline, _ = ML.build_pipeline(settings)
    whole = pipeline.fit(train)
    features = ML.fit_features(train)
    try:
        shared = ML.with_classifier(features, settings)
    finally:
        features.release()
    a = {r.project_id: (r.probability, r.prediction) for r in ML.score(whole, test, ["project_id"]).collect()}
    b = {r.project_id: (r.probability, r.prediction) for r in ML.score(shared, test, ["project_id"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(a[k][0], b[k][0], rel_tol=1e-9, abs_tol=1e-12) and a[k][1] == b[k][1]


def test_tune_kfold_chooses_the_best_mean_auc(spark, small_dir):
    rows = plans.tune_kfold(spark, small_dir).collect()
    assert sorted(r.elastic_net for r in rows) == [0.0, 0.5, 1.0]
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)
    best = max(rows, key=lambda r: (r.mean_auc, -r.elastic_net))
    assert best.chosen and sum(r.chosen for r in rows) == 1


def test_kfold_refuses_folds_with_one_label(spark):
    from pledgeflow.operators import model as ML

    # Made-up campaigns: fold 0 holds only label 1, so it has no AUC.
    rows = [
        (f"p{i}", f"word{i % 3} story", "US", "USD", 30, 5, 1000 * (i % 7), i % 2 if i % 5 else 1, i % 5)
        for i in range(60)
    ]
    df = spark.createDataFrame(
        rows,
        "project_id string, text string, country2 string, currency2 string, days_campaign int, "
        "hours_prepa int, goal int, final_status int, fold int",
    )
    with pytest.raises(ValueError, match=r"folds \[0\]"):
        ML.tune_kfold(df, "fold", 5)
    dealt = with_folds(df.drop("fold"), "final_status", 5)
    assert dealt.select("fold", "final_status").distinct().count() == 10
    assert sorted(dealt.collect()) == sorted(with_folds(df.drop("fold").repartition(3), "final_status", 5).collect())
    assert all(0.0 <= m <= 1.0 for m in ML.tune_kfold(dealt, "fold", 5).metrics)


def test_vocabulary_stage_is_saved_unfitted_and_equals_count_vectorizer(spark, scratch):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import CountVectorizer

    from pledgeflow.operators.vocabulary import VocabularyCounter

    words = [["a", "b", "b", "b"], ["b", "c", "c"], ["c", "d"], []]
    rows = spark.createDataFrame([(w,) for w in words], "words array<string>")
    for size, least in ((100, 1.0), (2, 1.0), (100, 2.0), (100, 0.5)):
        settings = {"inputCol": "words", "outputCol": "tf", "vocabSize": size, "minDF": least}
        path = f"{scratch}/stages-{size}-{least}"
        Pipeline(stages=[VocabularyCounter(**settings)]).save(path)
        found, plain = Pipeline.load(path).fit(rows).stages[0], CountVectorizer(**settings).fit(rows)
        assert set(found.vocabulary) == set(plain.vocabulary)
        assert found.vocabulary[:1] == plain.vocabulary[:1] == ["b"]
