"""Keeping the classifier current: yearly backtests, the full tuning grid and retraining on new campaigns."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.functions.casts import INT64, lenient_int
from pledgeflow.functions.text import term_frequencies
from pledgeflow.operators import campaigns as C
from pledgeflow.operators import metrics as M
from pledgeflow.operators import model as ML
from pledgeflow.operators.features import corpus_term_stats
from pledgeflow.operators.ranking import largest
from pledgeflow.plans.models import KEY, as_classifier_input, rows_left_out, score_rows, split_sets
from pledgeflow.session import cut_lineage, scratch_path, spread
from pledgeflow.sources import model_store
from pledgeflow.sources.tables import CAMPAIGNS, OPEN_CAMPAIGNS, TRAINING_SET, read_table

YEARS = range(2010, 2016)
MIN_DFS = [50, 70, 90, 95]


def _start(year: int) -> int:
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp())


def _yearly_vocabularies(rows: DataFrame, years: list[int]) -> dict[int, ML.Vocabulary]:
    """Each year's terms among the rows decided before it, from one pass over the text.

    A row's terms are counted once, under the first year whose training rows it belongs to, and the
    counts of earlier years add up to a year's own.
    """
    terms = rows.where("since is not null").select("since", F.explode_outer(term_frequencies("tokens")).alias("t")).where("t is not null")
    known = [F.col("since") <= y for y in years]
    totals = [F.count(F.when(k, 1)).alias(f"df_{y}") for k, y in zip(known, years, strict=True)]
    totals += [F.sum(F.when(k, F.col("t.count"))).alias(f"n_{y}") for k, y in zip(known, years, strict=True)]
    stats = cut_lineage(terms.groupBy("t.term").agg(*totals))
    documents = rows.agg(*[F.count(F.when(k, 1)).alias(str(y)) for k, y in zip(known, years, strict=True)]).first()
    found = {}
    for y in years:
        kept = stats.where(F.col(f"df_{y}") > 0).select("term", F.col(f"df_{y}").alias("doc_freq"), F.col(f"n_{y}").alias("total_count"))
        found[y] = ML.Vocabulary.of(largest(kept, "total_count", "term", ML.MAX_VOCABULARY), documents[str(y)])
    return found


def backtest(campaigns: DataFrame, years: list[int]) -> DataFrame:
    """``[year, train_rows, test_rows, test_funded, auc, rmse]`` of the classifier as each year would have used it.

    ``campaigns`` is classifier input with ``decided`` and ``launched`` in epoch seconds. A year's
    model learns from campaigns decided before it and predicts those launched in it. All years
    share one table of term counts; a term outside a year's vocabulary weighs nothing in it.
    """
    since = reduce(lambda later, y: F.when(F.col("decided") < _start(y), y).otherwise(later), reversed(years), F.lit(None).cast("int"))
    tokens = ML.tokens_of(spread(ML.labelled(campaigns))).withColumn("since", since)
    vocabularies = _yearly_vocabularies(tokens, years)
    terms = sorted({t for v in vocabularies.values() for t in v.terms})
    if terms:
        tokens = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="tf", minTF=1.0).transform(tokens)
    rows = tokens.drop("text", "text_filled", "tokens_raw", "tokens").persist()

    def year_row(year: int) -> tuple:
        early = F.coalesce(F.col("since") <= year, F.lit(False))
        train = rows.where(early)
        test = rows.where(~early & (F.col("launched") >= _start(year)) & (F.col("launched") < _start(year + 1)))
        labels = {r[0]: r[1] for r in train.groupBy(ML.LABEL).count().collect()}
        tested = {r[0]: r[1] for r in test.groupBy(ML.LABEL).count().collect()}
        counts = (year, sum(labels.values()), sum(tested.values()), tested.get(1, 0))
        if len(labels) < 2:
            return (*counts, None, None)
        weighing = []
        if terms:
            known = vocabularies[year]
            weights = {t: log((known.documents + 1) / (df + 1)) for t, df in zip(known.terms, known.doc_freqs, strict=True)}
            weighing = [ElementwiseProduct(scalingVec=Vectors.dense([weights.get(t, 0.0) for t in terms]), inputCol="tf", outputCol="tfidf")]
        features = PipelineModel(stages=[*weighing, *ML.fit_codes(train, bool(terms))])
        learnt = features.transform(train).select(ML.FEATURES, ML.LABEL).persist()
        try:
            classifier = ML.classifier_stage().fit(learnt)
        finally:
            learnt.unpersist()
        scored = ML.score(PipelineModel(stages=[*features.stages, classifier]), test, [ML.LABEL]).persist()
        try:
            return (*counts, M.exact_auc(scored, ML.LABEL, "probability").first()["auc"], M.rmse(scored, ML.LABEL, "prediction").first()["rmse"])
        finally:
            scored.unpersist()

    try:
        with ThreadPoolExecutor(max_workers=3) as pool:
            found = list(pool.map(year_row, years))
    finally:
        rows.unpersist()
    schema = "year int, train_rows bigint, test_rows bigint, test_funded bigint, auc double, rmse double"
    return campaigns.sparkSession.createDataFrame(found, schema)


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the classifier would have predicted each year's campaigns from those decided before."""
    dates = {"decided": lenient_int("state_changed_at", INT64), "launched": lenient_int("launched_at", INT64)}
    prepared = C.prepare(read_table(spark, data_dir, CAMPAIGNS), extra=dates)
    return backtest(as_classifier_input(prepared, list(dates)), list(YEARS))


def tune_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every least document frequency with every elastic-net mix; the best pair is refitted and saved."""
    train, _ = split_sets(read_table(spark, data_dir, TRAINING_SET))
    train = spread(train).persist()
    try:
        candidates = ML.tune_vocabulary(train, KEY, MIN_DFS)
        best = min(candidates, key=lambda c: (c.rmse, c.min_df, c.elastic_net))
        counted = ML.tokens_of(train).select(term_frequencies("tokens").alias("tf"))
        stats = cut_lineage(corpus_term_stats(counted).where(F.col("doc_freq") >= min(MIN_DFS)))
        n_terms = stats.agg(*[F.count(F.when(F.col("doc_freq") >= m, 1)).alias(str(m)) for m in MIN_DFS]).first()
        kept = largest(stats.where(F.col("doc_freq") >= best.min_df), "total_count", "term", ML.MAX_VOCABULARY)
        features = ML.fit_features(train, vocabulary=ML.Vocabulary.of(kept, train.count()))
        try:
            model = ML.with_classifier(features, ML.ClassifierSettings(reg_param=ML.TUNING_REG, elastic_net=best.elastic_net))
        finally:
            features.release()
    finally:
        train.unpersist()
    model.write().overwrite().save(scratch_path(spark, "tuned_full_grid_model"))
    rows = [(c.min_df, c.elastic_net, n_terms[str(c.min_df)], c.rmse, c is best) for c in candidates]
    return spark.createDataFrame(rows, "min_df int, elastic_net double, n_terms bigint, rmse double, chosen boolean")


@dataclass
class Retraining:
    """The report of both models, the rows without a usable label, and the open campaigns' scores."""

    models: DataFrame
    left_out: DataFrame
    scores: DataFrame


def _tuned(train: DataFrame) -> tuple[PipelineModel, int]:
    train = train.persist()
    try:
        return ML.fit(train, ML.tune_holdout(train, KEY).best_settings), train.count()
    finally:
        train.unpersist()


def retrain(old: DataFrame, new: DataFrame, open_campaigns: DataFrame, store: str, scores_path: str) -> Retraining:
    """Tune one model on ``old`` rows and one on all, and publish the better one in ``store``.

    ``old`` and ``new`` are classifier input. Both models score the same test rows of ``new``; the
    old one stays unless the other's area under the ROC curve is higher. The kept model's scores of
    the raw ``open_campaigns`` are written to ``scores_path``.
    """
    spark = old.sparkSession
    old_train, _ = split_sets(old)
    new_train, test = split_sets(new)
    test = test.persist()
    try:
        rows, fitted = [], {}
        for name, train in (("current", old_train), ("new", old_train.unionByName(new_train))):
            fitted[name], train_rows = _tuned(train)
            auc = M.exact_auc(ML.score(fitted[name], test, [ML.LABEL]), ML.LABEL, "probability").first()["auc"]
            rows.append((name, train_rows, test.count(), auc))
    finally:
        test.unpersist()
    better = None not in (rows[0][3], rows[1][3]) and rows[1][3] > rows[0][3]
    kept = "new" if better else "current"
    model_store.publish(fitted[kept], store)
    score_rows(model_store.current(spark, store), open_campaigns).write.parquet(scores_path)
    return Retraining(
        models=spark.createDataFrame(
            [(*r, r[0] == kept) for r in rows], "model string, train_rows bigint, test_rows bigint, auc double, kept boolean"
        ),
        left_out=rows_left_out(old.unionByName(new)),
        scores=spark.read.parquet(scores_path),
    )


def retrain_with_new_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model that also learns from newly finished campaigns beats the current one, and which is kept."""
    new = as_classifier_input(C.prepare(read_table(spark, data_dir, CAMPAIGNS)))
    old = read_table(spark, data_dir, TRAINING_SET).select(*new.columns)
    store, scores = scratch_path(spark, "classifier_store"), scratch_path(spark, "open_campaign_scores")
    return retrain(old, new, read_table(spark, data_dir, OPEN_CAMPAIGNS), store, scores).models
