"""Training, tuning, saving and scoring the campaign-success classifier.

The training job (``train_and_evaluate``) reads the classifier input, leaves out
rows without a 0/1 label, splits the rest by key hash, fits the unregularized
base model and a tuned model (elastic-net mix chosen on a hold-out), saves the
tuned model and reports confusion counts of both on the test rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from pledgeflow.operators import campaigns as C
from pledgeflow.operators import model as ML
from pledgeflow.operators import split as S
from pledgeflow.session import scratch_path
from pledgeflow.sources.tables import OPEN_CAMPAIGNS, TRAINING_SET, read_table, table_path

KEY = "project_id"
BASE = "base"
TUNED = "tuned"
FOLDS = 5


def as_classifier_input(prepared: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Prepared campaign rows renamed to the classifier's input columns, and those named in ``also``."""
    return prepared.select(
        KEY,
        "text",
        F.col("country").alias("country2"),
        F.col("currency").alias("currency2"),
        "days_campaign",
        F.col("days_prepa").alias("hours_prepa"),
        "goal",
        ML.LABEL,
        *(also or []),
    )


def split_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split by key hash into (train, test)."""
    with_split = S.key_hash_split(ML.labelled(rows), KEY)
    return (
        with_split.where(F.col("split") == S.TRAIN).drop("split"),
        with_split.where(F.col("split") == S.TEST).drop("split"),
    )


def _training_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_sets(read_table(spark, data_dir, TRAINING_SET))


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return ML.score(model, rows, [KEY, ML.LABEL])


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unregularized classifier on training rows; P(1) and prediction per training row."""
    train, _ = _training_sets(spark, data_dir)
    return _scored(ML.fit(train), train)


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(1) and thresholded prediction of the fitted classifier on held-out test rows."""
    train, test = _training_sets(spark, data_dir)
    return _scored(ML.fit(train), test)


def _report(spark: SparkSession, tuning: ML.Tuning, metric: str) -> DataFrame:
    schema = StructType(
        [StructField("elastic_net", DoubleType()), StructField(metric, DoubleType()), StructField("chosen", BooleanType())]
    )
    rows = [(float(m), float(v), i == tuning.best) for i, (m, v) in enumerate(zip(tuning.mixes, tuning.metrics))]
    return spark.createDataFrame(rows, schema)


def tune_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each elastic-net mix on an 80/20 hold-out of training rows; the best is refitted and saved."""
    train, _ = _training_sets(spark, data_dir)
    tuning = ML.tune_holdout(train, KEY)
    ML.fit(train, tuning.best_settings).write().overwrite().save(scratch_path(spark, "tuned_holdout_model"))
    return _report(spark, tuning, "rmse")


def tune_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of each elastic-net mix; the best is refitted on all training rows and saved."""
    train, _ = _training_sets(spark, data_dir)
    train = S.with_folds(train, ML.LABEL, FOLDS).persist()
    try:
        tuning = ML.tune_kfold(train, "fold", FOLDS)
        ML.fit(train, tuning.best_settings).write().overwrite().save(scratch_path(spark, "tuned_kfold_model"))
    finally:
        train.unpersist()
    return _report(spark, tuning, "mean_auc")


def _score_both(first: PipelineModel, second: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with two models in one pass: the first model's outputs are kept, its stages' columns dropped."""
    inputs = rows.columns
    once = ML.score(first, rows, inputs).withColumnsRenamed(
        {"probability": "probability_first", "prediction": "prediction_first"}
    )
    return ML.score(second, once, [*inputs, "probability_first", "prediction_first"])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted pipeline, load it back, and compare its scores on test rows with the original's."""
    train, test = _training_sets(spark, data_dir)
    model = ML.fit(train)
    path = scratch_path(spark, "classifier_model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    both = _score_both(model, loaded, test)
    return both.select(
        KEY,
        "probability",
        "prediction",
        ((F.col("probability") == F.col("probability_first")) & (F.col("prediction") == F.col("prediction_first"))).alias(
            "same"
        ),
    )


def unfitted_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the unfitted stages, load them, fit both copies on training rows, compare test predictions."""
    train, test = _training_sets(spark, data_dir)
    pipeline, _ = ML.build_pipeline()
    path = scratch_path(spark, "classifier_stages")
    pipeline.write().overwrite().save(path)
    loaded = Pipeline.load(path)
    train = train.persist()
    try:
        original_model, loaded_model = pipeline.fit(train), loaded.fit(train)
    finally:
        train.unpersist()
    both = _score_both(original_model, loaded_model, test)
    return both.select(
        KEY, F.col("prediction_first").alias("prediction_original"), F.col("prediction").alias("prediction_loaded")
    )


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and per-feature weight of the fitted classifier, on the features' original scale."""
    train, _ = _training_sets(spark, data_dir)
    model = ML.fit(train)
    lr = ML.classifier(model)
    names = ML.feature_names(model)
    weights = lr.coefficients.toArray().tolist()
    if len(names) != len(weights):
        raise ValueError(f"{len(names)} feature names for {len(weights)} weights")
    rows = [("(intercept)", float(lr.intercept))] + list(zip(names, map(float, weights)))
    schema = StructType([StructField("feature", StringType()), StructField("weight", DoubleType())])
    return spark.createDataFrame(rows, schema)


@dataclass
class TrainingRun:
    """What one training run reports."""

    left_out: DataFrame
    confusion: DataFrame
    model_path: str
    base: PipelineModel
    tuned: PipelineModel


def rows_left_out(rows: DataFrame) -> DataFrame:
    """``[rows_left_out]``: how many rows have no label of 0 or 1."""
    return rows.where(~F.col(ML.LABEL).isin(0, 1) | F.col(ML.LABEL).isNull()).agg(F.count(F.lit(1)).alias("rows_left_out"))


def train_and_evaluate_rows(rows: DataFrame, model_path: str) -> TrainingRun:
    """Split, fit base and tuned models on training rows, save the tuned one, score test rows."""
    left_out = rows_left_out(rows)
    train, test = split_sets(rows)
    train = train.persist()
    try:
        # Base and tuned models share the feature stages fitted on all training rows.
        features = ML.fit_features(train)
        try:
            base = ML.with_classifier(features, ML.ClassifierSettings())
            tuned = ML.with_classifier(features, ML.tune_holdout(train, KEY).best_settings)
        finally:
            features.release()
    finally:
        train.unpersist()
    tuned.write().overwrite().save(model_path)
    scored = ML.score_with_all({BASE: base, TUNED: tuned}, test)
    confusion = scored.groupBy("model", ML.LABEL, "prediction").agg(F.count(F.lit(1)).alias("count"))
    return TrainingRun(left_out=left_out, confusion=confusion, model_path=model_path, base=base, tuned=tuned)


def run_training(spark: SparkSession, input_path: str, model_path: str) -> TrainingRun:
    """Entry point: train and evaluate on the classifier input at ``input_path``, saving to ``model_path``."""
    return train_and_evaluate_rows(spark.read.parquet(input_path), model_path)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the base and tuned models on the test rows of the classifier input."""
    run = run_training(spark, table_path(data_dir, TRAINING_SET), scratch_path(spark, "tuned_model"))
    return run.confusion


def campaigns_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw campaigns -> prepared Parquet -> trained and tuned models -> confusion counts on held-out campaigns."""
    from pledgeflow.plans import campaigns as campaign_plans

    prepared = campaign_plans.prepare_campaigns(spark, data_dir)
    run = train_and_evaluate_rows(as_classifier_input(prepared), scratch_path(spark, "end_to_end_model"))
    return run.confusion


def score_rows(model: PipelineModel, raw_open: DataFrame) -> DataFrame:
    """Prepare unfinished raw campaigns and score them: ``[project_id, probability, prediction]``."""
    rows = as_classifier_input(C.prepare(raw_open))
    return ML.score(model, rows, [KEY])


def score_open_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unfinished campaigns with the tuned model, saved by the training job and loaded back."""
    model_path = scratch_path(spark, "tuned_model")
    run_training(spark, table_path(data_dir, TRAINING_SET), model_path)
    model = PipelineModel.load(model_path)
    out = scratch_path(spark, "open_campaign_scores")
    score_rows(model, read_table(spark, data_dir, OPEN_CAMPAIGNS)).write.parquet(out)
    return spark.read.parquet(out)
