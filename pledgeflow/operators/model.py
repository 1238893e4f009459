"""The campaign-success classifier as a Spark ML pipeline.

Stages, fitted on training rows only:

1. fill: null text becomes '' and null day counts and goal become -1, so
   unfinished campaigns with missing fields score instead of failing;
2. tokenize at non-word characters, lower-cased; 3. remove English stop words;
4. count terms (vocabulary of at most 262,144 terms by corpus count, chosen by
   a distributed cut-off so only the vocabulary itself reaches the driver);
5. weight by ``ln((N + 1) / (df + 1))``;
6. index country and currency by frequency, unseen values kept as an extra index;
7. one-hot encode both (the extra index is dropped, so unseen values are all zero);
8. assemble TF-IDF, day counts, goal and the one-hot codes;
9. logistic regression with intercept and standardization, predicting 1 when
   ``P(1) > 0.3`` (class thresholds 0.7 and 0.3).

Fitted state lives on the driver only as far as Spark ML keeps it there: the
vocabulary (bounded by its size), IDF weights and coefficients. Gradients are
tree-aggregated across executors.

Tuning varies only the classifier, so the feature stages are fitted once per
set of rows (the tuning share, each fold, all training rows) and the candidate
classifiers are fitted on the cached features; the result equals fitting the
whole pipeline per candidate, with far fewer passes over the text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.operators.features import MAX_VOCABULARY, english_stop_words
from pledgeflow.operators.split import key_bucket
from pledgeflow.operators.vocabulary import Vocabulary, VocabularyCounter

LABEL = "final_status"
# Input columns of the classifier, named as in the stored classifier input.
TEXT = "text"
NUMERIC = ["days_campaign", "hours_prepa", "goal"]
CATEGORIES = ["country2", "currency2"]
FEATURES = "features"
# Regularization used when tuning the elastic-net mix, and the candidate mixes.
TUNING_REG = 0.01
ELASTIC_NET_GRID = [0.0, 0.5, 1.0]
# Salt of the key hash that picks the tuning hold-out inside the training rows.
HOLDOUT_SALT = "holdout"
# P(1) above this predicts 1; equal to class thresholds 0.7 and 0.3.
DECISION_THRESHOLD = 0.3
MISSING_NUMBER = -1


@dataclass
class ClassifierSettings:
    reg_param: float = 0.0
    elastic_net: float = 0.0
    max_iter: int = 20
    tol: float = 1e-6
    vocab_size: int = MAX_VOCABULARY
    min_df: float = 1.0


def fill_stage() -> SQLTransformer:
    fills = ", ".join(f"coalesce({c}, {MISSING_NUMBER}) AS {c}_filled" for c in NUMERIC)
    return SQLTransformer(statement=f"SELECT *, coalesce({TEXT}, '') AS text_filled, {fills} FROM __THIS__")


def feature_stages(settings: ClassifierSettings | None = None) -> list:
    """The unfitted feature stages, from raw columns to the assembled ``features`` vector."""
    s = settings or ClassifierSettings()
    tokenizer = RegexTokenizer(
        inputCol="text_filled", outputCol="tokens_raw", pattern="\\W+", gaps=True, toLowercase=True, minTokenLength=1
    )
    remover = StopWordsRemover(
        inputCol="tokens_raw", outputCol="tokens", stopWords=english_stop_words(), caseSensitive=False
    )
    counter = VocabularyCounter(inputCol="tokens", outputCol="tf", vocabSize=s.vocab_size, minDF=s.min_df)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0)
    indexer = StringIndexer(
        inputCols=CATEGORIES,
        outputCols=[f"{c}_idx" for c in CATEGORIES],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES],
        outputCols=[f"{c}_vec" for c in CATEGORIES],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=["tfidf", *[f"{c}_filled" for c in NUMERIC], *[f"{c}_vec" for c in CATEGORIES]],
        outputCol=FEATURES,
    )
    return [fill_stage(), tokenizer, remover, counter, idf, indexer, encoder, assembler]


def classifier_stage(settings: ClassifierSettings | None = None) -> LogisticRegression:
    """The unfitted logistic regression, predicting 1 when P(1) > 0.3."""
    s = settings or ClassifierSettings()
    return LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        maxIter=s.max_iter,
        tol=s.tol,
        regParam=s.reg_param,
        elasticNetParam=s.elastic_net,
        standardization=True,
        fitIntercept=True,
        threshold=DECISION_THRESHOLD,
    )


def build_pipeline(settings: ClassifierSettings | None = None) -> tuple[Pipeline, LogisticRegression]:
    """The unfitted pipeline and its classifier stage."""
    lr = classifier_stage(settings)
    return Pipeline(stages=[*feature_stages(settings), lr]), lr


def labelled(df: DataFrame) -> DataFrame:
    """Rows whose label is 0 or 1; other labels cannot be trained on."""
    return df.where(F.col(LABEL).isin(0, 1))


@dataclass
class FittedFeatures:
    """Feature stages fitted on some rows, and those rows' features kept for classifier fits."""

    model: PipelineModel
    rows: DataFrame

    def release(self) -> None:
        self.rows.unpersist()


def tokens_of(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``tokens`` that the classifier counts."""
    return PipelineModel(stages=feature_stages()[:3]).transform(rows)


def fit_vocabulary(tokens: DataFrame, settings: ClassifierSettings) -> Vocabulary:
    """The terms to count in ``tokens``, at most ``vocab_size``."""
    return Vocabulary.fitted(tokens, "tokens", settings.vocab_size, settings.min_df)


def fit_codes(train: DataFrame, with_text: bool = True) -> list:
    """Category codes fitted on ``train``, and the assembler of all features."""
    indexer, encoder, assembler = feature_stages()[-3:]
    if not with_text:
        assembler.setInputCols([c for c in assembler.getInputCols() if c != "tfidf"])
    return [*Pipeline(stages=[indexer, encoder]).fit(train.select(*CATEGORIES)).stages, assembler]


def fit_features(
    train: DataFrame, settings: ClassifierSettings | None = None, vocabulary: Vocabulary | None = None
) -> FittedFeatures:
    """Fit the feature stages on ``train`` and keep its ``[features, label]`` rows cached.

    Several classifiers can then be fitted on the same features without
    tokenizing and counting the text again. Document frequencies are known with the
    vocabulary, so weighing terms takes no pass of its own; a ``vocabulary`` that is given
    saves the other one. Without terms the other features are used.
    """
    s = settings or ClassifierSettings()
    counting = (vocabulary or fit_vocabulary(tokens_of(train), s)).stages()
    model = PipelineModel(stages=[*feature_stages(s)[:3], *counting, *fit_codes(train, bool(counting))])
    rows = model.transform(train).select(FEATURES, LABEL).persist()
    return FittedFeatures(model=model, rows=rows)


def with_classifier(features: FittedFeatures, settings: ClassifierSettings) -> PipelineModel:
    """A full pipeline model: the fitted feature stages and a classifier fitted on their rows."""
    lr_model = classifier_stage(settings).fit(features.rows)
    return PipelineModel(stages=[*features.model.stages, lr_model])


def fit(train: DataFrame, settings: ClassifierSettings | None = None) -> PipelineModel:
    """Fit features and classifier on ``train``."""
    features = fit_features(train, settings)
    try:
        return with_classifier(features, settings or ClassifierSettings())
    finally:
        features.release()


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``[*keep, probability, prediction]`` with P(1) as a double and a 0/1 prediction."""
    scored = model.transform(df)
    return scored.select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def score_with_all(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """``[model, label, probability, prediction]`` of classifiers on the same feature stages, which run once."""
    first = next(iter(models.values()))
    scored = PipelineModel(first.stages[:-1]).transform(rows).select(FEATURES, LABEL)
    for i, model in enumerate(models.values()):
        result = F.struct(vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction"))
        scored = model.stages[-1].transform(scored).withColumn(f"result_{i}", result).drop("rawPrediction", "probability", "prediction")
    results = [F.struct(F.lit(name).alias("model"), F.col(f"result_{i}.*")) for i, name in enumerate(models)]
    return scored.select(LABEL, F.inline(F.array(*results))).select("model", LABEL, "probability", "prediction")


def _fit_candidates(features: FittedFeatures, mixes: list[float]) -> list[PipelineModel]:
    """One classifier per elastic-net mix on the same cached features, fitted concurrently."""
    settings = [ClassifierSettings(reg_param=TUNING_REG, elastic_net=m) for m in mixes]
    with ThreadPoolExecutor(max_workers=max(1, len(mixes))) as pool:
        return list(pool.map(lambda s: with_classifier(features, s), settings))


def _metrics(
    models: list[PipelineModel], rows: DataFrame, evaluator: BinaryClassificationEvaluator | RegressionEvaluator
) -> list[float]:
    """The metric of each candidate on ``rows``, whose text is read once for all of them."""
    shared = PipelineModel(models[0].stages[:-1]).transform(rows).select(FEATURES, LABEL).persist()
    try:
        return [float(evaluator.evaluate(m.stages[-1].transform(shared))) for m in models]
    finally:
        shared.unpersist()


def _best(metrics: list[float], mixes: list[float], higher_is_better: bool) -> int:
    """Index of the best metric; ties go to the smallest mix."""
    sign = -1.0 if higher_is_better else 1.0
    return min(range(len(mixes)), key=lambda i: (sign * metrics[i], mixes[i]))


@dataclass
class Tuning:
    """Metric of each candidate elastic-net mix and the chosen one."""

    mixes: list[float]
    metrics: list[float]
    best: int

    @property
    def best_settings(self) -> ClassifierSettings:
        return ClassifierSettings(reg_param=TUNING_REG, elastic_net=self.mixes[self.best])


def tune_holdout(
    train: DataFrame, key: str, train_percent: int = 80, mixes: list[float] = ELASTIC_NET_GRID
) -> Tuning:
    """Hold-out tuning of the elastic-net mix by RMSE of the 0/1 prediction.

    The hold-out is a fixed ``train_percent`` share of ``train`` chosen by a hash
    of ``key``. Features are fitted on that share (each candidate would fit the
    same ones), each candidate classifier is fitted on them, and RMSE against the
    label is measured on the rest. Lower is better; ties go to the smallest mix.
    """
    bucket = key_bucket(key, HOLDOUT_SALT)
    fit_rows = train.where(bucket < F.lit(train_percent))
    check_rows = train.where(bucket >= F.lit(train_percent))
    features = fit_features(fit_rows)
    try:
        models = _fit_candidates(features, mixes)
    finally:
        features.release()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")
    metrics = _metrics(models, check_rows, evaluator)
    return Tuning(mixes=list(mixes), metrics=metrics, best=_best(metrics, mixes, higher_is_better=False))


def tune_kfold(
    train: DataFrame, fold: str, folds: int = 5, mixes: list[float] = ELASTIC_NET_GRID, parallelism: int | None = None
) -> Tuning:
    """k-fold tuning of the elastic-net mix by area under the ROC curve of P(1).

    Folds come from the ``fold`` column, so they repeat across runs. For each
    fold, features are fitted once on the other folds and every candidate
    classifier on them; the mean AUC over all folds decides (ties to the smallest
    mix). Every fold must hold both labels. Up to ``parallelism``
    folds (default: all) are fitted concurrently.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, metricName="areaUnderROC", numBins=0
    )
    held = {tuple(r) for r in train.select(fold, LABEL).distinct().collect()}
    lacking = sorted({k for k in range(folds) if len([label for f, label in held if f == k]) < 2})
    if lacking:
        raise ValueError(f"folds {lacking} do not hold both labels; use fewer folds or more rows")

    def fold_metrics(k: int) -> list[float]:
        features = fit_features(train.where(F.col(fold) != F.lit(k)))
        try:
            models = _fit_candidates(features, mixes)
        finally:
            features.release()
        return _metrics(models, train.where(F.col(fold) == F.lit(k)), evaluator)

    with ThreadPoolExecutor(max_workers=max(1, parallelism or folds)) as pool:
        per_fold = list(pool.map(fold_metrics, range(folds)))
    metrics = [sum(f[i] for f in per_fold) / folds for i in range(len(mixes))]
    return Tuning(mixes=list(mixes), metrics=metrics, best=_best(metrics, mixes, higher_is_better=True))


@dataclass
class Candidate:
    """One point of the full grid and its error on the held-out rows."""

    min_df: int
    elastic_net: float
    rmse: float


def tune_vocabulary(
    train: DataFrame, key: str, min_dfs: list[int], train_percent: int = 80, mixes: list[float] = ELASTIC_NET_GRID
) -> list[Candidate]:
    """Hold-out tuning of the vocabulary's least document frequency together with the elastic-net mix.

    Rows are divided as in ``tune_holdout``. The terms of a higher ``min_df`` are among those of a
    lower one, so the text is turned into vectors once, for the lowest, and the other vocabularies are
    slices of them. A vocabulary may be empty.
    """
    bucket = key_bucket(key, HOLDOUT_SALT)
    fit_rows, check_rows = train.where(bucket < F.lit(train_percent)), train.where(bucket >= F.lit(train_percent))
    vocabulary = fit_vocabulary(tokens_of(fit_rows), ClassifierSettings(min_df=min(min_dfs)))
    features = fit_features(fit_rows, vocabulary=vocabulary)
    checked = features.model.transform(check_rows).select(FEATURES, LABEL).persist()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")
    width = features.rows.first()[FEATURES].size

    def candidate(point: tuple[int, float]) -> Candidate:
        least, mix = point
        kept = [i for i, df in enumerate(vocabulary.doc_freqs) if df >= least]
        slicer = VectorSlicer(inputCol=FEATURES, outputCol="kept", indices=[*kept, *range(len(vocabulary.terms), width)])
        lr = classifier_stage(ClassifierSettings(reg_param=TUNING_REG, elastic_net=mix)).setFeaturesCol("kept")
        model = lr.fit(slicer.transform(features.rows))
        return Candidate(least, mix, float(evaluator.evaluate(model.transform(slicer.transform(checked)))))

    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            return list(pool.map(candidate, [(least, mix) for least in min_dfs for mix in mixes]))
    finally:
        features.release()
        checked.unpersist()


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the assembled features in vector order.

    ``tf_idf:<term>`` per vocabulary term, the numeric columns, then
    ``<column>:<value>`` per indexed category (the slot of unseen values is dropped).
    """
    vocabulary = next((s.vocabulary for s in model.stages if hasattr(s, "vocabulary")), [])
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = [f"tf_idf:{t}" for t in vocabulary] + list(NUMERIC)
    for column, labels in zip(CATEGORIES, indexer.labelsArray):
        names += [f"{column}:{v}" for v in labels]
    return names


def classifier(model: PipelineModel):
    return model.stages[-1]
