"""Why a classifier gives a row its probability, and probabilities corrected by outcomes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.operators import model as ML

_EFFECT = pa.struct([("feature", pa.string()), ("value", pa.float64()), ("effect", pa.float64())])


def _greatest_effects(vector: Column, names: list[str], weights: np.ndarray, average: np.ndarray, k: int) -> Column:
    """The ``k`` features of greatest absolute effect in a vector: (feature, value, effect), greatest first.

    A feature that a row lacks has the same effect in every such row. These effects are
    ranked once, so a row looks only at its own features and the first few of that ranking.
    """
    lacking = -weights * average
    ranking = np.argsort(-np.abs(lacking), kind="stable")

    def of_row(own: np.ndarray, values: np.ndarray) -> list[dict]:
        others = ranking[: k + len(own)]
        others = others[~np.isin(others, own)][:k]
        features = np.concatenate([own, others])
        values = np.concatenate([values, np.zeros(len(others))])
        effects = np.concatenate([weights[own] * (values[: len(own)] - average[own]), lacking[others]])
        best = [i for i in np.argsort(-np.abs(effects), kind="stable")[:k] if effects[i]]
        return [{"feature": names[features[i]], "value": float(values[i]), "effect": float(effects[i])} for i in best]

    @F.arrow_udf("array<struct<feature:string,value:double,effect:double>>")
    def effects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for row in batch:
                values = np.array(row["values"].values, float)
                # Dense vectors have no indices.
                indices = row["indices"].values
                own = np.arange(len(values)) if indices is None else np.array(indices, np.int64)
                out.append(of_row(own, values))
            yield pa.array(out, pa.list_(_EFFECT))

    return effects(F.unwrap_udt(vector))


def explain(model: PipelineModel, background: DataFrame, rows: DataFrame, keep: list[str], k: int = 5) -> DataFrame:
    """``[*keep, probability, rank, feature, value, effect]``: what moves each row's chance most.

    An effect is the feature's weight times the distance of its value from its mean over
    ``background``. All effects of a row add up to its log-odds minus those of an average row.
    Effects of 0 are left out.
    """
    weights = ML.classifier(model).coefficients.toArray()
    features = PipelineModel(model.stages[:-1]).transform(background)
    average = features.agg(Summarizer.mean(F.col(ML.FEATURES))).first()[0].toArray()
    effects = _greatest_effects(F.col(ML.FEATURES), ML.feature_names(model), weights, average, k)
    scored = model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("probability"), effects.alias("effects"))
    each = scored.select(*keep, "probability", F.posexplode("effects").alias("position", "found"))
    return each.select(*keep, "probability", (F.col("position") + 1).alias("rank"), "found.*")


def fit_calibration(scored: DataFrame, label: str = ML.LABEL) -> IsotonicRegressionModel:
    """The never-falling mapping from ``probability`` to the outcomes of ``scored`` with the least squared error.

    It adds the column ``calibrated``. Between two known probabilities it runs straight; outside them it stays level.
    """
    outcomes = scored.groupBy("probability").agg(F.avg(label).alias("share"), F.count(label).cast("double").alias("rows"))
    regression = IsotonicRegression(featuresCol="probability", labelCol="share", weightCol="rows", predictionCol="calibrated")
    return regression.fit(outcomes)
