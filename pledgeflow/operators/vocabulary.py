"""The classifier's vocabulary, fitted across the cluster, also as a pipeline stage that can be saved unfitted."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from pledgeflow.functions.text import term_frequencies
from pledgeflow.operators.features import MAX_VOCABULARY, fit_vocabulary


@dataclass
class Vocabulary:
    """The terms a classifier counts, most frequent first, and how many of ``documents`` hold each."""

    terms: list[str]
    doc_freqs: list[int]
    documents: int

    @classmethod
    def of(cls, kept: DataFrame, documents: int) -> Vocabulary:
        """From rows ``[term, doc_freq, total_count]``, at most the vocabulary's size; ties go by term."""
        rows = sorted(kept.select("term", "doc_freq", "total_count").collect(), key=lambda r: (-r.total_count, r.term))
        return cls([r.term for r in rows], [r.doc_freq for r in rows], documents)

    @classmethod
    def fitted(cls, rows: DataFrame, tokens: str, size: int, min_df: float) -> Vocabulary:
        """The ``size`` most frequent terms of the column ``tokens``, chosen by a distributed cut-off.

        ``CountVectorizer.fit`` gathers each partition's top terms on the driver, up to
        ``size`` from every partition. Here the kept terms are found from a histogram of
        term counts, and only they reach the driver. A ``min_df`` below 1 is a share of the documents.
        """
        documents = rows.count()
        least = min_df if min_df >= 1 else ceil(min_df * documents)
        cached: list[DataFrame] = []

        def keep_in_cache(stats: DataFrame) -> DataFrame:
            cached.append(stats.persist())
            return cached[-1]

        try:
            counts = rows.select(term_frequencies(tokens).alias("tf"))
            return cls.of(fit_vocabulary(counts, "tf", size, int(least), keep_in_cache), documents)
        finally:
            for df in cached:
                df.unpersist()

    def counter(self, tokens: str, out: str) -> CountVectorizerModel:
        """The stage that counts the terms."""
        return CountVectorizerModel.from_vocabulary(self.terms, inputCol=tokens, outputCol=out, minTF=1.0)

    def stages(self) -> list:
        """Count the terms and weigh them by ``ln((N + 1) / (df + 1))``; nothing without terms."""
        if not self.terms:
            return []
        weights = Vectors.dense([log((self.documents + 1) / (df + 1)) for df in self.doc_freqs])
        return [self.counter("tokens", "tf"), ElementwiseProduct(scalingVec=weights, inputCol="tf", outputCol="tfidf")]


class VocabularyCounter(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Counts the most frequent terms, like ``CountVectorizer``, but fits across the cluster (``Vocabulary.fitted``)."""

    vocabSize = Param(Params._dummy(), "vocabSize", "most terms to keep", TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "least number or share of documents with a term", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, vocabSize: int = MAX_VOCABULARY, minDF: float = 1.0):
        super().__init__()
        self._setDefault(vocabSize=MAX_VOCABULARY, minDF=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        size, min_df = self.getOrDefault(self.vocabSize), self.getOrDefault(self.minDF)
        return Vocabulary.fitted(dataset, self.getInputCol(), size, min_df).counter(self.getInputCol(), self.getOutputCol())
