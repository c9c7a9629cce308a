"""Question intent classifiers trained with Spark ML.

Two models, as the service uses them: a five-class naive Bayes over TF-IDF weighted
word unigrams and bigrams (English stop words removed), and a four-class multinomial
logistic regression over TF-IDF weighted unigrams. Training and scoring are Spark ML
pipelines, so both run distributed over any number of labelled examples and questions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (IDF, CountVectorizer, ElementwiseProduct, IndexToString, NGram, Normalizer,
                                RegexTokenizer, SQLTransformer, StopWordsRemover, StringIndexer)
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIVE_CLASS = "five_class"
FOUR_CLASS = "four_class"

WORD_PATTERN = r"[^\p{L}\p{N}]+"


def split_examples(examples: DataFrame, label_set: str, holdout_mod: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) examples of one label set; every ``holdout_mod``-th id is held out."""
    rows = examples.where(F.col("label_set") == label_set)
    held = F.col("example_id") % holdout_mod == 0
    return rows.where(~held), rows.where(held)


def _nb_features() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="intent", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_PATTERN, toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        CountVectorizer(inputCol="terms", outputCol="tf"),
    ])


class NaiveBayesIntent:
    """Multinomial naive Bayes over L2-normalised TF-IDF of unigrams and bigrams.

    Term weights use the smoothed inverse document frequency plus one, so a term seen in
    every question keeps weight 1 instead of vanishing (Spark's IDF stage alone gives 0).
    """

    def __init__(self, smoothing: float = 1.0):
        self.smoothing = smoothing

    def fit(self, training: DataFrame) -> PipelineModel:
        front = _nb_features().fit(training)
        tf = front.transform(training)
        idf = IDF(inputCol="tf", outputCol="_idf").fit(tf)
        weights = Vectors.dense([w + 1.0 for w in idf.idf.toArray()])
        scale = ElementwiseProduct(inputCol="tf", outputCol="tfidf", scalingVec=weights)
        norm = Normalizer(inputCol="tfidf", outputCol="features", p=2.0)
        nb = NaiveBayes(modelType="multinomial", smoothing=self.smoothing).fit(
            norm.transform(scale.transform(tf)))
        return PipelineModel(stages=front.stages + [scale, norm, nb])


def naive_bayes_pipeline() -> NaiveBayesIntent:
    return NaiveBayesIntent()


def logistic_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="intent", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN, toLowercase=True),
        CountVectorizer(inputCol="words", outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=200, regParam=0.01),
    ])


def fit(pipeline, training: DataFrame) -> PipelineModel:
    return pipeline.fit(training.select("text", "intent").where(F.col("text").isNotNull()))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted`` (a trained class name) and ``probability`` of that class."""
    labels = model.stages[0].labels
    ready = rows.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    if "intent" not in rows.columns:
        ready = ready.withColumn("intent", F.lit(labels[0]))
    scored = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(
        model.transform(ready))
    return scored.withColumn("probability", F.array_max(vector_to_array(F.col("probability"))))
