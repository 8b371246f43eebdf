"""Headline sentiment classifier trained on stored labels, as an alternative to the lexicon."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.functions.text import LABELS, lowercase_words
from tapetone.session import checkpoint_to_shared_dir
from tapetone.sources.folders import HadoopPath

_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}


@dataclass(frozen=True)
class ToneModel:
    """Multinomial logistic regression on hashed unigrams and bigrams.

    Feature hashing keeps the model size independent of the vocabulary; bigrams capture negation.
    """

    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        num_features: int = 2**16,
        penalty: float = 1e-4,
        max_iter: int = 20,
    ) -> ToneModel:
        """Fit ``sentiment_label`` on ``headline``, collapsing duplicates into weighted rows."""
        counts_df = labelled_df.groupBy("headline", "sentiment_label").agg(
            F.count("*").alias("copies")
        )
        label = (
            F.array_position(F.lit(list(LABELS)), F.col("sentiment_label")) - 1
        ).cast("double")
        label = label.alias("label", metadata=_LABEL_METADATA)
        train_df = checkpoint_to_shared_dir(
            _add_terms(counts_df).select("terms", "copies", label)
        )
        if train_df.isEmpty():
            return cls(None)
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            LogisticRegression(
                weightCol="copies",
                regParam=penalty,
                standardization=False,
                maxIter=max_iter,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ToneModel:
        """Load the latest model version from a directory."""
        return cls(PipelineModel.load(HadoopPath(spark, model_dir).newest().path))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version. Does nothing if the training data was empty."""
        if self.pipeline:
            with HadoopPath(spark, model_dir).publishing() as version_dir:
                self.pipeline.save(version_dir.path)

    def predict(self, headlines: DataFrame) -> DataFrame:
        """Add ``predicted_label`` for each headline, or null if no model was fitted."""
        if not self.pipeline:
            return headlines.withColumn("predicted_label", F.lit(None).cast("string"))
        label = F.get(F.lit(list(LABELS)), F.col("prediction").cast("int"))
        predictions_df = self.pipeline.transform(_add_terms(headlines))
        return predictions_df.select(*headlines.columns, label.alias("predicted_label"))


def _add_terms(headlines: DataFrame) -> DataFrame:
    words = F.col("terms")

    def to_bigram(word: Column, index: Column) -> Column:
        return F.concat(F.get(words, index - 1), F.lit(" "), word)

    bigrams = F.array_compact(F.transform(words, to_bigram))
    tokenised_df = headlines.withColumn("terms", lowercase_words(F.col("headline")))
    return tokenised_df.withColumn("terms", F.concat(words, bigrams))
