"""L2-regularised logistic regression for next-day direction, the baseline for forest models."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.operators.features import MODEL_FEATURES
from tapetone.sources.folders import HadoopPath

# L2 penalty: the objective is the mean log loss plus REG_PARAM times the sum of squared weights.
REG_PARAM = 0.005

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7

# Convergence threshold. The error left after a Newton step is about the step size squared.
_FINAL_STEP = 1e-3


@dataclass(frozen=True)
class LogisticBaseline:
    """Logistic regression on standardised features. Constant features have a deviation of 0."""

    means: dict[str, float]
    deviations: dict[str, float]
    weights: dict[str, float]
    intercept: float
    iterations: int
    converged: bool

    @classmethod
    def fit(cls, train_df: DataFrame, penalty: float = REG_PARAM) -> LogisticBaseline:
        """Fit the model to convergence. Single-class data gives an infinite intercept."""
        means, stddevs, labels = _compute_training_stats(train_df)
        if len(labels) < 2:
            intercept = math.inf if labels == {1} else -math.inf
            return cls(
                means, stddevs, dict.fromkeys(MODEL_FEATURES, 0.0), intercept, 0, True
            )
        vector = array_to_vector(
            F.array(*_standardise_features(means, stddevs).values())
        )
        model = LogisticRegression(
            regParam=2 * penalty,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(train_df.select("label", vector.alias("features")))
        weights = dict(
            zip(MODEL_FEATURES, model.coefficients.toArray().tolist(), strict=True)
        )
        iterations = model.summary.totalIterations
        fitted = cls(
            means, stddevs, weights, model.intercept, iterations, converged=False
        )
        return fitted._after_newton_step(train_df, penalty)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LogisticBaseline:
        """Load the latest model version from a directory."""
        return cls(
            **(HadoopPath(spark, model_dir).newest() / "logistic.json").read_json()
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model parameters and convergence status as a new version in the directory."""
        with HadoopPath(spark, model_dir).publishing() as version_dir:
            (version_dir / "logistic.json").write_json(asdict(self))

    def with_probability(self, features: DataFrame) -> DataFrame:
        """Add ``p_up``, the probability of an upward move."""
        inputs = _standardise_features(self.means, self.deviations)
        log_odds = sum(inputs[name] * weight for name, weight in self.weights.items())
        return features.withColumn(
            "p_up", 1 / (1 + F.exp(-(log_odds + self.intercept)))
        )

    def _after_newton_step(
        self, train_df: DataFrame, penalty: float
    ) -> LogisticBaseline:
        """Refine the fit with one Newton step and use the step size to check convergence.

        MLlib stops once the loss plateaus, which costs the weights a few digits of precision.
        """
        inputs = [
            F.lit(1.0),
            *_standardise_features(self.means, self.deviations).values(),
        ]
        scored_df = self.with_probability(train_df).select(
            "label", "p_up", F.array(*inputs).alias("x")
        )
        indices = range(len(inputs))
        gradient_exprs = [f"avg((p_up - label) * x[{i}])" for i in indices]
        hessian_exprs = [
            f"avg(p_up * (1 - p_up) * x[{i}] * x[{j}])"
            for i in indices
            for j in indices
        ]
        averages = list(scored_df.selectExpr(*gradient_exprs, *hessian_exprs).first())
        gradient, *hessian = np.reshape(averages, (-1, len(indices)))

        ridge = np.diag([0.0] + [2 * penalty] * len(self.weights))
        coefficients = np.array([self.intercept, *self.weights.values()])
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ coefficients)
        intercept, *weights = (coefficients - step).tolist()
        return replace(
            self,
            intercept=intercept,
            weights=dict(zip(self.weights, weights, strict=True)),
            converged=bool(np.abs(step).max() < _FINAL_STEP),
        )


def _compute_training_stats(
    train_df: DataFrame,
) -> tuple[dict[str, float], dict[str, float], set[int]]:
    """Compute feature means, sample standard deviations and the distinct labels in one pass."""
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_samp(name))
        .otherwise(0.0)
        .alias(name)
        for name in MODEL_FEATURES
    ]
    means = [F.avg(name).alias(name) for name in MODEL_FEATURES]
    labels = F.array_compact(F.array(F.min("label"), F.max("label")))
    row = train_df.agg(F.struct(*means), F.struct(*stddevs), labels).first()
    return row[0].asDict(), row[1].asDict(), set(row[2])


def _standardise_features(
    means: dict[str, float], stddevs: dict[str, float]
) -> dict[str, Column]:
    return {
        name: (
            (F.col(name) - means[name]) / stddevs[name] if stddevs[name] else F.lit(0.0)
        )
        for name in MODEL_FEATURES
    }
