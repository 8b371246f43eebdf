"""Model evaluation on a chronological train/test split."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import fraction_where
from tapetone.session import cached

TRAIN_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class Quality:
    """Binary classification metrics. Undefined metrics are None."""

    scored_rows: int
    accuracy: float | None
    auc: float | None


def split_by_date(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split into the earliest ``train_fraction`` of distinct dates, rounded down, and the rest.

    Only the distinct dates are collected to the driver, so the date range bounds their number.
    """
    day = F.unix_date("date")
    days = sorted(row[0] for row in df.select(day).distinct().collect())
    first_test_day = days[math.floor(len(days) * train_fraction)] if days else 0
    return df.filter(day < first_test_day), df.filter(day >= first_test_day)


def quality(scored: DataFrame, probability: str = "p_up") -> Quality:
    """Compute accuracy and the exact ROC AUC, counting ties as one half."""
    is_correct = (F.col(probability) > 0.5) == (F.col("label") == 1)
    with cached(scored.select("label", probability)) as scores_df:
        valid_df = scores_df.filter(F.col(probability).isNotNull())
        num_rows, num_positives, accuracy = valid_df.agg(
            F.count("*"), F.sum("label"), fraction_where(is_correct)
        ).first()
        if not num_positives or num_positives == num_rows:
            return Quality(num_rows, accuracy, None)
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=probability, numBins=0
        )
        return Quality(num_rows, accuracy, evaluator.evaluate(valid_df))
