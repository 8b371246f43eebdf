"""Next-day outcomes: training labels and evaluation of past predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetone.functions.numbers import all_not_null, fraction_where
from tapetone.operators.daily import DAY_KEY
from tapetone.operators.features import MODEL_FEATURES, ticker_date_window

TRAINING_COLUMNS = (*DAY_KEY, *MODEL_FEATURES, "next_date", "label")

# Lower bounds, in percent, of the confidence bins used for reporting.
CONFIDENCE_BANDS = range(50, 100, 5)


def add_next_day_label(features: DataFrame) -> DataFrame:
    """Add ``next_date``, ``next_close`` and a ``label`` of 1 if the close rises, otherwise 0.

    The next day is the ticker's next row, regardless of date gaps. The label is null if either
    close is missing.
    """
    with_next_day = features.withColumns(
        {
            "next_date": F.lead("date").over(ticker_date_window()),
            "next_close": F.lead("day_close").over(ticker_date_window()),
        }
    )
    return with_next_day.withColumn(
        "label", (F.col("next_close") > F.col("day_close")).cast("int")
    )


def is_trainable() -> Column:
    """Return whether a row has news, complete features and a non-null ``label``."""
    return (F.col("num_articles") > 0) & all_not_null([*MODEL_FEATURES, "label"])


def build_training_set(features: DataFrame) -> DataFrame:
    """Return the rows with news, complete features and a non-null label.

    Labels are computed before filtering, so a day without news still counts as a next day.
    """
    return add_next_day_label(features).filter(is_trainable()).select(*TRAINING_COLUMNS)


def compute_accuracy_by_ticker(predictions: DataFrame) -> DataFrame:
    """Compute each ticker's confusion matrix, accuracy and Brier score on labelled predictions."""
    prediction = F.col("prediction")
    label = F.col("label")
    outcomes = {
        "true_up": (1, 1),
        "false_up": (1, 0),
        "true_down": (0, 0),
        "false_down": (0, 1),
    }
    confusion_counts = [
        F.count_if((prediction == predicted) & (label == actual)).alias(name)
        for name, (predicted, actual) in outcomes.items()
    ]
    return predictions.groupBy("ticker").agg(
        F.count("*").alias("days"),
        *confusion_counts,
        fraction_where(prediction == label).alias("accuracy"),
        F.avg(label).alias("up_rate"),
        F.avg((F.col("p_up") - label) ** 2).alias("brier"),
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute the hit rate of labelled predictions per direction and confidence band."""
    confidence = F.col("confidence")
    band = F.greatest(
        *(
            F.when(confidence >= lower_bound / 100, lower_bound)
            for lower_bound in CONFIDENCE_BANDS
        )
    )
    return predictions.groupBy("direction", band.alias("band")).agg(
        F.count("*").alias("days"),
        F.avg(confidence).alias("mean_confidence"),
        fraction_where(F.col("prediction") == F.col("label")).alias("hit_rate"),
    )


def get_evaluation_days(features: DataFrame) -> DataFrame:
    """Return the rows with complete features and a non-null label, with or without news."""
    return add_next_day_label(features).filter(all_not_null([*MODEL_FEATURES, "label"]))


def run_backtest(predictions: DataFrame) -> DataFrame:
    """Compare the cumulative growth of holding only after UP predictions with buy-and-hold.

    Both strategies start at 1 and skip days unless the close and next close are both positive.
    Transaction costs and short selling are not modelled.
    """
    cumulative_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth = F.col("next_close") / F.col("day_close")
    is_held = F.col("prediction") == 1
    return predictions.filter(
        (F.col("day_close") > 0) & (F.col("next_close") > 0)
    ).select(
        *DAY_KEY,
        growth.alias("growth"),
        is_held.alias("held"),
        F.product(F.when(is_held, growth).otherwise(1.0))
        .over(cumulative_window)
        .alias("signal_value"),
        F.product(growth).over(cumulative_window).alias("hold_value"),
    )
