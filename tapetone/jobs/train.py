"""Training and evaluation jobs for the next-day direction and headline sentiment models."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.functions.text import LABELS
from tapetone.functions.times import month_start
from tapetone.models.evaluation import quality, split_by_date
from tapetone.models.forest import DEFAULT_SETTINGS, DirectionForest, ForestSettings
from tapetone.models.logistic import LogisticBaseline
from tapetone.models.tone import ToneModel
from tapetone.operators.daily import DAY_KEY, get_dated_news
from tapetone.operators.features import (
    MODEL_FEATURES,
    PRICE_FEATURES,
    SENTIMENT_FEATURES,
    feature_table,
)
from tapetone.operators.outcomes import (
    TRAINING_COLUMNS,
    is_trainable,
    build_training_set,
    add_next_day_label,
)
from tapetone.session import checkpoint_to_shared_dir, run_concurrently
from tapetone.sources.results import replace_table
from tapetone.sources.tables import create_literal_df

log = logging.getLogger(__name__)

TREE_COUNTS, DEPTHS = (20, 100), (4, 8)

# Feature set for each ablation variant, keyed by its output probability column.
_ABLATIONS = {
    "p_up_prices": PRICE_FEATURES,
    "p_up_news": SENTIMENT_FEATURES,
    "p_up_both": MODEL_FEATURES,
}


def prepare_training_set(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Build the training set and checkpoint it, since fitting makes many passes over it."""
    return checkpoint_to_shared_dir(build_training_set(feature_table(prices, news)))


def store_training_set(prices: DataFrame, news: DataFrame, target: str) -> DataFrame:
    """Write the training set for use by other tools."""
    return replace_table(build_training_set(feature_table(prices, news)), target)


def retrain_and_predict(
    prices: DataFrame,
    news: DataFrame,
    model_folder: str,
    target: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    for_serving: bool = False,
) -> DataFrame:
    """Fit on all history, save and reload the model, and write each ticker's latest prediction."""
    labelled = add_next_day_label(feature_table(prices, news)).select(*TRAINING_COLUMNS)
    is_latest = F.col("next_date").isNull()
    dataset = checkpoint_to_shared_dir(labelled.filter(is_trainable() | is_latest))
    DirectionForest.fit(dataset.filter(is_trainable()), settings).save(
        model_folder, for_serving
    )
    forest = DirectionForest.load(prices.sparkSession, model_folder)
    predictions = forest.predict(dataset.filter(is_latest)).select(
        *DAY_KEY,
        F.lit(forest.trained_rows).cast("long").alias("trained_rows"),
        F.col("p_up").isNotNull().alias("scored"),
        "p_up",
        "direction",
        "confidence",
    )
    return replace_table(predictions, target)


def evaluate_holdout(
    dataset: DataFrame, model_folder: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate on a chronological train/test split, and save the model and its metrics."""
    train_df, test_df = split_by_date(dataset)
    forest = DirectionForest.fit(train_df, settings)
    forest.save(model_folder)
    predictions = checkpoint_to_shared_dir(_predict_test_set(forest, test_df))
    _write_quality_report(predictions, ["p_up"], model_folder)
    return predictions


def evaluate_walk_forward(
    dataset: DataFrame, model_folder: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each month with a forest trained on rows whose label was known before that month.

    Each month's model is saved in a subfolder. Months with no training data are skipped.
    """
    df = dataset.withColumn("month_start", month_start(F.col("date")))
    months = [row.month_start for row in df.select("month_start").distinct().collect()]
    if not months:
        return _predict_test_set(DirectionForest.fit(df, settings), df, "month_start")

    def predict_month(month: date) -> DataFrame:
        forest = DirectionForest.fit(df.filter(F.col("next_date") < month), settings)
        if forest.trained_rows:
            forest.save(f"{model_folder}/{month:%Y-%m}")
        predictions = _predict_test_set(
            forest, df.filter(F.col("month_start") == month), "month_start"
        )
        return predictions.filter(F.col("fit_rows") > 0)

    tasks = [partial(predict_month, month) for month in sorted(months, reverse=True)]
    return reduce(DataFrame.union, run_concurrently(dataset.sparkSession, *tasks))


def tune_hyperparameters(
    dataset: DataFrame,
    model_folder: str,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid-search tree count and depth by holdout AUC; save the best model (simplest on ties)."""
    train_df, test_df = split_by_date(dataset)

    def evaluate(forest: DirectionForest) -> tuple[DirectionForest, float | None]:
        return forest, quality(forest.with_probability(test_df)).auc

    grid = sorted(set(product(tree_counts, depths)))
    forests = DirectionForest.fit_grid(train_df, grid, settings)
    trials = run_concurrently(
        dataset.sparkSession, *(partial(evaluate, forest) for forest in forests)
    )
    best_forest, _ = max(
        trials, key=lambda trial: -1.0 if trial[1] is None else trial[1]
    )
    best_forest.save(model_folder)
    test_rows = test_df.count()
    return create_literal_df(
        dataset.sparkSession,
        "num_trees int, max_depth int, fit_rows long, test_rows long, auc double, best boolean",
        [
            (*params, forest.trained_rows, test_rows, auc, forest is best_forest)
            for params, (forest, auc) in zip(grid, trials, strict=True)
        ],
    )


def rank_feature_importance(
    dataset: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a forest on all rows and rank its features by importance."""
    forest = DirectionForest.fit(dataset, settings)
    ranked = sorted(forest.importances().items(), key=lambda item: (-item[1], item[0]))
    return create_literal_df(
        dataset.sparkSession,
        "feature string, trained_rows long, importance double, rank int",
        [
            (name, forest.trained_rows, score, rank)
            for rank, (name, score) in enumerate(ranked, 1)
        ],
    )


def run_sentiment_ablation(
    dataset: DataFrame, report_folder: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the holdout set with price, news and combined features; report metrics for each."""
    train_df, test_df = split_by_date(dataset)
    base_settings = replace(settings, ticker_indicators=False)
    variants = [replace(base_settings, features=names) for names in _ABLATIONS.values()]
    tasks = [partial(DirectionForest.fit, train_df, variant) for variant in variants]
    for name, forest in zip(
        _ABLATIONS, run_concurrently(dataset.sparkSession, *tasks), strict=True
    ):
        test_df = forest.with_probability(test_df, name)
    predictions = checkpoint_to_shared_dir(
        test_df.select(*DAY_KEY, "label", *_ABLATIONS)
    )
    _write_quality_report(predictions, list(_ABLATIONS), report_folder)
    return predictions


def train_logistic_baseline(dataset: DataFrame, model_folder: str) -> DataFrame:
    """Fit and save the logistic baseline, and return its probability for each training row."""
    model = LogisticBaseline.fit(dataset)
    model.save(dataset.sparkSession, model_folder)
    level = logging.INFO if model.converged else logging.WARNING
    log.log(
        level,
        "Logistic fit converged: %s, in %d steps",
        model.converged,
        model.iterations,
    )
    return model.with_probability(dataset).select(*DAY_KEY, "label", "p_up")


def train_headline_sentiment(news: DataFrame, model_folder: str) -> DataFrame:
    """Fit on the stored labels of earlier days, save the model, and classify later headlines."""
    labelled = get_dated_news(news).filter(F.col("sentiment_label").isin(*LABELS))
    train_df, test_df = split_by_date(
        labelled.select("id", "date", "headline", "sentiment_label")
    )
    model = ToneModel.fit(train_df)
    model.save(news.sparkSession, model_folder)
    return model.predict(test_df).select("id", "sentiment_label", "predicted_label")


def _predict_test_set(
    forest: DirectionForest, test_df: DataFrame, *extra_columns: str
) -> DataFrame:
    fit_rows = F.lit(forest.trained_rows).cast("long").alias("fit_rows")
    return forest.predict(test_df).select(
        *DAY_KEY, "label", *extra_columns, fit_rows, "p_up", "prediction"
    )


def _write_quality_report(
    predictions: DataFrame, probability_columns: Sequence[str], folder: str
) -> None:
    spark = predictions.sparkSession
    results = run_concurrently(
        spark, *(partial(quality, predictions, name) for name in probability_columns)
    )
    report = dict(zip(probability_columns, results, strict=True))
    log.info("Quality on the test days: %s", report)
    schema = "probability string, scored_rows long, accuracy double, auc double"
    rows = [(name, *astuple(metrics)) for name, metrics in report.items()]
    replace_table(create_literal_df(spark, schema, rows), f"{folder}/quality")
