"""Queries that train and evaluate models on the stored history."""

from pyspark.sql import DataFrame, SparkSession

from tapetone.jobs import predict, train
from tapetone.models.forest import DirectionForest
from tapetone.models.saved_forest import SavedForest
from tapetone.operators.daily import compute_daily_prices
from tapetone.operators.features import build_daily_metrics, compute_latest_features
from tapetone.operators.outcomes import add_next_day_label
from tapetone.plans.workspace import Workspace
from tapetone.session import cached


def next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker and day by whether the ticker's next day with prices closed higher."""
    daily_prices = compute_daily_prices(Workspace(spark, data_dir).prices)
    return add_next_day_label(daily_prices.select("ticker", "date", "day_close"))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set: days with prices, news, complete features and a next-day label."""
    workspace = Workspace(spark, data_dir)
    return train.store_training_set(
        workspace.prices, workspace.news, workspace.output("training")
    )


def retrain_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forest on all history, save and reload it, and predict each ticker's next day."""
    workspace = Workspace(spark, data_dir)
    model_path = workspace.output("model")
    predictions_path = workspace.output("predictions")
    return train.retrain_and_predict(
        workspace.prices, workspace.news, model_path, predictions_path
    )


def serve_retrained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forest, export it as ``SavedForest`` tables and predict with the export."""
    workspace = Workspace(spark, data_dir)
    # Cache the daily metrics so the training set and latest features share one scan of raw rows.
    with cached(build_daily_metrics(workspace.prices, workspace.news)):
        DirectionForest.fit(_get_training_rows(workspace)).save(
            workspace.output("model"), for_serving=True
        )
        serving_model = SavedForest.load(spark, workspace.output("model"))
        latest_features = compute_latest_features(workspace.prices, workspace.news)
        return predict.write_predictions(
            latest_features, serving_model, workspace.output("predictions")
        )


def holdout_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on earlier days and predict on a holdout set of later days."""
    workspace = Workspace(spark, data_dir)
    return train.evaluate_holdout(
        _get_training_rows(workspace), workspace.output("model")
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each month with a forest retrained on all data available before that month."""
    workspace = Workspace(spark, data_dir)
    return train.evaluate_walk_forward(
        _get_training_rows(workspace), workspace.output("models")
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's number of trees and depth by validating on later days."""
    workspace = Workspace(spark, data_dir)
    return train.tune_hyperparameters(
        _get_training_rows(workspace), workspace.output("model")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and rank its input features by importance."""
    return train.rank_feature_importance(_get_training_rows(Workspace(spark, data_dir)))


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict later days using price features only, news features only, and both."""
    workspace = Workspace(spark, data_dir)
    return train.run_sentiment_ablation(
        _get_training_rows(workspace), workspace.output("report")
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price rise with logistic regression, as a forest baseline."""
    workspace = Workspace(spark, data_dir)
    return train.train_logistic_baseline(
        _get_training_rows(workspace), workspace.output("model")
    )


def headline_tone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on the stored labels and apply it to later headlines."""
    workspace = Workspace(spark, data_dir)
    return train.train_headline_sentiment(workspace.news, workspace.output("model"))


def _get_training_rows(workspace: Workspace) -> DataFrame:
    return train.prepare_training_set(workspace.prices, workspace.news)
