"""Queries that run inference with the saved random forest and evaluate its past predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.functions.numbers import all_not_null
from tapetone.jobs import predict, report
from tapetone.jobs.features import FeatureStore, refresh_features
from tapetone.jobs.ingest import ingest_prices_and_news
from tapetone.models import inputs
from tapetone.operators import dashboard, outcomes
from tapetone.operators.daily import DAY_KEY
from tapetone.operators.features import compute_latest_features
from tapetone.operators.watchlist import get_watched_tickers
from tapetone.plans.workspace import Workspace
from tapetone.schemas import PREDICTIONS
from tapetone.sources.results import read_result


def predict_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticker's next-day direction and confidence, predicted from its latest features."""
    workspace = Workspace(spark, data_dir)
    latest_features = compute_latest_features(workspace.prices, workspace.news)
    return predict.write_predictions(
        latest_features, workspace.forest, workspace.output("predictions")
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard data and return each ticker's metrics, prediction and headlines."""
    workspace = Workspace(spark, data_dir)
    output_dir = workspace.output("dashboard")
    return predict.refresh_dashboard(
        workspace.features, workspace.news, workspace.forest, output_dir
    )["snapshot"]


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a page per watched ticker and return each headline with its page's metrics."""
    workspace = Workspace(spark, data_dir)
    tickers = get_watched_tickers(workspace.watchlists)
    pages = predict.export_ticker_dashboards(
        tickers,
        workspace.prices,
        workspace.news,
        workspace.forest,
        workspace.output("pages"),
    )
    return dashboard.build_page_rows(
        pages["snapshot"], pages["headlines"], pages["price_series"]
    )


def serve_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and refresh the feature store, then serve predictions and the dashboard from it."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store("stock_prices", "news_sentiment")
    features_path = workspace.output("features")
    refresh_features(store, FeatureStore(spark, features_path))
    ingest_prices_and_news(
        workspace.price_feed,
        workspace.news_feed,
        workspace.watchlists,
        workspace.lexicon,
        store,
    )
    refresh_features(store, FeatureStore(spark, features_path))

    features = read_result(spark, features_path)
    join_keys = list(DAY_KEY)
    output_dir = workspace.output("served")
    metric_cols = ["day_close", "num_articles"]
    serving_tables = predict.refresh_serving_tables(
        features, store.news.read(), workspace.forest, output_dir, metric_cols
    )
    latest_keys = serving_tables["predictions"].select(
        *join_keys, F.lit(True).alias("is_latest")
    )
    history = serving_tables["history"].filter(all_not_null(join_keys))
    scored = history.select(*join_keys, *metric_cols, *PREDICTIONS.names[2:])
    return scored.join(latest_keys, join_keys, "left").fillna(False, ["is_latest"])


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly and monthly prices, sentiment and prediction results per ticker for SQL use."""
    workspace = Workspace(spark, data_dir)
    return report.publish_period_report(
        workspace.prices, workspace.news, workspace.forest, workspace.output("report")
    )


def feeds_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest both feeds, build features and apply the saved model."""
    workspace = Workspace(spark, data_dir)
    return predict.run_pipeline_cycle(
        workspace.price_feed,
        workspace.news_feed,
        workspace.watchlists,
        workspace.lexicon,
        workspace.forest,
        workspace.store("stock_prices", "news_sentiment"),
        workspace.output("cycle"),
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved model's prediction for every ticker and day."""
    workspace = Workspace(spark, data_dir)
    return predict.write_predictions(
        workspace.features, workspace.forest, workspace.output("history")
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feature row to the saved model's inputs, in the order the model expects."""
    workspace = Workspace(spark, data_dir)
    return inputs.model_inputs(
        workspace.features, inputs.input_names(workspace.tables["model_columns"])
    )


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's historical accuracy for each ticker."""
    return outcomes.compute_accuracy_by_ticker(
        _predict_evaluation_days(spark, data_dir)
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the confidence shown to users with the saved model's observed accuracy."""
    return outcomes.compute_calibration(_predict_evaluation_days(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each ticker only after an UP prediction against buy-and-hold, by day."""
    return outcomes.run_backtest(_predict_evaluation_days(spark, data_dir))


def _predict_evaluation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    return workspace.forest.predict(outcomes.get_evaluation_days(workspace.features))
