"""Queries on daily prices, daily sentiment and the features built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.jobs import backfill
from tapetone.jobs import features as feature_jobs
from tapetone.jobs.ingest import ingest_prices_and_news
from tapetone.operators import bars, daily, dashboard, features
from tapetone.plans.workspace import Workspace


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticker's daily prices, return, moving averages, volatility and sentiment."""
    workspace = Workspace(spark, data_dir)
    feature_store = feature_jobs.FeatureStore(spark, workspace.output("features"))
    feature_jobs.build_features(workspace.prices, workspace.news, feature_store)
    return feature_store.read()


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features, ingest both feeds, refresh incrementally and flag the new days."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store("stock_prices", "news_sentiment")
    feature_store = feature_jobs.FeatureStore(spark, workspace.output("features"))
    feature_jobs.refresh_features(store, feature_store)
    existing_days = feature_store.read().select(
        *daily.DAY_KEY, F.lit(False).alias("is_new")
    )
    ingest_prices_and_news(
        workspace.price_feed,
        workspace.news_feed,
        workspace.watchlists,
        workspace.lexicon,
        store,
    )
    feature_jobs.refresh_features(store, feature_store)
    return (
        feature_store.read()
        .join(existing_days, list(daily.DAY_KEY), "left")
        .fillna(True, ["is_new"])
    )


def backfill_news_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill news from the full archive and report which days become usable for training."""
    workspace = Workspace(spark, data_dir)
    archive = workspace.tables["news_articles"]
    store = workspace.store("stock_prices", "news_sentiment")
    feature_store = feature_jobs.FeatureStore(spark, workspace.output("features"))
    return backfill.backfill_news_history(
        archive, workspace.watchlists, workspace.lexicon, store, feature_store
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row for each ticker, for screening across tickers."""
    workspace = Workspace(spark, data_dir)
    return features.compute_latest_features(workspace.prices, workspace.news)


def features_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features from deduplicated bars and articles, plus the totals with duplicates."""
    workspace = Workspace(spark, data_dir)
    return features.build_deduplicated_features(workspace.prices, workspace.news)


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored bars into OHLCV and return per ticker and day."""
    return daily.compute_daily_prices(Workspace(spark, data_dir).prices)


def session_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all bars in the feed into full-session daily prices."""
    return bars.aggregate_session_prices(Workspace(spark, data_dir).bars)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment, article count and positive ratio per ticker and day."""
    return daily.daily_sentiment(Workspace(spark, data_dir).news)


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable tickers, numbered in sorted order."""
    return dashboard.list_tickers(Workspace(spark, data_dir).prices)


def ticker_history(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return one ticker's daily features, oldest first. Defaults to the first ticker."""
    workspace = Workspace(spark, data_dir)
    return dashboard.get_ticker_history(workspace.prices, workspace.news, ticker)


def price_ma_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price chart data: each close with its 7-day and 14-day moving averages."""
    return dashboard.price_series(
        features.add_rolling_features(daily_prices(spark, data_dir))
    )


def sentiment_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment chart data: each day's mean sentiment and closing price."""
    return dashboard.sentiment_series(Workspace(spark, data_dir).features)
