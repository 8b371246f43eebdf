"""Queries that read their inputs as streams and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from tapetone.jobs.features import FeatureStore
from tapetone.jobs.ingest import LOADED_NEWS_COLUMNS, LOADED_PRICE_COLUMNS, NEWS
from tapetone.plans.workspace import Workspace
from tapetone.streaming import derived, feeds
from tapetone.streaming.triggers import TRIGGER_ONCE, await_all


def stream_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price feed into an empty price table."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store()
    checkpoint = workspace.output("checkpoint")
    await_all(
        feeds.stream_prices(
            workspace.price_feed, workspace.watchlists, store, checkpoint, TRIGGER_ONCE
        )
    )
    return store.prices.read_with_origin().select(*LOADED_PRICE_COLUMNS)


def stream_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the news feed into an empty news table, adding sentiment scores and labels."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.news_feed
    store = workspace.store()
    checkpoint = workspace.output("checkpoint")
    await_all(
        feeds.stream_news(
            feed,
            workspace.watchlists,
            workspace.lexicon,
            store,
            checkpoint,
            TRIGGER_ONCE,
        )
    )
    return store.news.read_with_origin().select(*LOADED_NEWS_COLUMNS)


def stream_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the news feed and deduplicate its articles."""
    workspace = Workspace(spark, data_dir)
    sink = feeds.open_article_table(spark, workspace.output("articles"))
    quarantine = workspace.store().quarantine(NEWS)
    checkpoint = workspace.output("checkpoint")
    await_all(
        feeds.stream_distinct_articles(
            workspace.news_feed, sink, quarantine, checkpoint, TRIGGER_ONCE
        )
    )
    return sink.read()


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each ticker's daily sentiment from a stream of the stored news."""
    workspace = Workspace(spark, data_dir)
    news = workspace.tables.stream("news_sentiment")
    sink = derived.open_sentiment_table(spark, workspace.output("sentiment"))
    await_all(
        derived.stream_daily_sentiment(
            news, sink, workspace.output("checkpoint"), TRIGGER_ONCE
        )
    )
    return sink.read()


def stream_recent_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each ticker's ten latest headlines from a stream of the stored news."""
    workspace = Workspace(spark, data_dir)
    news = workspace.tables.stream("news_sentiment")
    sink = derived.open_headline_table(spark, workspace.output("headlines"))
    await_all(
        derived.stream_recent_headlines(
            news, sink, workspace.output("checkpoint"), TRIGGER_ONCE
        )
    )
    return sink.read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the feature table from streams of the stored prices and news."""
    workspace = Workspace(spark, data_dir)
    prices = workspace.tables.stream("stock_prices")
    news = workspace.tables.stream("news_sentiment")
    feature_store = FeatureStore(spark, workspace.output("features"))
    await_all(
        derived.stream_features(
            prices, news, feature_store, workspace.output("checkpoint"), TRIGGER_ONCE
        )
    )
    return feature_store.read()


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each ticker's prediction from streams of the stored prices and news."""
    workspace = Workspace(spark, data_dir)
    prices = workspace.tables.stream("stock_prices")
    news = workspace.tables.stream("news_sentiment")
    feature_store = FeatureStore(spark, workspace.output("features"))
    sink = derived.open_prediction_table(spark, workspace.output("predictions"))
    await_all(
        derived.stream_predictions(
            prices,
            news,
            workspace.forest,
            feature_store,
            sink,
            workspace.output("checkpoint"),
            TRIGGER_ONCE,
        )
    )
    return sink.read()
