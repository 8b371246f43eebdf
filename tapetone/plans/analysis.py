"""Queries that analyse the relationship between news and prices."""

from pyspark.sql import DataFrame, SparkSession

from tapetone.operators import drift, market, news, reaction
from tapetone.plans.workspace import Workspace


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers, with their news sentiment."""
    return market.rank_daily_movers(Workspace(spark, data_dir).features)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advancers, decliners, volume, news coverage and sentiment per trading day."""
    return market.compute_market_overview(Workspace(spark, data_dir).features)


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily sentiment with same-day and next-day returns for each ticker."""
    return market.correlate_sentiment_with_returns(Workspace(spark, data_dir).features)


def headline_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each headline to the stored prices immediately before and after its publication."""
    workspace = Workspace(spark, data_dir)
    return reaction.compute_price_reaction(workspace.prices, workspace.news)


def point_in_time_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's sentiment as of the end of that day, along with its final value."""
    return news.compute_point_in_time_sentiment(Workspace(spark, data_dir).news)


def news_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news days excluded from the features, each with the next day that has prices."""
    workspace = Workspace(spark, data_dir)
    return news.find_news_without_prices(workspace.prices, workspace.news)


def session_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per trading day over news since the previous close, weekends included."""
    workspace = Workspace(spark, data_dir)
    return news.compute_session_sentiment(workspace.prices, workspace.news)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles for each model feature."""
    return drift.compute_monthly_quantiles(Workspace(spark, data_dir).features)
