"""Data quality and maintenance queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tapetone.jobs import upkeep
from tapetone.operators import quality
from tapetone.plans.workspace import Workspace


def check_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a validation finding for each row that would distort or be excluded from features."""
    workspace = Workspace(spark, data_dir)
    return upkeep.validate_stored_rows(
        workspace.prices, workspace.news, workspace.output("findings")
    )


def price_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each ticker's price history."""
    return quality.find_price_day_gaps(Workspace(spark, data_dir).prices)


def ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the latest prices and news for each watched ticker."""
    workspace = Workspace(spark, data_dir)
    return quality.compute_ticker_freshness(
        workspace.watchlists, workspace.prices, workspace.news
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all stored headlines with the current lexicon and report the label changes."""
    workspace = Workspace(spark, data_dir)
    return upkeep.rescore_history(
        workspace.store("news_sentiment").news, workspace.lexicon
    )


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both stored tables into daily partitions and return the totals per day."""
    workspace = Workspace(spark, data_dir)
    return upkeep.compact_by_day(
        workspace.prices, workspace.news, workspace.output("by_day")
    )


def upsert_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed bars into a history table keyed by ticker and bar timestamp."""
    workspace = Workspace(spark, data_dir)
    history_table = upkeep.bar_history_table(spark, workspace.output("bar_history"))
    upkeep.merge_bars(
        workspace.price_feed, workspace.store("stock_prices"), history_table
    )
    return history_table.read()
