"""Queries on the stored headlines and their sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tapetone.operators import news, sentiment, sentiment_idioms, vocabulary
from tapetone.plans.workspace import Workspace


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each headline using the lexicon and the core VADER rules."""
    workspace = Workspace(spark, data_dir)
    return sentiment.score_headlines(workspace.news, workspace.lexicon, ["id"])


def headline_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each headline, also handling idioms, emoticons, emoji and special words."""
    workspace = Workspace(spark, data_dir)
    return _score_with_full_rules(workspace, workspace.news)


def informal_headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each informal headline using the full VADER rules."""
    workspace = Workspace(spark, data_dir)
    return _score_with_full_rules(workspace, workspace.tables["informal_headlines"])


def recent_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent stored headlines for each ticker."""
    return news.recent_headlines(Workspace(spark, data_dir).news)


def news_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's UTC publication time and date, and its fetch delay."""
    return news.compute_fetch_delays(Workspace(spark, data_dir).news)


def tone_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tone words in each ticker's headlines."""
    workspace = Workspace(spark, data_dir)
    return vocabulary.get_top_tone_words(workspace.news, workspace.lexicon)


def source_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article volume, ticker coverage and sentiment by news source."""
    return news.aggregate_sentiment_by_source(Workspace(spark, data_dir).news)


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct headlines and news sources per ticker."""
    return news.estimate_distinct_headlines(Workspace(spark, data_dir).news)


def approx_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent out-of-vocabulary headline words as candidates for the lexicon."""
    workspace = Workspace(spark, data_dir)
    return vocabulary.unknown_words(workspace.news, workspace.lexicon)


def _score_with_full_rules(workspace: Workspace, headlines: DataFrame) -> DataFrame:
    extras, emoji = map(
        workspace.tables.optional, ("lexicon_extras", "emoji_descriptions")
    )
    return sentiment_idioms.score_with_idioms(
        headlines, workspace.lexicon, ["id"], extras, emoji
    )
