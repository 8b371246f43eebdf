"""Backfill the news history from an article archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.jobs.features import FeatureStore, refresh_features
from tapetone.jobs.ingest import store_archive
from tapetone.operators.daily import DAY_KEY
from tapetone.operators.features import (
    REPORTED_ZERO,
    SENTIMENT_FEATURES,
    zero_out_rounding_noise,
)
from tapetone.operators.outcomes import is_trainable, add_next_day_label
from tapetone.sources.stored import Store


def backfill_news_history(
    archive: DataFrame,
    watchlists: DataFrame,
    lexicon: DataFrame,
    store: Store,
    feature_store: FeatureStore,
) -> DataFrame:
    """Store the archive's new articles and merge them into the feature table.

    Returns the sentiment features for each ticker and day, with the ``added_articles`` count and
    a ``newly_trainable`` flag for rows that the backfill made trainable. The job is idempotent:
    a rerun adds no articles.
    """
    refresh_features(store, feature_store)
    counts_before = feature_store.read().select(
        *DAY_KEY, F.col("num_articles").alias("articles_before")
    )
    store_archive(archive, watchlists, lexicon, store)
    refresh_features(store, feature_store)

    features_df = (
        feature_store.read()
        .join(counts_before, list(DAY_KEY), "left")
        .fillna(0, ["articles_before"])
    )
    return add_next_day_label(
        zero_out_rounding_noise(features_df, REPORTED_ZERO)
    ).select(
        *DAY_KEY,
        *SENTIMENT_FEATURES,
        (F.col("num_articles") - F.col("articles_before")).alias("added_articles"),
        (is_trainable() & (F.col("articles_before") == 0)).alias("newly_trainable"),
    )
