"""Deduplication of bars and articles that repeated polling stores multiple times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import sum_volume_as_decimal, nan_to_null
from tapetone.operators.ranking import get_top_n_per_group
from tapetone.operators.responses import ARTICLE_DEDUP_KEY
from tapetone.session import checkpoint_to_shared_dir, semi_join_null_safe
from tapetone.sources.results import anti_join_null_safe


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the latest row per ticker and timestamp; ``raw_volume`` sums all duplicates."""
    raw_volume = sum_volume_as_decimal(F.col("volume")).alias("raw_volume")
    return _deduplicate_with_total(prices, ["ticker", "timestamp"], raw_volume)


def deduplicate_news(news: DataFrame) -> DataFrame:
    """Keep the latest row per article; ``raw_articles`` counts all of its scored rows."""
    raw_articles = F.count(nan_to_null(F.col("sentiment_score"))).alias("raw_articles")
    return _deduplicate_with_total(news, ARTICLE_DEDUP_KEY, raw_articles)


def unseen_articles(
    headlines: DataFrame, news: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the articles not yet in ``news``, keeping the first row of each by ``order_by``.

    A batch is usually much smaller than the table. In that case stored rows are filtered during
    the scan, and only the matches are shuffled.
    """
    ascending_order = [F.asc(name) for name in order_by]
    incoming = checkpoint_to_shared_dir(
        get_top_n_per_group(headlines, ARTICLE_DEDUP_KEY, ascending_order, 1).drop(
            "rank"
        )
    )
    key_hash = F.xxhash64(*ARTICLE_DEDUP_KEY).alias("hash")
    existing_keys = semi_join_null_safe(
        news.select(*ARTICLE_DEDUP_KEY, key_hash), incoming.select(key_hash)
    )
    return checkpoint_to_shared_dir(
        anti_join_null_safe(incoming, existing_keys.distinct(), ARTICLE_DEDUP_KEY)
    )


def _deduplicate_with_total(
    df: DataFrame, key_columns: Sequence[str], total: Column
) -> DataFrame:
    latest_values = [
        F.max_by(name, "id").alias(name)
        for name in df.columns
        if name not in key_columns
    ]
    return df.groupBy(*key_columns).agg(total, *latest_values)
