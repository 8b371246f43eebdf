"""Streaming ingestion of the price and news feeds.

Each micro-batch runs the regular batch load, which skips polls and responses already in the
target table. This deduplicates both replayed batches and records redelivered at any later time,
without streaming state. A poll must arrive complete, in one file or in files that land together.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapetone.functions.times import format_day_partition, publication_time
from tapetone.jobs.ingest import NEWS, PRICES, load_polls, load_responses
from tapetone.jobs.setup import create_tables
from tapetone.operators.responses import (
    ARTICLE_DEDUP_KEY,
    flatten_articles,
    extract_headlines,
    parse_responses,
)
from tapetone.schemas import DISTINCT_ARTICLES
from tapetone.session import cached
from tapetone.sources.keyed import KeyedTable
from tapetone.sources.landed import Feed
from tapetone.sources.quarantine import Quarantine
from tapetone.sources.results import anti_join_null_safe
from tapetone.sources.stored import Store
from tapetone.streaming.triggers import (
    NEWS_INTERVAL,
    PRICE_INTERVAL,
    start_foreach_batch,
)


def stream_prices(
    feed: Feed,
    watchlists: DataFrame,
    store: Store,
    checkpoint: str,
    interval: timedelta | None = PRICE_INTERVAL,
) -> StreamingQuery:
    """Start a stream that appends the last bar of each new poll to the price table."""

    def load_batch(batch_df: DataFrame) -> None:
        bars = feed.records(batch_df, store.quarantine(PRICES), with_blanks=True)
        load_polls(bars, watchlists, store)

    return start_foreach_batch(feed.stream(), load_batch, checkpoint, interval)


def stream_news(
    feed: Feed,
    watchlists: DataFrame,
    lexicon: DataFrame,
    store: Store,
    checkpoint: str,
    interval: timedelta | None = NEWS_INTERVAL,
) -> StreamingQuery:
    """Start a stream that scores and appends the headlines of each new response."""

    def load_batch(batch_df: DataFrame) -> None:
        load_responses(
            feed.records(batch_df, store.quarantine(NEWS)), watchlists, lexicon, store
        )

    return start_foreach_batch(feed.stream(), load_batch, checkpoint, interval)


def start_ingest(
    price_feed: Feed,
    news_feed: Feed,
    watchlists: DataFrame,
    lexicon: DataFrame,
    store: Store,
    checkpoint: str,
    price_interval: timedelta | None = PRICE_INTERVAL,
    news_interval: timedelta | None = NEWS_INTERVAL,
) -> list[StreamingQuery]:
    """Start both ingestion streams with separate triggers. Reuse the checkpoint to resume them."""
    create_tables(store)
    return [
        stream_prices(
            price_feed, watchlists, store, f"{checkpoint}/{PRICES}", price_interval
        ),
        stream_news(
            news_feed, watchlists, lexicon, store, f"{checkpoint}/{NEWS}", news_interval
        ),
    ]


def open_article_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of deduplicated articles, partitioned by publication day."""
    day = format_day_partition(publication_time(F.col("published_at")))
    return KeyedTable(spark, path, DISTINCT_ARTICLES, ARTICLE_DEDUP_KEY, {"day": day})


def stream_distinct_articles(
    feed: Feed,
    target: KeyedTable,
    quarantine: Quarantine,
    checkpoint: str,
    interval: timedelta | None = NEWS_INTERVAL,
) -> StreamingQuery:
    """Start a stream that appends the first occurrence of each titled article, for all tickers.

    Articles are deduplicated against the target table itself. Each batch reads only the
    partitions for its own articles' publication days.
    """

    def append_new_articles(batch_df: DataFrame) -> None:
        articles = extract_headlines(
            flatten_articles(parse_responses(feed.records(batch_df, quarantine)))
        )
        with cached(articles.select(*ARTICLE_DEDUP_KEY).distinct()) as incoming_df:
            target.upsert(
                anti_join_null_safe(
                    incoming_df, target.read_matching(incoming_df), ARTICLE_DEDUP_KEY
                )
            )

    return start_foreach_batch(feed.stream(), append_new_articles, checkpoint, interval)
