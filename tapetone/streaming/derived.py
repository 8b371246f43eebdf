"""Streaming queries that incrementally update the tables derived from stored prices and news.

Daily aggregates are held in Spark's state store, one small entry per ticker and day. Each
micro-batch emits the updated aggregates for the days it changed, and those are upserted, so a
replay writes the same values again instead of double-counting.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapetone import schemas
from tapetone.jobs.features import FeatureStore
from tapetone.models.saved_forest import SavedForest
from tapetone.operators import daily
from tapetone.operators.daily import DAY_KEY
from tapetone.operators.features import SENTIMENT_FEATURES
from tapetone.operators.news import rank_headlines, recent_headlines
from tapetone.session import cached
from tapetone.sources.keyed import KeyedTable, open_monthly_table, open_ticker_table
from tapetone.sources.stored import Store
from tapetone.streaming.triggers import REFRESH_INTERVAL, start_foreach_batch


def open_sentiment_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the daily sentiment table."""
    return open_monthly_table(spark, path, schemas.DAILY_SENTIMENT)


def open_headline_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of the most recent headlines per ticker."""
    return open_ticker_table(spark, path, schemas.RECENT_HEADLINES)


def open_prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of the latest prediction per ticker."""
    return open_ticker_table(spark, path, schemas.PREDICTIONS)


def stream_daily_sentiment(
    news: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that upserts the daily sentiment for each ticker."""
    return _start_update_stream(
        daily.daily_sentiment(news), target.upsert, checkpoint, interval
    )


def stream_recent_headlines(
    news: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that upserts the most recent headlines for each ticker.

    A row that drops out of a ticker's top N can never re-enter it, so the target table is the
    only state required.
    """

    def upsert_headlines(batch_df: DataFrame) -> None:
        with cached(recent_headlines(batch_df)) as incoming_df:
            existing_df = target.read_matching(incoming_df.select("ticker").distinct())
            retained_df = existing_df.join(incoming_df, "id", "left_anti")
            target.upsert(rank_headlines(retained_df.unionByName(incoming_df)))

    return start_foreach_batch(news, upsert_headlines, checkpoint, interval)


def stream_features(
    prices: DataFrame,
    news: DataFrame,
    target: FeatureStore,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that merges updated daily aggregates into the feature table."""
    return _start_update_stream(
        _aggregate_daily_streams(prices, news), target.merge, checkpoint, interval
    )


def stream_predictions(
    prices: DataFrame,
    news: DataFrame,
    forest: SavedForest,
    feature_store: FeatureStore,
    target: KeyedTable,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that updates the features and predictions of the tickers in each batch."""

    def update_predictions(daily_df: DataFrame) -> None:
        feature_store.merge(daily_df)
        target.upsert(
            forest.predict(feature_store.latest(daily_df.select("ticker").distinct()))
        )

    return _start_update_stream(
        _aggregate_daily_streams(prices, news), update_predictions, checkpoint, interval
    )


def start_derived_streams(
    store: Store,
    forest: SavedForest,
    output_dir: str,
    checkpoint: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> list[StreamingQuery]:
    """Start the streams for ``features``, ``predictions``, ``sentiment`` and ``headlines``.

    The streams read the current versions of the stored tables and write under ``output_dir``.
    When restarted after a table rewrite, such as a rescoring, they use new checkpoints and
    recompute every row.
    """
    spark = store.spark
    prices = store.prices.stream()
    news = store.news.stream()
    checkpoint = (
        f"{checkpoint}/prices-{store.prices.version()}/news-{store.news.version()}"
    )
    feature_store = FeatureStore(spark, f"{output_dir}/features")
    prediction_table = open_prediction_table(spark, f"{output_dir}/predictions")
    sentiment_table = open_sentiment_table(spark, f"{output_dir}/sentiment")
    headline_table = open_headline_table(spark, f"{output_dir}/headlines")
    return [
        stream_predictions(
            prices,
            news,
            forest,
            feature_store,
            prediction_table,
            f"{checkpoint}/predictions",
            interval,
        ),
        stream_daily_sentiment(
            news, sentiment_table, f"{checkpoint}/sentiment", interval
        ),
        stream_recent_headlines(
            news, headline_table, f"{checkpoint}/headlines", interval
        ),
    ]


def _start_update_stream(
    agg_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Cache the updated rows of a streaming aggregation and pass them to ``write_batch``.

    The columns are packed into a single struct to hide their partitioning from the planner.
    Otherwise Spark misses the cache when a plan references the partitioned batch twice, and
    repeats the state update for each reference.
    """

    def unpack_and_write(batch_df: DataFrame) -> None:
        with cached(batch_df.select("row.*")) as updated_df:
            write_batch(updated_df)

    packed_df = agg_df.select(F.struct("*").alias("row"))
    return start_foreach_batch(packed_df, unpack_and_write, checkpoint, interval)


def _aggregate_daily_streams(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Union both streams and aggregate by ticker and day, returning only days with prices.

    News that arrives before that day's prices is held in the aggregation state, so no
    stream-stream join is needed.
    """
    union_df = daily.get_dated_prices(prices).unionByName(
        daily.get_dated_news(news), allowMissingColumns=True
    )
    is_news = F.col("published_utc").isNotNull()
    daily_df = union_df.groupBy(*DAY_KEY).agg(
        *daily.build_price_aggregates(), *daily.build_sentiment_aggregates(is_news)
    )
    return (
        daily_df.filter(F.col("bars") > 0)
        .drop("bars")
        .fillna(0, list(SENTIMENT_FEATURES))
    )
