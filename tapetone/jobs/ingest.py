"""Ingest the price and news feeds into the stored tables.

Each load quarantines invalid records, appends the rest in a single commit, and then writes a load
report. Polls and responses that are already stored are skipped, so a load can be retried or run
against a growing landing directory. Each load returns the rows it appended.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.operators import bars as price_feed
from tapetone.operators import responses as news_feed
from tapetone.operators.repeats import unseen_articles
from tapetone.operators.search import DEFAULT_LANGUAGE, find_all_mentions, search_news
from tapetone.operators.sentiment import add_sentiment
from tapetone.operators.watchlist import (
    align_counts_to_watchlists,
    find_missing_tickers,
    filter_to_watched,
)
from tapetone.schemas import NEWS_SENTIMENT, STOCK_PRICES
from tapetone.session import cached, run_concurrently
from tapetone.sources.landed import Feed
from tapetone.sources.results import replace_table
from tapetone.sources.stored import Store

PRICES, NEWS = "prices", "news"

LOADED_PRICE_COLUMNS = ("poll_id", *STOCK_PRICES.names)
LOADED_NEWS_COLUMNS = (*news_feed.ARTICLE_KEY, *NEWS_SENTIMENT.names)


def ingest_prices(feed: Feed, watchlists: DataFrame, store: Store) -> DataFrame:
    """Ingest all polls in the price feed's landing directory.

    A malformed line is kept as a blank bar, so its poll is rejected if it is the poll's last bar.
    """
    return load_polls(
        feed.read(store.quarantine(PRICES), with_blanks=True), watchlists, store
    )


def ingest_news(
    feed: Feed,
    watchlists: DataFrame,
    lexicon: DataFrame,
    store: Store,
    keep_repeats: bool = True,
) -> DataFrame:
    """Ingest all responses in the news feed's landing directory."""
    responses = feed.read(store.quarantine(NEWS))
    return load_responses(responses, watchlists, lexicon, store, keep_repeats)


def ingest_prices_and_news(
    bars: Feed, responses: Feed, watchlists: DataFrame, lexicon: DataFrame, store: Store
) -> None:
    """Ingest both feeds concurrently."""
    run_concurrently(
        store.spark,
        lambda: ingest_prices(bars, watchlists, store),
        lambda: ingest_news(responses, watchlists, lexicon, store),
    )


def load_polls(bars: DataFrame, watchlists: DataFrame, store: Store) -> DataFrame:
    """Store the last bar of each poll for watchlist tickers, assigning ids in poll order.

    The ``missing_tickers`` report lists the watchlist tickers that had no bar in this load.
    """
    with cached(
        filter_to_watched(price_feed.get_last_bar_per_poll(bars), watchlists)
    ) as last_bars:
        store.quarantine(PRICES).add(price_feed.get_rejected_bars(last_bars))
        new_prices = store.prices.not_yet_loaded(
            price_feed.build_price_rows(last_bars), price_feed.POLL_KEY
        )
        appended = store.prices.append(
            new_prices, order_by=["polled_at", *price_feed.POLL_KEY]
        )
        replace_table(
            find_missing_tickers(watchlists, last_bars),
            store.report_path("missing_tickers"),
        )
    return appended.select(*LOADED_PRICE_COLUMNS)


def load_responses(
    responses: DataFrame,
    watchlists: DataFrame,
    lexicon: DataFrame,
    store: Store,
    keep_repeats: bool = True,
) -> DataFrame:
    """Score and store titled articles for watchlist tickers, assigning ids in fetch order.

    Successive polls return the same articles. If ``keep_repeats`` is false, articles are
    deduplicated against the stored table. The ``ingest_counts`` report gives each watchlist
    ticker's response and article counts for this load, and the number of rows actually stored.
    """
    sort_columns = ["fetched_at", *news_feed.ARTICLE_KEY]
    with cached(
        news_feed.parse_responses(filter_to_watched(responses, watchlists))
    ) as parsed:
        store.quarantine(NEWS).add(news_feed.get_rejected_responses(parsed))
        headlines = news_feed.extract_headlines(news_feed.flatten_articles(parsed))
        if keep_repeats:
            headlines = store.news.not_yet_loaded(headlines, news_feed.ARTICLE_KEY)
        else:
            headlines = unseen_articles(headlines, store.news.read(), sort_columns)
        appended = store.news.append(add_sentiment(headlines, lexicon), sort_columns)
        received_counts = news_feed.compute_load_counts(parsed).drop("stored")
        _write_load_report(
            received_counts, appended, watchlists, store.report_path("ingest_counts")
        )
    return appended.select(*LOADED_NEWS_COLUMNS)


def search_and_store_news(
    corpus: DataFrame,
    watchlists: DataFrame,
    lexicon: DataFrame,
    store: Store,
    language: str = DEFAULT_LANGUAGE,
    page_size: int = news_feed.PAGE_SIZE,
) -> DataFrame:
    """Search a corpus for each watchlist ticker's latest articles, then score and store them.

    ``fetched_at`` is set to the current time. As with a feed poll, results are not deduplicated
    across runs, and untitled articles count towards ``page_size``. The ``search_counts`` report
    gives the number of articles found and stored.
    """
    with cached(search_news(corpus, watchlists, language, page_size)) as matches:
        appended = _score_and_store_articles(
            news_feed.extract_headlines(matches), lexicon, store
        )
        _write_load_report(
            _count_by_ticker(matches, "found"),
            appended,
            watchlists,
            store.report_path("search_counts"),
        )
    return appended


def store_archive(
    archive: DataFrame,
    watchlists: DataFrame,
    lexicon: DataFrame,
    store: Store,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Score and store the archive's titled articles for watchlist tickers, skipping duplicates.

    The ``backfill_counts`` report gives the number of articles found and stored.
    """
    with cached(find_all_mentions(archive, watchlists, language)) as matches:
        new_articles = unseen_articles(
            news_feed.extract_headlines(matches), store.news.read(), ["article_id"]
        )
        appended = _score_and_store_articles(new_articles, lexicon, store)
        _write_load_report(
            _count_by_ticker(matches, "found"),
            appended,
            watchlists,
            store.report_path("backfill_counts"),
        )
    return appended


def quarantine_rejected_records(
    bars: DataFrame, responses: DataFrame, watchlists: DataFrame, store: Store
) -> DataFrame:
    """Quarantine invalid records without running a load, and return all quarantined records."""
    rejected_by_feed = {
        PRICES: price_feed.get_rejected_bars(price_feed.get_last_bar_per_poll(bars)),
        NEWS: news_feed.get_rejected_responses(news_feed.parse_responses(responses)),
    }
    for feed_name, rejected_df in rejected_by_feed.items():
        store.quarantine(feed_name).add(filter_to_watched(rejected_df, watchlists))
    return store.quarantine(PRICES).read().union(store.quarantine(NEWS).read())


def get_load_status(store: Store) -> DataFrame:
    """Return each ticker's total and feed-ingested row counts and latest ingested timestamps."""
    from_poll = F.col("poll_id").isNotNull()
    from_response = F.col("response_id").isNotNull()
    price_aggs = (
        F.count("*").alias("price_rows"),
        F.count_if(from_poll).alias("added_prices"),
        F.max(F.when(from_poll, F.col("timestamp"))).alias("last_added_bar"),
    )
    news_aggs = (
        F.count("*").alias("news_rows"),
        F.count_if(from_response).alias("added_news"),
        F.max(F.when(from_response, F.col("fetched_at"))).alias("last_added_fetch"),
    )
    price_stats = store.prices.read_with_origin().groupBy("ticker").agg(*price_aggs)
    news_stats = store.news.read_with_origin().groupBy("ticker").agg(*news_aggs)
    count_columns = ["price_rows", "news_rows", "added_prices", "added_news"]
    status = price_stats.join(news_stats, "ticker", "full").fillna(0, count_columns)
    return status.select("ticker", *count_columns, "last_added_bar", "last_added_fetch")


def _score_and_store_articles(
    articles: DataFrame, lexicon: DataFrame, store: Store
) -> DataFrame:
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    scored = add_sentiment(articles, lexicon).withColumn("fetched_at", F.lit(now))
    appended = store.news.append(scored, order_by=["ticker", "article_id"])
    return appended.select("article_id", *NEWS_SENTIMENT.names)


def _count_by_ticker(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("ticker").agg(F.count("*").alias(count_column))


def _write_load_report(
    counts: DataFrame, appended: DataFrame, watchlists: DataFrame, path: str
) -> None:
    report_df = counts.join(_count_by_ticker(appended, "stored"), "ticker", "left")
    replace_table(align_counts_to_watchlists(report_df, watchlists), path)
