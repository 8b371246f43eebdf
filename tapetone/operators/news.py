"""Reports on the stored headlines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetone.functions.numbers import nan_to_null_columns
from tapetone.functions.times import (
    CLOSING_HOUR,
    EXCHANGE_ZONE,
    clock_time,
    event_date,
    exchange_time,
    seconds_between,
    whole_second,
)
from tapetone.operators.daily import (
    DAY_KEY,
    daily_sentiment,
    get_dated_news,
    get_price_days,
    build_sentiment_aggregates,
    parse_news_timestamps,
)
from tapetone.operators.ranking import get_top_n_per_group
from tapetone.schemas import DAILY_SENTIMENT, RECENT_HEADLINES
from tapetone.session import add_column_with_pushdown_barrier

HEADLINES_SHOWN = 10
UNKNOWN_SOURCE = "(unknown)"

# 2^13 registers give a standard error of about 1.2%; small groups are counted almost exactly.
_HLL_PRECISION_BITS = 13


def compute_fetch_delays(news: DataFrame) -> DataFrame:
    """Return each row's UTC publication and fetch times, and the delay in whole seconds."""
    delay = seconds_between(whole_second(F.col("published_utc")), F.col("fetched_utc"))
    parsed_news = parse_news_timestamps(news).withColumn(
        "fetched_utc", clock_time(F.col("fetched_at"))
    )
    return parsed_news.select(
        "id", "published_utc", "date", "fetched_utc", delay.alias("delay_seconds")
    )


def recent_headlines(news: DataFrame, limit: int = HEADLINES_SHOWN) -> DataFrame:
    """Return each ticker's most recent stored headlines, including duplicates."""
    return rank_headlines(parse_news_timestamps(news), limit)


def rank_headlines(parsed_news: DataFrame, limit: int = HEADLINES_SHOWN) -> DataFrame:
    """Return each ticker's top rows by descending ``published_utc`` (nulls last), then id."""
    newest_first = [F.desc_nulls_last("published_utc"), F.desc("id")]
    return get_top_n_per_group(parsed_news, ["ticker"], newest_first, limit).select(
        *RECENT_HEADLINES.names
    )


def aggregate_sentiment_by_source(news: DataFrame) -> DataFrame:
    """Aggregate row count, ticker coverage and sentiment per source, including undated rows."""
    return (
        news.withColumns(nan_to_null_columns(["sentiment_score"]))
        .fillna(UNKNOWN_SOURCE, ["source"])
        .groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("tickers"),
            *build_sentiment_aggregates(),
        )
    )


def estimate_distinct_headlines(news: DataFrame) -> DataFrame:
    """Estimate each ticker's distinct headline and source counts with HyperLogLog."""

    def estimate_distinct(column_name: str) -> Column:
        # The sketch ignores empty strings, so hash the values first.
        hashed = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_PRECISION_BITS))

    return news.groupBy("ticker").agg(
        F.count("*").alias("row_count"),
        estimate_distinct("headline").alias("distinct_headlines"),
        estimate_distinct("source").alias("distinct_sources"),
    )


def compute_point_in_time_sentiment(news: DataFrame) -> DataFrame:
    """Compute each day's sentiment as of the end of that day, alongside its final value.

    Training on the final values leaks late-arriving news that a live prediction would not have.
    """
    fetch_date = event_date(clock_time(F.col("fetched_at")))
    flagged_news = add_column_with_pushdown_barrier(
        get_dated_news(news), "timely", (fetch_date <= F.col("date")).eqNullSafe(True)
    )
    daily_aggregates = flagged_news.groupBy(*DAY_KEY).agg(
        *build_sentiment_aggregates(among=F.col("timely")),
        F.avg("sentiment_score").alias("final_sentiment"),
        F.count("sentiment_score").alias("final_articles"),
        F.count_if(~F.col("timely")).alias("late_rows"),
    )
    return daily_aggregates.fillna(0)


def find_news_without_prices(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Return daily sentiment for days without prices, with the ticker's next price date."""
    all_days = _add_next_price_date(daily_sentiment(news), prices)
    unmatched_days = all_days.filter(
        ~F.col("next_price_date").eqNullSafe(F.col("date"))
    )
    return unmatched_days.select(*DAILY_SENTIMENT.names, "next_price_date")


def compute_session_sentiment(
    prices: DataFrame,
    news: DataFrame,
    closing_hour: int = CLOSING_HOUR,
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Compute each trading session's sentiment from all news since the ticker's previous close.

    Grouping by calendar day drops weekend news and assigns after-hours news to a closed session.
    Here each headline is assigned to the first session that could react to it, and a ticker's
    first session includes all earlier news. ``carried_articles`` counts those from earlier dates.
    """
    local_time = exchange_time(F.col("published_utc"), zone)
    score = F.col("sentiment_score")
    is_after_hours = F.hour("local") >= closing_hour
    daily_totals = (
        get_dated_news(news)
        .withColumn("local", local_time)
        .withColumn(
            "date", F.date_add(event_date(F.col("local")), is_after_hours.cast("int"))
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum(score).alias("total"),
            F.count(score).alias("scored"),
            F.count(F.when(is_after_hours, score)).alias("after_hours"),
        )
    )
    is_trading_day = F.col("date") == F.col("next_price_date")
    carried_count = F.when(is_trading_day, F.col("after_hours")).otherwise(
        F.col("scored")
    )
    sessions = (
        _add_next_price_date(daily_totals, prices)
        .filter(F.col("next_price_date").isNotNull())
        .groupBy("ticker", "next_price_date")
        .agg(
            F.try_divide(F.sum("total"), F.sum("scored")).alias("avg_sentiment"),
            F.sum("scored").alias("num_articles"),
            F.sum(carried_count).alias("carried_articles"),
        )
    )
    return sessions.withColumnRenamed("next_price_date", "date").fillna(0)


def _add_next_price_date(news_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Full-join news and price days, adding the ticker's first price date on or after each day."""
    price_days = get_price_days(prices).withColumn("price_date", F.col("date"))
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    all_days = news_days.join(price_days, list(DAY_KEY), "full")
    return all_days.withColumn(
        "next_price_date", F.min("price_date").over(date_desc_window)
    )
