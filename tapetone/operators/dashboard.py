"""Dashboard datasets: the ticker list, chart series and per-ticker snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import format_fixed_point
from tapetone.operators.daily import get_dated_prices
from tapetone.operators.features import ticker_date_window, feature_table
from tapetone.operators.ranking import add_global_row_number


def list_tickers(prices: DataFrame) -> DataFrame:
    """Return the distinct tickers with dated prices, numbered from 1 in code point order."""
    return add_global_row_number(
        get_dated_prices(prices).select("ticker").distinct(), "ticker", "ordinal"
    )


def get_ticker_history(
    prices: DataFrame, news: DataFrame, ticker: str | None = None
) -> DataFrame:
    """Return one ticker's feature rows, numbered by ``day_no``. Defaults to the first ticker.

    The ticker filter is pushed down to both scans, so no other ticker's rows are aggregated.
    """
    if ticker is None:
        ticker = get_dated_prices(prices).agg(F.min("ticker")).first()[0]
    ticker_filter = F.col("ticker") == ticker
    features = feature_table(prices.filter(ticker_filter), news.filter(ticker_filter))
    return features.withColumn(
        "day_no", F.row_number().over(ticker_date_window())
    ).orderBy("date")


def price_series(features: DataFrame) -> DataFrame:
    """Return the price chart series: the daily close and both moving averages."""
    return features.select("ticker", "date", "day_close", "ma_7", "ma_14")


def sentiment_series(features: DataFrame) -> DataFrame:
    """Return the sentiment chart series: the daily mean sentiment and close."""
    return features.select("ticker", "date", "avg_sentiment", "day_close")


def build_snapshot(predictions: DataFrame, recent_headlines: DataFrame) -> DataFrame:
    """Return each ticker's latest metrics and prediction as text, with its recent headlines.

    ``predictions`` holds the latest feature rows, scored by the model. ``recent_headlines``
    holds the ranked headlines, only a few per ticker.
    """
    sorted_headlines = F.sort_array(F.collect_list(F.struct("rank", "headline")))
    headline_lists = recent_headlines.groupBy("ticker").agg(
        sorted_headlines["headline"].alias("headlines")
    )
    return predictions.join(headline_lists, "ticker", "left").select(
        "ticker",
        "date",
        F.concat(F.lit("$"), format_fixed_point(F.col("day_close"), 2)).alias(
            "close_text"
        ),
        _format_percent(F.col("daily_return"), 2).alias("return_text"),
        format_fixed_point(F.col("avg_sentiment"), 3).alias("sentiment_text"),
        F.col("num_articles").cast("string").alias("articles_text"),
        "direction",
        _format_percent(F.col("confidence"), 1).alias("confidence_text"),
        F.coalesce("headlines", F.array()).alias("headlines"),
    )


def build_page_rows(
    snapshots: DataFrame, headlines: DataFrame, chart: DataFrame
) -> DataFrame:
    """Denormalize pages to one row per headline, with the ticker's snapshot and chart length.

    A page without headlines gets a single row with rank 0.
    """
    chart_lengths = chart.groupBy("ticker").agg(F.count("*").alias("chart_days"))
    metrics = snapshots.drop("headlines").join(chart_lengths, "ticker")
    headline_rows = headlines.drop("id")
    return headline_rows.join(metrics, "ticker", "right").fillna(0, ["rank"])


def _format_percent(fraction: Column, decimal_places: int) -> Column:
    return F.concat(format_fixed_point(fraction * 100, decimal_places), F.lit("%"))
