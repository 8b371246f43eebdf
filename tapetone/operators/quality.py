"""Data quality checks on the stored tables: invalid rows, missing days and stale tickers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import all_not_null
from tapetone.functions.text import sentiment_label
from tapetone.operators.daily import (
    get_price_days,
    parse_news_timestamps,
    parse_price_timestamps,
)
from tapetone.operators.features import ticker_date_window
from tapetone.operators.ranking import add_global_row_number
from tapetone.operators.watchlist import get_watched_tickers
from tapetone.schemas import PRICE_COLUMNS
from tapetone.session import broadcast_if_small, checkpoint_to_shared_dir


def find_rule_violations(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Return one row per stored row and data quality rule that it violates.

    These rows either distort the features or are excluded from them. Duplicates are not violations.
    """
    score = F.col("sentiment_score")
    price_rules = {
        "bad_time": F.col("date").isNull(),
        "missing_value": ~all_not_null([*PRICE_COLUMNS, "volume"]),
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "high_below_low": F.col("high") < F.col("low"),
        "negative_volume": F.col("volume") < 0,
    }
    has_expected_label = F.col("sentiment_label").eqNullSafe(sentiment_label(score))
    news_rules = {
        "bad_time": F.col("date").isNull(),
        "unscored": score.isNull(),
        "wrong_label": score.isNotNull() & ~has_expected_label,
    }
    return _check_rules(
        "stock_prices", parse_price_timestamps(prices), price_rules
    ).union(_check_rules("news_sentiment", parse_news_timestamps(news), news_rules))


def find_price_day_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps of missing trading days between a ticker's consecutive price dates.

    A trading day is one on which any ticker has a price. Rolling windows are row-based, so a gap
    makes them span more days than the feature names imply.
    """
    price_days = checkpoint_to_shared_dir(get_price_days(prices))
    calendar = add_global_row_number(
        price_days.select("date").distinct(), "date", "day_no"
    )
    missing_days = F.lead("day_no").over(ticker_date_window()) - F.col("day_no") - 1
    intervals = price_days.join(broadcast_if_small(calendar), "date").select(
        "ticker",
        F.col("date").alias("date_before"),
        F.lead("date").over(ticker_date_window()).alias("date_after"),
        missing_days.cast("int").alias("missing_days"),
    )
    return intervals.filter(F.col("missing_days") > 0)


def compute_ticker_freshness(
    watchlists: DataFrame, prices: DataFrame, news: DataFrame
) -> DataFrame:
    """Compute how many days each watched ticker's prices and news lag the latest of any ticker."""
    return (
        get_watched_tickers(watchlists)
        .join(
            _get_last_dates(parse_price_timestamps(prices), "price"), "ticker", "left"
        )
        .join(_get_last_dates(parse_news_timestamps(news), "news"), "ticker", "left")
        .select(
            "ticker",
            "last_price_date",
            "last_news_date",
            "price_days_behind",
            "news_days_behind",
        )
    )


def _check_rules(table_name: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    violations = df.withColumn("rule", violated_rule).filter(F.col("rule").isNotNull())
    return violations.select(
        F.lit(table_name).alias("table_name"), "id", "rule", "ticker"
    )


def _get_last_dates(df: DataFrame, dataset: str) -> DataFrame:
    last_dates = checkpoint_to_shared_dir(
        df.groupBy("ticker").agg(F.max("date").alias("last_date"))
    )
    max_date = last_dates.agg(F.max("last_date")).scalar()
    return last_dates.select(
        "ticker",
        F.col("last_date").alias(f"last_{dataset}_date"),
        F.datediff(max_date, "last_date").alias(f"{dataset}_days_behind"),
    )
