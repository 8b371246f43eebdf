"""Aggregate stored bars and headlines into one row per ticker and day.

Bars and articles stored by several polls are not deduplicated. Prices are dated in the exchange's
local time and news by the UTC date of publication; rows with an unparseable timestamp are
excluded.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import (
    relative_change,
    fraction_where,
    total_volume,
    nan_to_null_columns,
)
from tapetone.functions.text import POSITIVE
from tapetone.functions.times import (
    clock_time,
    event_date,
    publication_time,
    second_of_day,
)
from tapetone.schemas import PRICE_COLUMNS
from tapetone.session import add_column_with_pushdown_barrier

DAY_KEY = ("ticker", "date")

# Bits left for the id when it is packed into a long with the second of the day.
ID_BITS = 46

_MAX_ID = 2**ID_BITS - 1
_BIGINT_RANGE = Decimal(2**64)


def order_in_day(second: Column, bar_id: Column) -> Column:
    """Build a decimal sort key that orders by second of the day, then by id."""
    return second.cast("int") * F.lit(_BIGINT_RANGE) + bar_id


def parse_price_timestamps(prices: DataFrame) -> DataFrame:
    """Add ``bar_ts``, ``date`` and ``bar_order`` (null if unparseable) and convert NaN to null.

    ``bar_order`` packs time and id into one numeric sort key. With a struct key, Spark would use
    sort aggregation instead of hash aggregation to find each day's first and last bar.
    """
    bar_ts = F.col("bar_ts")
    bar_order = order_in_day(second_of_day(bar_ts), F.col("id"))
    return add_column_with_pushdown_barrier(
        prices, "bar_ts", clock_time(F.col("timestamp"))
    ).withColumns(
        {"date": event_date(bar_ts), "bar_order": bar_order}
        | nan_to_null_columns(PRICE_COLUMNS)
    )


def parse_news_timestamps(news: DataFrame) -> DataFrame:
    """Add ``published_utc`` and ``date`` (null if unparseable) and convert NaN scores to null."""
    parsed_df = add_column_with_pushdown_barrier(
        news, "published_utc", publication_time(F.col("published_at"))
    )
    date = event_date(F.col("published_utc"))
    return parsed_df.withColumns(
        {"date": date} | nan_to_null_columns(["sentiment_score"])
    )


def get_dated_prices(prices: DataFrame) -> DataFrame:
    """Return the stored prices that have a parseable timestamp."""
    return parse_price_timestamps(prices).filter(F.col("bar_ts").isNotNull())


def get_dated_news(news: DataFrame) -> DataFrame:
    """Return the stored news rows that have a parseable publication time."""
    return parse_news_timestamps(news).filter(F.col("published_utc").isNotNull())


def get_price_days(prices: DataFrame) -> DataFrame:
    """Return the distinct (ticker, date) pairs with a stored price row, regardless of values."""
    return get_dated_prices(prices).select(*DAY_KEY).distinct()


def order_if_not_null(value: str, order_col: str = "bar_order") -> Column:
    """Return the sort key, or null where ``value`` is null so that aggregates skip the bar."""
    return F.when(F.col(value).isNotNull(), F.col(order_col))


def build_price_aggregates() -> list[Column]:
    """Build the daily price aggregates. Each ignores nulls in its own input column."""
    day_open = F.min_by("open", order_if_not_null("open"))
    day_close = F.max_by("close", order_if_not_null("close"))
    return _build_price_aggregates(day_open, day_close)


def _build_price_aggregates(day_open: Column, day_close: Column) -> list[Column]:
    return [
        day_open.alias("day_open"),
        day_close.alias("day_close"),
        F.max("high").alias("day_high"),
        F.min("low").alias("day_low"),
        total_volume(F.col("volume")).alias("day_volume"),
        relative_change(day_open, day_close).alias("daily_return"),
        F.count("bar_ts").alias("bars"),
    ]


def build_sentiment_aggregates(among: Column | None = None) -> list[Column]:
    """Build the sentiment aggregates, optionally filtered by the ``among`` condition.

    The mean and count ignore unscored rows, but the positive ratio's denominator includes them.
    """
    among = F.lit(True) if among is None else among
    score = F.when(among, F.col("sentiment_score"))
    return [
        F.avg(score).alias("avg_sentiment"),
        F.count(score).alias("num_articles"),
        fraction_where(F.col("sentiment_label") == POSITIVE, among).alias(
            "positive_ratio"
        ),
    ]


def aggregate_daily_bars(bars: DataFrame, *more: Column) -> DataFrame:
    """Aggregate bars into daily prices. Requires ``bar_ts``, ``date`` and ``bar_order``."""
    return bars.groupBy(*DAY_KEY).agg(*build_price_aggregates(), *more)


def aggregate_daily_news(news: DataFrame, *more: Column) -> DataFrame:
    """Aggregate scored rows into daily sentiment. Requires a ``date`` column."""
    return news.groupBy(*DAY_KEY).agg(*build_sentiment_aggregates(), *more)


def compute_daily_prices(prices: DataFrame, *more: Column) -> DataFrame:
    """Compute OHLCV and the open-to-close return per ticker and day."""
    bars = _add_short_order(get_dated_prices(prices))
    day_open = _first_or_last_value("open", F.min, F.min_by)
    day_close = _first_or_last_value("close", F.max, F.max_by)
    return bars.groupBy(*DAY_KEY).agg(
        *_build_price_aggregates(day_open, day_close), *more
    )


def daily_sentiment(news: DataFrame, *more: Column) -> DataFrame:
    """Compute the mean score, scored article count and positive ratio per ticker and day."""
    return aggregate_daily_news(get_dated_news(news), *more)


def _add_short_order(bars: DataFrame) -> DataFrame:
    """Add ``short_order``, a long sort key on time and id that is much faster than a wide decimal.

    Out-of-range ids are clamped. Only bars at the id bounds keep ``bar_order``, as a tie-breaker.
    """
    bar_id = F.col("id")
    clamped_id = F.when(bar_id < 0, 0).when(bar_id > _MAX_ID, _MAX_ID).otherwise(bar_id)
    short_order = F.shiftleft(second_of_day(F.col("bar_ts")), ID_BITS) + clamped_id
    tie_breaker = F.when(_may_tie(F.col("short_order")), F.col("bar_order"))
    return bars.withColumn("short_order", short_order).withColumn(
        "bar_order", tie_breaker
    )


def _may_tie(short_order: Column) -> Column:
    return short_order.bitwiseAND(_MAX_ID).isin(0, _MAX_ID)


def _first_or_last_value(
    value: str, min_or_max: Callable, min_or_max_by: Callable
) -> Column:
    """Build an aggregate for the day's first or last non-null ``value``."""
    short_order = order_if_not_null(value, "short_order")
    needs_tie_break = _may_tie(min_or_max(short_order))
    tie_break_value = min_or_max_by(value, order_if_not_null(value))
    return F.when(needs_tie_break, tie_break_value).otherwise(
        min_or_max_by(value, short_order)
    )
