"""Mergeable daily aggregates, for incremental updates that do not rescan existing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import sum_volume_as_decimal, relative_change
from tapetone.functions.text import POSITIVE
from tapetone.functions.times import second_of_day
from tapetone.operators.daily import (
    DAY_KEY,
    ID_BITS,
    get_dated_news,
    get_dated_prices,
    order_in_day,
    order_if_not_null,
)

# Bit width of each volume part. Its sum fits in a long even with trillions of bars per day.
_PART_BITS = 21


def compute_day_totals(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Aggregate totals for each ticker and day that has prices or news."""
    articles = get_dated_news(news).withColumns(
        {
            "score_sum": F.col("sentiment_score"),
            "scored": F.col("sentiment_score").isNotNull().cast("int"),
            "positives": F.col("sentiment_label").eqNullSafe(POSITIVE).cast("int"),
            "articles": F.lit(1),
        }
    )
    news_totals = articles.groupBy(*DAY_KEY).agg(*_news_total_aggregates())
    return _aggregate_price_totals(prices).join(news_totals, list(DAY_KEY), "full")


def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two sets of daily totals, as if their source rows had been aggregated together."""
    grouped = existing.unionByName(updates).groupBy(*DAY_KEY)
    return grouped.agg(
        *_price_total_aggregates(sum_volume_as_decimal(F.col("volume"))),
        *_news_total_aggregates(),
    )


def derive_daily_metrics(totals: DataFrame) -> DataFrame:
    """Derive feature rows, excluding rolling features, for the days that have prices."""
    metrics = totals.filter(F.col("bars") > 0).select(
        *DAY_KEY,
        *(
            F.col(name).alias(f"day_{name}")
            for name in ("open", "close", "high", "low")
        ),
        F.col("volume").try_cast("long").alias("day_volume"),
        relative_change(F.col("open"), F.col("close")).alias("daily_return"),
        F.try_divide("score_sum", "scored").alias("avg_sentiment"),
        F.col("scored").alias("num_articles"),
        F.try_divide("positives", "articles").alias("positive_ratio"),
    )
    return metrics.fillna(0, ["avg_sentiment", "num_articles", "positive_ratio"])


def _aggregate_price_totals(prices: DataFrame) -> DataFrame:
    """Aggregate bars per day using longs, converting to slower wide decimals only afterwards.

    The bar sort key stays a decimal if the id range is too wide to pack into a long.
    """
    min_id, max_id = _get_id_bounds(prices)
    sort_keys = {f"{name}_order": order_if_not_null(name) for name in ("open", "close")}
    bars = get_dated_prices(prices)
    decimal_sort_keys = {}
    if max_id - min_id < 2**ID_BITS:
        shifted_second = F.shiftleft(second_of_day(F.col("bar_ts")), ID_BITS)
        bars = bars.withColumn("bar_order", shifted_second + (F.col("id") - min_id))
        for name in sort_keys:
            bar_id = F.col(name) % 2**ID_BITS + min_id
            decimal_sort_keys[name] = order_in_day(F.shiftright(name, ID_BITS), bar_id)
    grouped = bars.withColumns(sort_keys | {"bars": F.lit(1)}).groupBy(*DAY_KEY)
    return grouped.agg(*_price_total_aggregates(_sum_volume_by_parts())).withColumns(
        decimal_sort_keys
    )


def _get_id_bounds(prices: DataFrame) -> tuple[int, int]:
    """Return inclusive lower and upper bounds for ``id``, which are not necessarily tight.

    Parquet statistics show whether any id is negative or exceeds ``ID_BITS`` bits, so rows are
    scanned only in that case.
    """
    bar_id = F.col("id")
    max_packed_id = 2**ID_BITS - 1
    if prices.filter((bar_id < 0) | (bar_id > max_packed_id)).isEmpty():
        return 0, max_packed_id
    return tuple(prices.agg(F.min(bar_id), F.max(bar_id)).first())


def _sum_volume_by_parts() -> Column:
    """Compute ``sum_volume_as_decimal`` for longs by summing high, middle and low bits separately."""
    volume = F.coalesce("volume", F.lit(0)).cast("long")
    total = F.sum(F.shiftright(volume, 2 * _PART_BITS)).cast("decimal(38, 0)")
    for shift in (_PART_BITS, 0):
        part = F.shiftright(volume, shift).bitwiseAND(2**_PART_BITS - 1)
        total = total * 2**_PART_BITS + F.sum(part)
    return total


def _price_total_aggregates(volume_agg: Column) -> list[Column]:
    return [
        F.min_by("open", "open_order").alias("open"),
        F.min("open_order").alias("open_order"),
        F.max_by("close", "close_order").alias("close"),
        F.max("close_order").alias("close_order"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        volume_agg.alias("volume"),
        F.sum("bars").alias("bars"),
    ]


def _news_total_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("score_sum", "scored", "positives", "articles")
    ]
