"""Two-sided as-of join of headlines to the stored prices just before and after publication."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapetone.functions.numbers import all_not_null, relative_change
from tapetone.functions.times import EXCHANGE_ZONE, event_date, exchange_time
from tapetone.operators.daily import get_dated_news, get_dated_prices
from tapetone.session import broadcast_if_small, checkpoint_to_shared_dir

_ADJACENT_BAR_COLUMNS = ("time_before", "close_before", "time_after", "close_after")
_PARTITION_KEY = ("ticker", "span", "part")

# There is at most one bar per second, so a day's replicated bars never outnumber its headlines.
_HEADLINES_PER_PART = 24 * 60 * 60


def compute_price_reaction(
    prices: DataFrame, news: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Join each dated headline to the nearest close before and after it, with no time limit.

    A bar that starts exactly at publication time counts as before it. Duplicate bars resolve to
    the last stored version with a non-null close.
    """
    headlines = get_dated_news(news).select(
        "ticker",
        exchange_time(F.col("published_utc"), zone).alias("time"),
        F.struct("id", "sentiment_label").alias("headline"),
    )
    bars = (
        get_dated_prices(prices)
        .filter(F.col("close").isNotNull())
        .groupBy("ticker", F.col("bar_ts").alias("time"))
        .agg(F.max_by("close", "id").alias("close"))
    )
    matched_headlines = _find_adjacent_closes(_build_timeline(bars, headlines))
    null_ticker_headlines = headlines.filter(F.col("ticker").isNull())
    return matched_headlines.unionByName(
        null_ticker_headlines, allowMissingColumns=True
    ).select(
        "headline.id",
        "ticker",
        "headline.sentiment_label",
        F.col("time").alias("published_local"),
        *_ADJACENT_BAR_COLUMNS,
        relative_change(F.col("close_before"), F.col("close_after")).alias(
            "price_change"
        ),
    )


def _build_timeline(bars: DataFrame, headlines: DataFrame) -> DataFrame:
    """Union bars and headlines, partitioned by ticker, time bucket (``span``) and salt (``part``).

    A ticker's day is normally one span with one salt. Skewed days with many headlines are split
    into hourly spans. Duplicates of an article fall in the same hour, so those days' headlines
    are also salted, and each span's bars are replicated to every salt.
    """
    date = event_date(F.col("time"))
    # One hash makes a much smaller lookup than two columns. Colliding days are split the same way.
    day_hash = F.xxhash64("ticker", date)
    skewed_days = checkpoint_to_shared_dir(
        headlines.groupBy(day_hash.alias("day_hash"))
        .agg(F.ceil(F.count("*") / _HEADLINES_PER_PART).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    num_salts = F.coalesce("parts", F.lit(1))
    span_start_hour = F.when(num_salts > 1, F.hour("time")).otherwise(0)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    headline_salt = F.array(F.pmod(F.hash("headline"), num_salts))
    row_salts = F.when(F.col("headline").isNull(), all_salts).otherwise(headline_salt)
    return (
        bars.unionByName(headlines, allowMissingColumns=True)
        .withColumn("day_hash", day_hash)
        .join(broadcast_if_small(skewed_days), "day_hash", "left")
        .withColumn("span", F.unix_date(date) * 24 + span_start_hour)
        .withColumn("part", F.explode(row_salts))
        .filter(all_not_null(_PARTITION_KEY))
        .repartition(*_PARTITION_KEY)
        .withColumn("bar_ts", F.when(F.col("close").isNotNull(), F.col("time")))
    )


def _find_adjacent_closes(timeline: DataFrame) -> DataFrame:
    """Return each headline in the timeline with the nearest bars before and after it.

    The first pass searches within each partition. A second pass over one summary row per partition
    supplies bars from other spans. Both read the same rows and columns, so they share one shuffle.
    """
    is_headline = F.col("headline").isNotNull()
    time_window = Window.partitionBy(*_PARTITION_KEY).orderBy("time", is_headline)
    within_span = timeline.withColumns(
        {
            "time_before": _nearest_non_null("lag", "bar_ts", time_window),
            "close_before": _nearest_non_null("lag", "close", time_window),
            "time_after": _nearest_non_null("lead", "bar_ts", time_window),
            "close_after": _nearest_non_null("lead", "close", time_window),
        }
    )

    boundary_bars = timeline.groupBy(*_PARTITION_KEY).agg(
        F.min("bar_ts").alias("first_time"),
        F.min_by("close", "bar_ts").alias("first_close"),
        F.max("bar_ts").alias("last_time"),
        F.max_by("close", "bar_ts").alias("last_close"),
        F.count("headline").alias("headlines"),
    )
    cross_span = boundary_bars.withColumns(
        {
            "far_time_before": _last_value_in_preceding_spans(
                "last_time", F.asc("span")
            ),
            "far_close_before": _last_value_in_preceding_spans(
                "last_close", F.asc("span")
            ),
            "far_time_after": _last_value_in_preceding_spans(
                "first_time", F.desc("span")
            ),
            "far_close_after": _last_value_in_preceding_spans(
                "first_close", F.desc("span")
            ),
        }
    )

    headline_rows = within_span.filter(is_headline)
    joined = headline_rows.join(
        cross_span.filter(F.col("headlines") > 0), list(_PARTITION_KEY)
    )
    nearest_bar_columns = [
        F.coalesce(name, f"far_{name}").alias(name) for name in _ADJACENT_BAR_COLUMNS
    ]
    return joined.select("ticker", "time", "headline", *nearest_bar_columns)


def _nearest_non_null(lag_or_lead: str, column_name: str, window: WindowSpec) -> Column:
    """Return the previous or next non-null value; PySpark's lag and lead cannot ignore nulls."""
    offset = F.lit(1)
    default = F.lit(None)
    ignore_nulls = F.lit(True)
    return F.call_function(
        lag_or_lead, F.col(column_name), offset, default, ignore_nulls
    ).over(window)


def _last_value_in_preceding_spans(column_name: str, order_by: Column) -> Column:
    """Return the ticker's last non-null value from preceding spans, sorted by ``order_by``."""
    span_window = Window.partitionBy("ticker").orderBy(order_by)
    return F.last(column_name, ignorenulls=True).over(
        span_window.rangeBetween(Window.unboundedPreceding, -1)
    )
