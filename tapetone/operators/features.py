"""The daily feature table: prices, rolling features and news sentiment for every ticker."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapetone.functions.numbers import sum_volume_as_decimal
from tapetone.operators.daily import DAY_KEY, compute_daily_prices, daily_sentiment
from tapetone.operators.ranking import get_last_per_group, get_top_n_per_group
from tapetone.operators.repeats import deduplicate_news, deduplicate_prices
from tapetone.schemas import FEATURES

# The direction model's eight daily input features: three from news and five from prices.
SENTIMENT_FEATURES = ("avg_sentiment", "num_articles", "positive_ratio")
PRICE_FEATURES = ("day_volume", "daily_return", "ma_7", "ma_14", "volatility_7")
MODEL_FEATURES = SENTIMENT_FEATURES + PRICE_FEATURES

# Tolerances for treating a mean score as 0 in storage and in reports, respectively.
STORED_ZERO, REPORTED_ZERO = 1e-12, 1e-9


class RollingFeature(NamedTuple):
    """An aggregate of a daily column over a ticker's trailing window of ``rows`` rows."""

    name: str
    aggregate: Callable[[str], Column]
    column: str
    rows: int


ROLLING_FEATURES = (
    RollingFeature("ma_7", F.avg, "day_close", 7),
    RollingFeature("ma_14", F.avg, "day_close", 14),
    RollingFeature("volatility_7", F.stddev_samp, "daily_return", 7),
)
MAX_WINDOW_ROWS = max(feature.rows for feature in ROLLING_FEATURES)


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def add_rolling_features(
    daily_metrics: DataFrame,
    rolling_features: Sequence[RollingFeature] = ROLLING_FEATURES,
) -> DataFrame:
    """Add rolling features, by default the moving averages and volatility.

    Windows are measured in rows, not calendar days. A feature is null until its window is full
    and whenever the window contains a null.
    """
    rolling_columns = {}
    for name, aggregate, column, window_size in rolling_features:
        window = ticker_date_window().rowsBetween(1 - window_size, Window.currentRow)
        rolling_columns[name] = F.when(
            F.count(column).over(window) == window_size, aggregate(column).over(window)
        )
    return daily_metrics.withColumns(rolling_columns)


def join_daily_sentiment(daily_prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left-join daily sentiment, filling nulls with 0. News on days without prices is dropped."""
    return daily_prices.join(sentiment, list(DAY_KEY), "left").fillna(
        0, list(SENTIMENT_FEATURES)
    )


def build_daily_metrics(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Join each ticker's daily prices and sentiment, without adding rolling features."""
    return join_daily_sentiment(compute_daily_prices(prices), daily_sentiment(news))


def feature_table(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Build one feature row per ticker and day with prices.

    The two aggregates are joined while both are still partitioned by ticker and day, so the
    join needs no shuffle and the windows need only one.
    """
    return add_rolling_features(build_daily_metrics(prices, news)).select(
        *FEATURES.names
    )


def compute_latest_features(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Compute each ticker's latest feature row, even if some of its features are null."""
    daily_metrics = build_daily_metrics(prices, news)
    return (
        add_rolling_features(get_lookback_rows(daily_metrics))
        .filter(F.col("rank") == 1)
        .select(*FEATURES.names)
    )


def get_lookback_rows(daily_metrics: DataFrame) -> DataFrame:
    """Return the rows needed for each ticker's latest rolling features, newest at ``rank`` 1."""
    return get_top_n_per_group(
        daily_metrics, ["ticker"], [F.desc("date")], MAX_WINDOW_ROWS
    )


def get_latest_rows(features: DataFrame) -> DataFrame:
    """Return each ticker's latest row from an existing feature table."""
    return get_last_per_group(features, ["ticker"], ["date"])


def build_deduplicated_features(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Build features from deduplicated bars and articles, plus raw totals including duplicates."""
    raw_volume = (
        sum_volume_as_decimal(F.col("raw_volume")).try_cast("long").alias("raw_volume")
    )
    raw_articles = F.sum("raw_articles").alias("raw_articles")
    daily_metrics = join_daily_sentiment(
        compute_daily_prices(deduplicate_prices(prices), raw_volume),
        daily_sentiment(deduplicate_news(news), raw_articles),
    )
    features = add_rolling_features(daily_metrics).fillna(0, ["raw_articles"])
    return features.select(*FEATURES.names, "raw_volume", "raw_articles")


def compare_with_stored(
    daily_metrics: DataFrame, stored_features: DataFrame
) -> DataFrame:
    """Join stored rolling features onto new daily metrics and add the ``moves_trends`` flag.

    The flag is true if the day is new or its close or return changed. Changes to news alone do
    not affect rolling features.
    """
    rolling_inputs = F.struct(*sorted({feature.column for feature in ROLLING_FEATURES}))
    rolling_names = [feature.name for feature in ROLLING_FEATURES]
    previous = stored_features.select(
        *DAY_KEY, *rolling_names, rolling_inputs.alias("earlier")
    )
    joined = daily_metrics.drop(*rolling_names).join(previous, list(DAY_KEY), "left")
    inputs_changed = ~rolling_inputs.eqNullSafe(F.col("earlier"))
    return joined.select(*FEATURES.names, inputs_changed.alias("moves_trends"))


def find_tickers_with_late_prices(
    changed_days: DataFrame, lookback_rows: DataFrame
) -> DataFrame:
    """Return the tickers whose rolling inputs changed on a date before their latest stored day."""
    first_changes = (
        changed_days.filter("moves_trends")
        .groupBy("ticker")
        .agg(F.min("date").alias("first"))
    )
    rows_after_change = lookback_rows.join(first_changes, "ticker").filter(
        F.col("first") < F.col("date")
    )
    return rows_after_change.select("ticker").distinct()


def recompute_affected_features(
    stored_features: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Return the rows to upsert: changed days, plus rows whose windows include a changed input.

    ``changed_days`` comes from ``compare_with_stored``. ``stored_features`` must contain the 13
    rows on each side of every day flagged ``moves_trends``. Extra rows and duplicates are allowed.
    """
    versions = stored_features.unionByName(changed_days, allowMissingColumns=True)
    is_changed = F.col("moves_trends").isNotNull()
    version_window = Window.partitionBy("ticker").orderBy("date", is_changed)
    is_superseded = F.lead("date").over(version_window).eqNullSafe(F.col("date"))
    merged = versions.withColumn("superseded", is_superseded).filter(
        ~F.col("superseded")
    )

    lookback_window = ticker_date_window().rowsBetween(
        1 - MAX_WINDOW_ROWS, Window.currentRow
    )
    recomputed_features = [
        feature._replace(name=f"fresh_{feature.name}") for feature in ROLLING_FEATURES
    ]
    merged = add_rolling_features(merged, recomputed_features).withColumn(
        "moved", F.max("moves_trends").over(lookback_window)
    )
    is_affected = F.col("moved")
    rolling_columns = {
        old.name: F.when(is_affected, F.col(new.name)).otherwise(F.col(old.name))
        for old, new in zip(ROLLING_FEATURES, recomputed_features, strict=True)
    }
    return (
        merged.filter(is_affected | is_changed)
        .withColumns(rolling_columns)
        .select(*FEATURES.names)
    )


def zero_out_rounding_noise(
    features: DataFrame, tolerance: float = STORED_ZERO
) -> DataFrame:
    """Set ``avg_sentiment`` to exactly 0 when it is within ``tolerance`` of zero.

    Four-decimal scores are not exact in floating point. When they cancel out, the sign of their
    mean depends on summation order, so it could fall on either side of a split at zero.
    """
    mean = F.col("avg_sentiment")
    cleaned_mean = F.when(F.abs(mean) <= tolerance, 0.0).otherwise(mean)
    return features.withColumn("avg_sentiment", cleaned_mean)
