"""Price feed transformations. Each poll returns the session to date, so bars repeat and change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import whole_volume, nan_to_null_columns
from tapetone.functions.times import format_timestamp, event_date
from tapetone.operators.daily import DAY_KEY, aggregate_daily_bars
from tapetone.operators.ranking import get_last_per_group
from tapetone.schemas import PRICE_BARS, PRICE_COLUMNS

POLL_KEY = ("poll_id", "ticker")
BAR_KEY = ("ticker", "bar_ts")
MERGE_KEY = ("merge_name", "bar_ts")

_REVISION_ORDER = ("polled_at", "poll_id", "bar_no")


def get_last_bar_per_poll(bars: DataFrame) -> DataFrame:
    """Return the last bar per poll and ticker, preferring a non-null volume among duplicates."""
    return get_last_per_group(bars, POLL_KEY, ["bar_ts", "bar_no", "volume"])


def get_valid_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a valid volume, converting volumes to integers and NaN prices to null."""
    return _clean_bars(bars).filter(F.col("volume").isNotNull())


def get_rejected_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that ``get_valid_bars`` filters out, as quarantine records."""
    return bars.filter(_is_rejected()).select(
        F.col("poll_id").alias("record_id"),
        "ticker",
        F.lit("bad_volume").alias("reason"),
        _bar_as_json().alias("raw"),
    )


def build_price_rows(last_bars: DataFrame) -> DataFrame:
    """Build each accepted poll's price row. A rejected bar never falls back to an earlier one."""
    return get_valid_bars(last_bars).withColumn(
        "timestamp", format_timestamp(F.col("bar_ts"))
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return each ticker's current quote: the latest revision of its latest bar."""
    value_cols = [*PRICE_COLUMNS, "volume"]
    latest_df = get_last_per_group(bars, ["ticker"], ["bar_ts", *_REVISION_ORDER])
    return latest_df.withColumns(nan_to_null_columns(value_cols)).select(
        "ticker", "poll_id", "bar_ts", *value_cols
    )


def get_latest_revisions(
    bars: DataFrame, key_cols: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Deduplicate by ``key_cols`` (default: ticker and bar time), keeping the latest poll's row."""
    return get_last_per_group(bars, key_cols, _REVISION_ORDER)


def prepare_bars_for_merge(bars: DataFrame) -> DataFrame:
    """Return each bar's latest valid revision and its distinct rejected revisions, in one scan.

    Rejected revisions are keyed by their full content, so they only replace exact duplicates.
    """
    merge_name = F.when(_is_rejected(), _bar_as_json()).otherwise(build_merge_name())
    return get_latest_revisions(bars.withColumn("merge_name", merge_name), MERGE_KEY)


def build_merge_name() -> Column:
    """Build a valid bar's ``merge_name``: its ticker, prefixed to avoid collisions with raw JSON."""
    return F.concat(F.lit("$"), "ticker").alias("merge_name")


def aggregate_session_prices(bars: DataFrame) -> DataFrame:
    """Aggregate daily prices over all session bars, of which stored prices are only a sample."""
    cleaned_df = _clean_bars(get_latest_revisions(bars)).withColumn(
        "date", event_date(F.col("bar_ts"))
    )
    return aggregate_daily_bars(cleaned_df.withColumn("bar_order", F.col("bar_ts")))


def compute_poll_coverage(bars: DataFrame) -> DataFrame:
    """Compare the last bar of each poll with the full session, per ticker and day.

    Only those bars are stored, so this measures the sampling error that the polling interval adds
    to the features. As in the features, a bar that ends several polls adds its volume each time.
    """
    last_bars = get_valid_bars(get_last_bar_per_poll(bars)).withColumns(
        {
            "date": event_date(F.col("bar_ts")),
            "bar_order": F.struct("bar_ts", *_REVISION_ORDER),
        }
    )
    sampled_df = aggregate_daily_bars(last_bars).select(
        *DAY_KEY,
        F.col("bars").alias("polls"),
        F.col("day_volume").alias("sampled_volume"),
        F.col("daily_return").alias("sampled_return"),
    )
    daily_df = aggregate_session_prices(bars).join(sampled_df, list(DAY_KEY), "left")
    return daily_df.fillna(0, ["polls", "sampled_volume"]).select(
        *DAY_KEY,
        F.col("bars").alias("session_bars"),
        "polls",
        F.try_divide("sampled_volume", "day_volume").alias("volume_share"),
        F.col("daily_return").alias("session_return"),
        "sampled_return",
        (F.signum("sampled_return") == F.signum("daily_return")).alias(
            "same_direction"
        ),
    )


def _is_rejected() -> Column:
    return whole_volume(F.col("volume")).isNull()


def _bar_as_json() -> Column:
    return F.to_json(F.struct(*PRICE_BARS.names))


def _clean_bars(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        nan_to_null_columns(PRICE_COLUMNS) | {"volume": whole_volume(F.col("volume"))}
    )
