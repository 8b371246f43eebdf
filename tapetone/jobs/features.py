"""Build the stored feature table and refresh it incrementally after each load."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.operators import daily, features, totals
from tapetone.operators.daily import DAY_KEY
from tapetone.schemas import DAY_TOTALS, FEATURES
from tapetone.session import cached, checkpoint_to_shared_dir, run_concurrently
from tapetone.sources.keyed import open_monthly_table, open_ticker_table
from tapetone.sources.results import anti_join_null_safe
from tapetone.sources.stored import TableOffset, Store

log = logging.getLogger(__name__)

# Metadata marking a feature table whose auxiliary tables are in sync with it.
_MAINTAINED_METADATA = {"maintained": True}


class FeatureStore:
    """The stored feature table, plus two auxiliary tables that support incremental updates.

    ``tails`` holds each ticker's last 14 rows, the full lookback for a new day or a prediction.
    ``totals`` holds mergeable daily aggregates, so a refresh does not rescan old raw rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = open_monthly_table(spark, path, FEATURES)
        self.tails = open_ticker_table(spark, f"{path}/tails", FEATURES)
        self.totals = open_monthly_table(spark, f"{path}/totals", DAY_TOTALS)

    def read(self) -> DataFrame:
        """Read the current version of the feature table."""
        return self.table.read()

    def latest(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the latest row for all or the given tickers. Valid after a refresh or merge."""
        lookback_rows = (
            self.tails.read() if tickers is None else self.tails.read_matching(tickers)
        )
        return features.get_latest_rows(lookback_rows)

    def replace(self, daily_metrics: DataFrame) -> None:
        """Overwrite the table with the full history of daily metrics and their rolling features."""
        with cached(features.add_rolling_features(daily_metrics)) as features_df:
            self.tails.replace(features.get_lookback_rows(features_df))
            self.table.replace(features_df, _MAINTAINED_METADATA)

    def merge(self, daily_metrics: DataFrame) -> None:
        """Upsert fully aggregated daily metrics and recompute the rolling features they affect.

        A ticker's full history is read only if its prices changed before its latest day.
        ``tails`` is written first, so retrying a failed merge gives the same result.
        """
        if not self.table.exists():
            self.replace(daily_metrics)
            return
        if self.table.notes() != _MAINTAINED_METADATA:
            self.tails.replace(features.get_lookback_rows(self.read()))
        existing = self.table.read_matching(daily_metrics.select(*DAY_KEY))
        changed = checkpoint_to_shared_dir(
            features.compare_with_stored(daily_metrics, existing)
        )
        lookback_rows = checkpoint_to_shared_dir(
            self.tails.read_matching(changed.select("ticker").distinct())
        )
        late_tickers = checkpoint_to_shared_dir(
            features.find_tickers_with_late_prices(changed, lookback_rows)
        )
        history = (
            lookback_rows
            if late_tickers.isEmpty()
            else lookback_rows.union(self.table.read_matching(late_tickers))
        )
        recomputed = checkpoint_to_shared_dir(
            features.recompute_affected_features(history, changed)
        )
        unchanged = anti_join_null_safe(lookback_rows, recomputed, DAY_KEY)
        self.tails.upsert(features.get_lookback_rows(unchanged.union(recomputed)))
        self.table.upsert(recomputed, _MAINTAINED_METADATA)


def build_features(
    prices: DataFrame, news: DataFrame, feature_store: FeatureStore
) -> dict[str, int]:
    """Rebuild the feature table and return the counts of rows dropped for invalid timestamps.

    Those rows are aggregated under a null date, so counting them does not need a second scan.
    """
    row_count = F.count("*").alias("rows")
    with (
        cached(
            daily.aggregate_daily_bars(daily.parse_price_timestamps(prices), row_count)
        ) as daily_prices,
        cached(
            daily.aggregate_daily_news(daily.parse_news_timestamps(news), row_count)
        ) as daily_news,
    ):
        undated_price_count, undated_news_count = run_concurrently(
            prices.sparkSession,
            partial(_count_undated_rows, daily_prices),
            partial(_count_undated_rows, daily_news),
        )
        undated_counts = {
            "stock_prices": undated_price_count,
            "news_sentiment": undated_news_count,
        }
        daily_metrics = features.join_daily_sentiment(
            daily_prices.drop("rows"), daily_news.drop("rows")
        )
        dated_metrics = daily_metrics.filter(F.col("date").isNotNull())
        feature_store.table.replace(
            features.add_rolling_features(dated_metrics),
            {"undated_rows": undated_counts},
        )
    log.info("Rows without a readable time: %s", undated_counts)
    return undated_counts


def refresh_features(store: Store, feature_store: FeatureStore) -> None:
    """Update the feature table incrementally, reading only raw rows loaded since the last refresh.

    The totals table records the processed offsets and is written last, so a refresh catches up
    after any number of loads or a failed refresh, and is a no-op if there are no new loads. The
    table is fully rebuilt on the first refresh and after a stored table has been rewritten.
    """
    metadata = (
        feature_store.totals.notes()
        if feature_store.table.notes() == _MAINTAINED_METADATA
        else {}
    )
    start_offsets = {
        name: TableOffset(*metadata.get(name, ())) for name in store.tables
    }
    end_offsets = {name: table.bookmark() for name, table in store.tables.items()}
    if start_offsets == end_offsets:
        return
    is_incremental = all(
        start_offsets[name].version == end_offsets[name].version for name in end_offsets
    )
    source_dfs = [
        table.read_between(
            start_offsets[name] if is_incremental else None, end_offsets[name]
        )
        for name, table in store.tables.items()
    ]
    new_totals = checkpoint_to_shared_dir(totals.compute_day_totals(*source_dfs))
    if is_incremental:
        existing_totals = feature_store.totals.read_matching(
            new_totals.select(*DAY_KEY)
        )
        merged_totals = checkpoint_to_shared_dir(
            totals.merge_totals(existing_totals, new_totals)
        )
        feature_store.merge(
            features.zero_out_rounding_noise(totals.derive_daily_metrics(merged_totals))
        )
        feature_store.totals.upsert(merged_totals, end_offsets)
    else:
        feature_store.replace(
            features.zero_out_rounding_noise(totals.derive_daily_metrics(new_totals))
        )
        feature_store.totals.replace(new_totals, end_offsets)


def _count_undated_rows(rolled_up: DataFrame) -> int:
    return rolled_up.filter(F.col("date").isNull()).agg(F.sum("rows")).first()[0] or 0
