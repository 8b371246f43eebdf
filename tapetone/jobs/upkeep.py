"""Table maintenance jobs: rescoring, validation, compaction and bar history upserts."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone import schemas
from tapetone.functions.numbers import nan_to_null
from tapetone.functions.times import clock_time, format_day_partition, publication_time
from tapetone.operators import bars as price_feed
from tapetone.operators.bars import BAR_KEY, MERGE_KEY
from tapetone.operators.daily import get_dated_prices, parse_price_timestamps
from tapetone.operators.quality import find_rule_violations
from tapetone.operators.repeats import deduplicate_prices
from tapetone.operators.sentiment import add_sentiment
from tapetone.session import cached, run_concurrently
from tapetone.sources.keyed import KeyedTable
from tapetone.sources.landed import Feed
from tapetone.sources.quarantine import Quarantine
from tapetone.sources.results import replace_table
from tapetone.sources.stored import Store, AppendOnlyTable


def rescore_history(news: AppendOnlyTable, lexicon: DataFrame) -> DataFrame:
    """Recompute the sentiment score and label of every stored headline with the given lexicon.

    Returns row counts and the mean absolute score change for each (old label, new label) pair.
    """
    old_columns = {
        "old_label": F.coalesce("sentiment_label", F.lit("none")),
        "old_score": nan_to_null(F.col("sentiment_score")),
    }
    rescored = news.rewrite(
        lambda rows: add_sentiment(rows.withColumns(old_columns), lexicon),
        list(old_columns),
    )
    return rescored.groupBy(
        "old_label", F.col("sentiment_label").alias("new_label")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("old_score").isNull()).alias("unscored_before"),
        F.avg(F.abs(F.col("sentiment_score") - F.col("old_score"))).alias(
            "mean_change"
        ),
    )


def validate_stored_rows(prices: DataFrame, news: DataFrame, target: str) -> DataFrame:
    """Write data quality rule violations to ``target``. The stored tables are not modified."""
    return replace_table(find_rule_violations(prices, news), target)


def compact_by_day(prices: DataFrame, news: DataFrame, folder: str) -> DataFrame:
    """Write copies of both tables partitioned by day, so date filters can prune partitions.

    Rows without a parseable timestamp go to the ``undated`` partition. Returns per-day totals,
    after verifying that they add up to the source row count.
    """
    bar_time = clock_time(F.col("timestamp"))
    published_at = publication_time(F.col("published_at"))
    summaries = run_concurrently(
        prices.sparkSession,
        partial(_write_partitioned_by_day, prices, bar_time, folder, "stock_prices"),
        partial(
            _write_partitioned_by_day, news, published_at, folder, "news_sentiment"
        ),
    )
    return reduce(DataFrame.union, summaries)


def bar_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the bar history table, keyed by ticker and bar time and partitioned by day."""
    return KeyedTable(
        spark,
        path,
        schemas.BAR_HISTORY,
        BAR_KEY,
        {"day": format_day_partition(F.col("bar_ts"))},
    )


def merge_bars(feed: Feed, store: Store, history: KeyedTable) -> None:
    """Merge landed bars into the history, seeding it from the stored prices on the first run."""
    quarantine = store.quarantine("bar_history")
    if not history.exists():
        initialize_bar_history(store.prices.read(), history, quarantine)
    upsert_bar_history(feed.read(quarantine), history, quarantine)


def initialize_bar_history(
    prices: DataFrame, history: KeyedTable, quarantine: Quarantine
) -> None:
    """Populate the history with the latest stored version of each bar."""
    quarantine.add(
        parse_price_timestamps(prices)
        .filter(F.col("bar_ts").isNull())
        .select(
            F.col("id").alias("record_id"),
            "ticker",
            F.lit("bad_time").alias("reason"),
            F.to_json(F.struct(*schemas.STOCK_PRICES.names)).alias("raw"),
        )
    )
    history.replace(
        get_dated_prices(deduplicate_prices(prices)).withColumn("action", F.lit("kept"))
    )


def upsert_bar_history(
    bars: DataFrame, history: KeyedTable, quarantine: Quarantine
) -> None:
    """Upsert feed bars into the history; the latest valid version replaces the entire row.

    ``action`` records whether the last merge containing a bar inserted or updated it.
    """
    with cached(price_feed.prepare_bars_for_merge(bars)) as staged:
        quarantine.add(price_feed.get_rejected_bars(staged).distinct())
        valid_bars = price_feed.get_valid_bars(staged)
        existing = history.read_matching(valid_bars.select(*BAR_KEY))
        # The valid bars are already partitioned by the merge key, so the join need not shuffle them.
        existing = existing.select(
            price_feed.build_merge_name(), "bar_ts", F.lit("updated").alias("action")
        )
        history.upsert(
            valid_bars.join(existing, list(MERGE_KEY), "left").fillna(
                "inserted", ["action"]
            )
        )


def _write_partitioned_by_day(
    rows: DataFrame, time: Column, folder: str, name: str
) -> DataFrame:
    sort_keys = ["day", "ticker", "id"]
    partitioned = rows.withColumn("day", format_day_partition(time)).repartitionByRange(
        *sort_keys
    )
    return (
        replace_table(
            partitioned.sortWithinPartitions(*sort_keys),
            f"{folder}/{name}",
            "day",
            rows.count(),
        )
        .groupBy(F.lit(name).alias("table_name"), "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("tickers"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
