"""Parsing and filtering for watchlists, which configure the tickers that collectors fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.session import broadcast_if_small


def get_watched_tickers(watchlists: DataFrame) -> DataFrame:
    """Return each distinct ticker with the number of ``lists`` and ``entries`` it appears in.

    The ``tickers`` column is split on commas without trimming or case normalisation, because
    the collectors send those exact strings to their upstream services.
    """
    return (
        watchlists.select(
            "watchlist_id", F.explode(F.split("tickers", ",")).alias("ticker")
        )
        .filter(F.col("ticker") != "")
        .groupBy("ticker")
        .agg(
            F.count_distinct("watchlist_id").alias("lists"),
            F.count("*").alias("entries"),
        )
    )


def filter_to_watched(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Keep only the rows whose ticker is on at least one watchlist."""
    tickers = get_watched_tickers(watchlists).select("ticker")
    return df.join(broadcast_if_small(tickers), "ticker", "left_semi")


def find_missing_tickers(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the watched tickers that have no bars."""
    tickers_with_bars = bars.select("ticker").distinct()
    missing = get_watched_tickers(watchlists).join(
        tickers_with_bars, "ticker", "left_anti"
    )
    return missing.select("ticker", "lists")


def align_counts_to_watchlists(counts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Left join per-ticker counts onto the watched tickers, filling missing counts with zero."""
    return (
        get_watched_tickers(watchlists)
        .select("ticker")
        .join(counts, "ticker", "left")
        .fillna(0)
    )
