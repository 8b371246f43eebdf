"""Tests for query plan properties that only matter at scale: scans, shuffles and broadcasts."""

import random
import re
from bisect import bisect_right
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tapetone.operators.bars import get_last_bar_per_poll
from tapetone.operators.ranking import get_top_n_per_group, add_global_row_number
from tapetone.operators.reaction import compute_price_reaction
from tapetone.operators.sentiment import add_sentiment
from tapetone.operators.watchlist import filter_to_watched
from tapetone.plans import analysis, features, headlines, upkeep
from tapetone.plans.sql import load_statement
from tapetone.plans.workspace import Workspace
from tapetone.schemas import NEWS_SENTIMENT, STOCK_PRICES
from tapetone.session import (
    MAX_BROADCAST_BYTES_CONF,
    broadcast_if_small,
    new_scratch_path,
    get_shared_dir,
)
from tests.builders import NAN, make_article, make_df, make_price, values
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Disable auto-broadcast joins and partition coalescing to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def get_shuffle_keys(plan):
    keys = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\w+", "", key) for key in keys)


def test_features_shuffle_only_daily_aggregates_and_avoid_sort_aggregate(
    spark, awkward_dir
):
    plan = get_final_plan(Workspace(spark, awkward_dir).features)
    assert get_shuffle_keys(plan) == ["ticker", "ticker, date", "ticker, date"]
    assert "SortAggregate" not in plan
    assert "headline" not in plan


def test_ticker_filter_is_pushed_down_to_both_scans(spark, awkward_dir):
    plan = get_final_plan(features.ticker_history(spark, awkward_dir, "HOT"))
    assert plan.count("EqualTo(ticker,HOT)") == 2


def test_scoring_avoids_python_udfs_and_shuffles_one_row_per_headline(
    spark, awkward_dir
):
    plan = get_final_plan(headlines.headline_sentiment(spark, awkward_dir))
    assert get_shuffle_keys(plan) == ["id"]
    assert "Python" not in plan


def test_rescoring_scans_news_once_without_self_join(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    scoring_plan = get_final_plan(add_sentiment(workspace.news, workspace.lexicon))
    assert (
        scoring_plan.count("news_sentiment.parquet")
        == len(get_shuffle_keys(scoring_plan))
        == 1
    )
    report_plan = get_final_plan(upkeep.rescore_history(spark, awkward_dir))
    assert "Join" not in report_plan and report_plan.count("FileScan") == 1


def test_large_top_n_on_skewed_groups_uses_salted_two_stage_ranking(spark):
    df = spark.range(3000).withColumn("ticker", F.col("id") % 2)
    top_df = get_top_n_per_group(df, ["ticker"], [F.asc("id")], 1001)
    assert len(get_shuffle_keys(get_final_plan(top_df))) == 2
    assert values(top_df, "id") == list(range(2002))


@pytest.mark.parametrize("query", [headlines.recent_headlines])
def test_skewed_ticker_is_limited_to_top_rows_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit .*, Partial", get_final_plan(query(spark, awkward_dir))
    )


def test_price_reaction_scans_prices_once_and_matches_by_key(spark, awkward_dir):
    reaction_df = analysis.headline_price_reaction(spark, awkward_dir)
    plan = get_final_plan(reaction_df)
    assert plan.count("stock_prices.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
    assert_same_rows(
        reaction_df, run_sql(load_statement("headline_price_reaction"), awkward_dir)
    )


def test_price_reaction_handles_day_exceeding_window_buffer(spark):
    rng = random.Random(8)
    midnight = datetime(2025, 1, 6)
    bar_seconds, news_seconds = (
        sorted(rng.sample(range(86_400), 6_000)) for _ in range(2)
    )
    bars = [
        make_price(s, str(midnight + timedelta(seconds=s)), float(s))
        for s in bar_seconds
    ]
    news = [
        make_article(s, (midnight + timedelta(seconds=s)).isoformat())
        for s in news_seconds
    ]

    reaction_df = compute_price_reaction(
        make_df(spark, STOCK_PRICES, bars),
        make_df(spark, NEWS_SENTIMENT, news),
        zone="UTC",
    )

    closes = [None, *bar_seconds, None]
    bar_indices = {second: bisect_right(bar_seconds, second) for second in news_seconds}
    expected = [
        (second, closes[index], closes[index + 1])
        for second, index in bar_indices.items()
    ]
    assert values(reaction_df, "id", "close_before", "close_after") == expected


def test_price_reaction_passes_share_one_shuffle(spark, awkward_dir):
    plan = get_final_plan(analysis.headline_price_reaction(spark, awkward_dir))
    assert get_shuffle_keys(plan) == [
        "ticker",
        "ticker, bar_ts",
        *["ticker, span, part"] * 2,
    ]


@pytest.mark.parametrize("max_bytes", [10**6, 0])
def test_splitting_skewed_days_preserves_price_reaction(
    spark, settings, awkward_dir, monkeypatch, max_bytes
):
    settings({MAX_BROADCAST_BYTES_CONF: max_bytes})
    monkeypatch.setattr("tapetone.operators.reaction._HEADLINES_PER_PART", 2)
    reaction_df = analysis.headline_price_reaction(spark, awkward_dir)
    assert_same_rows(
        reaction_df, run_sql(load_statement("headline_price_reaction"), awkward_dir)
    )


def test_price_reaction_spreads_duplicate_articles_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("tapetone.operators.reaction._HEADLINES_PER_PART", 25)
    bars_df = make_df(spark, STOCK_PRICES, [make_price(1, "2025-01-06 12:00:00")])
    duplicates_df = make_df(
        spark,
        NEWS_SENTIMENT,
        [make_article(n, "2025-01-06T12:00:00Z") for n in range(1000)],
    )

    reaction_df = compute_price_reaction(bars_df, duplicates_df, zone="UTC")

    assert values(reaction_df, "close_before", "close_after") == [(10.0, None)] * 1000
    assert (
        max(values(reaction_df.groupBy(F.spark_partition_id()).count(), "count")) < 500
    )


def test_price_reaction_keeps_duplicates_and_does_not_match_null_keys(spark):
    bars = [
        make_price(1, "2025-01-03 10:00:00", 1.0),
        make_price(2, "2025-01-06 10:00:00", 2.0),
        *[make_price(3, "2025-01-06 10:00:00", 3.0)] * 2,
        make_price(4, "2025-01-06 10:00:00", NAN),
        make_price(None, "2025-01-06 11:00:00", 5.0),
        make_price(6, "2025-01-06 09:00:00", 6.0, ticker=None),
        make_price(7, None, 7.0),
    ]
    news = [
        make_article(None, "2025-01-05T10:00:00Z", label=None),
        *[make_article(1, "2025-01-06T09:59:59.999Z")] * 2,
        make_article(2, "2025-01-06T10:00:00Z"),
        make_article(3, "2025-01-06T10:00:00Z", ticker=None),
        make_article(4, "2025-01-06T10:00:00Z", ticker=""),
        make_article(5, None),
    ]

    def compute_closes(bars, news):
        input_dfs = make_df(spark, STOCK_PRICES, bars), make_df(
            spark, NEWS_SENTIMENT, news
        )
        return values(
            compute_price_reaction(*input_dfs, zone="UTC"),
            "id",
            "close_before",
            "close_after",
        )

    matched_rows = [(None, 1.0, 3.0), (1, 1.0, 3.0), (1, 1.0, 3.0), (2, 3.0, None)]
    assert compute_closes(bars, news) == [
        *matched_rows,
        (3, None, None),
        (4, None, None),
    ]
    assert compute_closes([], news[:1]) == [(None, None, None)]
    assert compute_closes(bars, []) == []


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    unsorted_df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("key"))
    numbered_df = add_global_row_number(unsorted_df, "key", "ordinal")
    assert "SinglePartition" not in get_final_plan(numbered_df)
    assert values(numbered_df, "key", "ordinal") == [
        (key, key + 1) for key in range(1000)
    ]


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHash"), (10, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, settings, max_bytes, join):
    settings({MAX_BROADCAST_BYTES_CONF: max_bytes})
    lookup_df = broadcast_if_small(spark.range(100))
    assert join in get_final_plan(spark.range(1000).join(lookup_df, "id"))


@pytest.mark.parametrize("query", [features.refresh_features, headlines.tone_words])
def test_results_are_unchanged_with_broadcast_disabled(
    spark, settings, awkward_dir, query
):
    settings({MAX_BROADCAST_BYTES_CONF: 0})
    assert_same_rows(
        query(spark, awkward_dir), run_sql(load_statement(query.__name__), awkward_dir)
    )


def test_polls_are_reduced_to_last_bar_before_large_watchlist_join(
    spark, settings, awkward_dir
):
    settings({MAX_BROADCAST_BYTES_CONF: 0})
    workspace = Workspace(spark, awkward_dir)
    plan = get_final_plan(
        filter_to_watched(get_last_bar_per_poll(workspace.bars), workspace.watchlists)
    )
    assert plan.index("SortMergeJoin") < plan.index("WindowGroupLimit")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "run")
    second_path = new_scratch_path(spark, "run")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
