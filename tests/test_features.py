"""Tests for daily aggregates and features, using inputs small enough to verify by hand."""

import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from tapetone.jobs.features import FeatureStore, build_features
from tapetone.operators.dashboard import get_ticker_history
from tapetone.operators.features import (
    compare_with_stored,
    feature_table,
    recompute_affected_features,
)
from tapetone.operators.news import recent_headlines, compute_session_sentiment
from tapetone.plans.workspace import Workspace
from tapetone.schemas import NEWS_SENTIMENT, STOCK_PRICES
from tests.builders import NAN, make_article, make_df, make_price, values
from tests.comparing import assert_same_rows

FRIDAY = date(2024, 1, 5)
MONDAY = date(2024, 1, 8)


@pytest.fixture
def prices(spark):
    rows = [
        make_price(
            1,
            "2024-01-05 15:55:00",
            110.0,
            open=104.0,
            high=111.0,
            low=103.0,
            volume=200,
        ),
        make_price(2, "2024-01-05 09:35:00", 104.0, open=100.0, high=105.0, low=99.0),
        make_price(
            3,
            "2024-01-05 15:55:00",
            110.0,
            open=104.0,
            high=111.0,
            low=103.0,
            volume=200,
        ),
        make_price(
            4, "2024-01-08 09:35:00", 81.0, open=None, high=NAN, low=79.0, volume=None
        ),
        make_price(
            5, "2024-01-08 10:05:00", NAN, open=80.0, high=83.0, low=78.0, volume=None
        ),
        make_price(
            6,
            "2024-01-05 09:35:00",
            1.0,
            ticker="BBB",
            open=0.0,
            high=1.0,
            low=0.0,
            volume=10,
        ),
        make_price(7, "NaT"),
    ]
    return make_df(spark, STOCK_PRICES, rows)


@pytest.fixture
def news(spark):
    rows = [
        make_article(1, "2024-01-05T12:00:00Z"),
        make_article(2, "2024-01-05T12:00:00Z"),
        make_article(3, "2024-01-05T13:00:00Z", -0.25, "negative"),
        make_article(4, "2024-01-05T14:00:00Z", None, None),
        make_article(5, "2024-01-05T23:30:00-05:00"),
        make_article(6, None),
        make_article(7, "2024-01-05T12:00:00Z", ticker="CCC"),
        make_article(8, "3 hours ago", ticker="CCC"),
    ]
    return make_df(spark, NEWS_SENTIMENT, rows)


def make_rising_prices_df(spark, missing_day=None):
    closes = {day: None if day == missing_day else 100.0 + day for day in range(1, 16)}
    rows = [
        make_price(day, f"2024-03-{2 * day:02} 10:00:00", close, open=100.0)
        for day, close in closes.items()
    ]
    return make_df(spark, STOCK_PRICES, rows)


def test_daily_features_handle_duplicates_missing_values_and_weekend_news(prices, news):
    features_df = feature_table(prices, news).drop("ma_7", "ma_14", "volatility_7")
    assert values(features_df, *features_df.columns) == [
        ("AAA", FRIDAY, 100, 110, 111, 99, 500, 0.1, 0.25, 3, 0.5),
        ("AAA", MONDAY, 80, 81, 83, 78, 0, 0.0125, 0, 0, 0),
        ("BBB", FRIDAY, 0, 1, 1, 0, 10, None, 0, 0, 0),
    ]


def test_orders_bars_by_timestamp_with_id_as_tiebreaker(spark, news):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        make_price(max_id, "2024-01-05 09:30:00", 2.0, open=2.0),
        make_price(max_id - 1, "2024-01-05 09:30:00", 1.0, open=1.0),
        make_price(min_id + 1, "2024-01-05 09:30:01", 4.0, open=4.0),
        make_price(min_id, "2024-01-05 09:30:01", 3.0, open=3.0),
    ]
    features_df = feature_table(make_df(spark, STOCK_PRICES, rows), news)
    assert values(features_df, "day_open", "day_close") == [(1.0, 4.0)]


def test_rolling_features_are_row_based_and_require_full_window(spark, news):
    rows = feature_table(make_rising_prices_df(spark), news).orderBy("date").collect()
    assert [row.ma_7 for row in rows] == [None] * 6 + list(range(104, 113))
    assert [row.ma_14 for row in rows] == [None] * 13 + [107.5, 108.5]
    assert rows[5].volatility_7 is None
    assert rows[6].volatility_7 == pytest.approx(
        statistics.stdev(n / 100 for n in range(7))
    )


def test_moving_average_is_null_when_window_contains_null_close(spark, news):
    rows = (
        feature_table(make_rising_prices_df(spark, missing_day=8), news)
        .orderBy("date")
        .collect()
    )
    assert [row.ma_7 for row in rows[6:]] == [104] + [None] * 7 + [112]


def test_recomputes_only_rows_whose_window_includes_changed_day(spark, news):
    stored_df = feature_table(make_rising_prices_df(spark), news)
    changed_df = stored_df.filter(F.col("date") == "2024-03-02").withColumn(
        "day_close", F.lit(115.0)
    )
    recomputed_df = recompute_affected_features(
        stored_df, compare_with_stored(changed_df, stored_df)
    )
    assert values(recomputed_df, "date") == values(stored_df, "date")[:14]
    assert values(recomputed_df, "ma_14")[-1] == 108.5


def test_features_are_independent_of_future_data_and_row_order(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    early_prices_df = workspace.prices.filter(
        F.col("timestamp") < "2025-03-20"
    ).repartition(7)
    assert_same_rows(
        feature_table(early_prices_df, workspace.news.orderBy(F.desc("id"))),
        workspace.features.filter(F.col("date") < "2025-03-20"),
    )


def test_rerun_overwrites_table_and_reports_undated_rows(spark, prices, news, tmp_path):
    feature_store = FeatureStore(spark, str(tmp_path / "features"))
    build_features(make_rising_prices_df(spark), news, feature_store)
    assert build_features(prices, news, feature_store) == {
        "stock_prices": 1,
        "news_sentiment": 2,
    }
    assert_same_rows(feature_store.read(), feature_table(prices, news))


def test_ticker_history_filters_by_ticker(prices, news):
    assert values(get_ticker_history(prices, news), "date", "day_no") == [
        (FRIDAY, 1),
        (MONDAY, 2),
    ]
    assert values(get_ticker_history(prices, news, "BBB"), "ticker") == ["BBB"]
    assert get_ticker_history(prices, news, "CCC").isEmpty()


def test_assigns_after_hours_news_to_next_session(spark, prices):
    timestamps = [
        "2024-01-05T20:59:59Z",
        "2024-01-05T21:00:00Z",
        "2024-01-07T12:00:00Z",
    ]
    timestamps += ["2024-01-08T05:00:00Z", "2024-01-08T21:00:00Z"]
    news_df = make_df(
        spark,
        NEWS_SENTIMENT,
        [make_article(id, ts) for id, ts in enumerate(timestamps)],
    )
    sessions_df = compute_session_sentiment(prices, news_df)
    assert values(
        sessions_df, "ticker", "date", "num_articles", "carried_articles"
    ) == [
        ("AAA", FRIDAY, 1, 0),
        ("AAA", MONDAY, 3, 2),
        ("BBB", FRIDAY, 0, 0),
    ]


def test_recent_headlines_rank_undated_last_and_break_ties_by_descending_id(news):
    headlines_df = recent_headlines(news).filter(F.col("ticker") == "AAA")
    assert [id for _, id in values(headlines_df, "rank", "id")] == [5, 4, 3, 2, 1, 6]
