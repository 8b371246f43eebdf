"""Tests for reports and data quality checks, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tapetone import schemas
from tapetone.models.inputs import model_inputs, with_direction
from tapetone.operators import (
    bars,
    features,
    market,
    news,
    outcomes,
    quality,
    responses,
    vocabulary,
)
from tests.builders import (
    NAN,
    make_article,
    make_bar,
    make_df,
    lexicon,
    make_price,
    make_response,
    values,
    watchlists,
)

MON, TUE, WED, THU, FRI, SAT = (date(2025, 1, 6) + timedelta(days=n) for n in range(6))


def rows(df):
    return values(df, *df.columns)


def make_daily_df(spark, columns_ddl, *records):
    return make_df(spark, f"ticker string, date date, {columns_ddl}", list(records))


def make_prices_df(spark, *records):
    return make_df(spark, schemas.STOCK_PRICES, list(records))


def make_news_df(spark, *records):
    return make_df(spark, schemas.NEWS_SENTIMENT, list(records))


def test_movers_break_ties_by_ticker_and_exclude_zero_returns(spark):
    returns = {
        "B": 0.5,
        "A": 0.5,
        "C": 0.25,
        "D": 0.0,
        "E": None,
        "F": -0.1,
        "G": -0.75,
    }
    columns_ddl = (
        "daily_return double, day_close double, avg_sentiment double, num_articles long"
    )
    df = make_daily_df(
        spark,
        columns_ddl,
        *((ticker, MON, ret, 1.0, 0.0, 0) for ticker, ret in returns.items()),
    )
    ranked = values(market.rank_daily_movers(df, 2), "side", "rank", "ticker")
    assert ranked == [
        ("gainer", 1, "A"),
        ("gainer", 2, "B"),
        ("loser", 1, "G"),
        ("loser", 2, "F"),
    ]


def test_market_sentiment_is_weighted_by_article_count(spark):
    df = make_daily_df(
        spark,
        "daily_return double, day_volume long, avg_sentiment double, num_articles long",
        ("A", MON, 0.1, 10, 1.0, 3),
        ("B", MON, -0.1, 5, -1.0, 1),
        ("C", MON, None, 0, 0.0, 0),
        ("A", TUE, 0.0, 7, 0.0, 0),
    )
    expected = [(MON, 3, 1, 1, 15, 2, 4, 0.5), (TUE, 1, 0, 0, 7, 0, 0, 0.0)]
    assert rows(market.compute_market_overview(df)) == expected


def test_correlation_uses_only_days_with_news_and_is_null_for_zero_variance(spark):
    df = make_daily_df(
        spark,
        "avg_sentiment double, num_articles long, daily_return double",
        ("A", MON, 0.25, 1, 1.0),
        ("A", TUE, 0.5, 1, 2.0),
        ("A", FRI, 0.0, 0, -9.0),
        *(("FLAT", day, 0.1, 1, float(day.day)) for day in (MON, TUE, WED)),
    )
    expected = [
        ("A", 0, 2, 1.0),
        ("A", 1, 2, -1.0),
        ("FLAT", 0, 3, None),
        ("FLAT", 1, 2, None),
    ]
    assert rows(market.correlate_sentiment_with_returns(df)) == expected


def test_news_fetched_after_midnight_or_with_null_fetch_time_is_late(spark):
    score_by_fetch_time = {
        "2025-01-06 23:59:59": 0.5,
        "2025-01-07 00:00:00": -1.0,
        None: -1.0,
    }
    articles = [
        (*make_article(1, f"{MON}T12:00:00Z", score)[:-1], fetched_at)
        for fetched_at, score in score_by_fetch_time.items()
    ]
    point_in_time_df = news.compute_point_in_time_sentiment(
        make_news_df(spark, *articles)
    )
    assert rows(point_in_time_df) == [("AAA", MON, 0.5, 1, 1.0, -0.5, 3, 2)]


def test_news_without_prices_reports_next_price_date(spark):
    prices_df = make_prices_df(
        spark, make_price(1, f"{MON} 10:00:00"), make_price(2, f"{THU} 10:00:00", None)
    )
    news_df = make_news_df(
        spark, *(make_article(1, f"{day}T12:00:00Z") for day in (MON, TUE, SAT))
    )
    unmatched_df = news.find_news_without_prices(prices_df, news_df)
    assert values(unmatched_df, "date", "next_price_date") == [(TUE, THU), (SAT, None)]


def test_gaps_count_only_days_when_any_ticker_traded(spark):
    ticker_dates = [("A", MON), ("A", FRI), ("B", TUE), ("B", THU), ("C", "2025-01-32")]
    prices_df = make_prices_df(
        spark, *(make_price(1, f"{d} 10:00:00", ticker=t) for t, d in ticker_dates)
    )
    assert rows(quality.find_price_day_gaps(prices_df)) == [("A", MON, FRI, 2)]


def test_freshness_reference_date_includes_tickers_outside_watchlists(spark):
    unwatched_price = make_price(2, f"{THU} 10:00:00", ticker="X")
    prices_df = make_prices_df(spark, make_price(1, f"{MON} 10:00:00"), unwatched_price)
    news_df = make_news_df(
        spark, make_article(1, f"{MON}T23:00:00-05:00"), make_article(2, "soon")
    )
    freshness_df = quality.compute_ticker_freshness(
        watchlists(spark, "AAA,NONE"), prices_df, news_df
    )
    assert rows(freshness_df) == [
        ("AAA", MON, TUE, 3, 0),
        ("NONE", None, None, None, None),
    ]


def test_reports_one_violation_per_row_and_failed_rule(spark):
    noon = f"{MON}T12:00:00Z"
    prices_df = make_prices_df(
        spark,
        make_price(1, f"{MON} 10:00:00", high=8.0, volume=0),
        make_price(2, "10:00", NAN, high=7.0),
        make_price(3, f"{MON} 10:00:00", open=0.0, volume=-1),
    )
    articles = (
        make_article(4, noon, 0.05),
        make_article(5, noon, 0.0499),
        make_article(6, None, NAN, "odd"),
    )
    assert values(
        quality.find_rule_violations(prices_df, make_news_df(spark, *articles)),
        "id",
        "rule",
    ) == [
        (2, "bad_time"),
        (2, "high_below_low"),
        (2, "missing_value"),
        (3, "negative_volume"),
        (3, "nonpositive_price"),
        (5, "wrong_label"),
        (6, "bad_time"),
        (6, "unscored"),
    ]


def test_sentiment_by_source_counts_undated_and_unscored_rows(spark):
    news_df = make_news_df(
        spark,
        make_article(1, None, 0.5),
        make_article(2, None, NAN, "Positive", ticker="BBB"),
        (3, "AAA", "h", None, None, None, None, None),
    )
    expected = [("(unknown)", 1, 1, None, 0, 0.0), ("wire", 2, 2, 0.5, 1, 0.5)]
    assert rows(news.aggregate_sentiment_by_source(news_df)) == expected


def test_reports_top_tone_words_and_out_of_vocabulary_words(spark):
    texts = ["Weak, weak sales", "very strong sales", "STRONG quarter up"]
    news_df = make_news_df(
        spark, *(make_article(1, None, headline=text) for text in texts)
    )
    assert rows(vocabulary.get_top_tone_words(news_df, lexicon(spark))) == [
        ("AAA", 1, "strong", 2.0, 2, 2),
        ("AAA", 2, "weak", -2.0, 2, 1),
    ]
    assert rows(vocabulary.unknown_words(news_df, lexicon(spark), 0.5)) == [
        ("sales", 2, 4)
    ]


def test_feed_health_deduplicates_responses_and_counts_rejected_pages_as_neither_empty_nor_full(
    spark,
):
    raw_responses = [make_response(1, *"0123456789")] * 2 + [
        make_response(2),
        make_response(3, *"012345678"),
    ]
    raw_responses += [
        make_response(4, status=429),
        make_response(5, *"0123456789", status=None),
    ]
    parsed_df = responses.parse_responses(
        make_df(spark, schemas.NEWS_RESPONSES, raw_responses)
    )
    assert rows(responses.compute_feed_health(parsed_df)) == [
        (datetime(2025, 6, 1), 5, 2, 1, 1, 1)
    ]


def test_quotes_sessions_and_coverage_use_latest_revision(spark):
    polled_bars = [
        make_bar(
            9, 0, f"{MON} 09:30", close=1.0, volume=10.0, polled_at=f"{MON} 14:31"
        ),
        make_bar(
            2, 0, f"{MON} 09:30", close=11.0, volume=50.0, polled_at=f"{MON} 14:41"
        ),
        make_bar(
            2, 1, f"{MON} 09:35", close=12.0, volume=30.9, polled_at=f"{MON} 14:41"
        ),
        make_bar(
            2, 2, f"{MON} 09:40", close=NAN, volume=20.0, polled_at=f"{MON} 14:41"
        ),
    ]
    bars_df = make_df(spark, schemas.PRICE_BARS, polled_bars * 2)
    assert values(bars.get_latest_bars(bars_df), "poll_id", "close", "volume") == [
        (2, None, 20.0)
    ]
    assert rows(bars.aggregate_session_prices(bars_df)) == [
        ("AAA", MON, 10.0, 12.0, 12.0, 8.0, 100, 0.2, 3)
    ]
    assert rows(bars.compute_poll_coverage(bars_df)) == [
        ("AAA", MON, 3, 2, 0.3, 0.2, -0.9, False)
    ]


def test_latest_features_compute_moving_averages_over_exact_windows(spark):
    price_history = [
        make_price(n, f"2025-01-{n:02} 10:00:00", float(n)) for n in range(1, 21)
    ]
    prices_df = make_prices_df(
        spark, *price_history, make_price(0, f"{MON} 10:00:00", None, ticker="NEW")
    )
    later_news_df = make_news_df(spark, make_article(1, "2025-02-01T00:00:00Z"))
    latest_df = features.compute_latest_features(prices_df, later_news_df)
    expected = [("AAA", date(2025, 1, 20), 17.0, 13.5, 0), ("NEW", MON, None, None, 0)]
    assert (
        values(latest_df, "ticker", "date", "ma_7", "ma_14", "num_articles") == expected
    )


def test_deduplication_keeps_latest_record_and_raw_volume_is_null_on_overflow(spark):
    volumes = [
        (MON, 10, 5),
        (MON, 10, 7),
        (TUE, 10, 2**62 + 5),
        (TUE, 10, 2**62 + 5),
        (TUE, 11, 7),
    ]
    prices = [
        make_price(n, f"{day} {hour}:00:00", volume=v)
        for n, (day, hour, v) in enumerate(volumes)
    ]
    duplicate_news_df = make_news_df(
        spark, *(make_article(n, f"{MON}T12:00:00Z", n / 4) for n in (1, 2))
    )
    features_df = features.build_deduplicated_features(
        make_prices_df(spark, *prices), duplicate_news_df
    )
    volumes = "day_volume", "raw_volume"
    actual = values(
        features_df, *volumes, "avg_sentiment", "num_articles", "raw_articles"
    )
    assert actual == [(7, 12, 0.5, 1, 2), (2**62 + 12, None, 0.0, 0, 0)]


def test_label_is_zero_for_unchanged_close_and_null_for_missing_close(spark):
    closes = zip((MON, WED, THU, FRI, SAT), (1.0, 2.0, 2.0, None, 3.0), strict=True)
    labeled_df = outcomes.add_next_day_label(
        make_daily_df(spark, "day_close double", *(("A", *c) for c in closes))
    )
    assert [label for _, label in values(labeled_df, "date", "label")] == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_inputs_follow_model_feature_order_and_unknown_features_default_to_zero(spark):
    columns_ddl = ", ".join(f"{name} double" for name in features.MODEL_FEATURES)
    df = make_daily_df(
        spark, columns_ddl, ("A", MON, *map(float, range(8))), ("a", MON, *[None] * 8)
    )
    assert rows(model_inputs(df, ["ma_7", "ticker_A", "retired", "num_articles"])) == [
        ("A", MON, [5.0, 1.0, 0.0, 1.0], True, True),
        ("a", MON, [None, 0.0, 0.0, None], False, False),
    ]


@pytest.fixture
def predicted(spark):
    """Return predictions with ``p_up`` at 0.5, at both edges of the 55-60% calibration bin and at 1.0."""
    return with_direction(
        make_daily_df(
            spark,
            "p_up double, label int, day_close double, next_close double",
            ("A", MON, 0.5, 1, 1.0, 2.0),
            ("A", TUE, 0.55, 1, 2.0, 3.0),
            ("A", WED, 0.5999, 0, 3.0, 0.0),
            ("A", THU, 1.0, 0, 4.0, 2.0),
        )
    )


def test_accuracy_treats_fifty_percent_probability_as_down(predicted):
    brier = pytest.approx((0.25 + 0.45**2 + 0.5999**2 + 1) / 4)
    assert rows(outcomes.compute_accuracy_by_ticker(predicted)) == [
        ("A", 4, 1, 2, 0, 1, 0.25, 0.5, brier)
    ]


def test_calibration_bins_include_lower_bound_and_last_bin_includes_upper_bound(
    predicted,
):
    bins = values(
        outcomes.compute_calibration(predicted), "direction", "band", "days", "hit_rate"
    )
    assert bins == [("DOWN", 50, 1, 0.0), ("UP", 55, 2, 0.5), ("UP", 95, 1, 0.0)]


def test_backtest_holds_position_only_after_up_prediction_and_skips_zero_close(
    predicted,
):
    assert rows(outcomes.run_backtest(predicted)) == [
        ("A", MON, 2.0, False, 1.0, 2.0),
        ("A", TUE, 1.5, True, 1.5, 3.0),
        ("A", THU, 0.5, True, 0.75, 1.5),
    ]
