"""Tests for batch job side effects: reports, failure recovery and idempotent reruns."""

import json
import shutil
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from tapetone import schemas
from tapetone.jobs import backfill, ingest, predict, upkeep
from tapetone.jobs.features import FeatureStore, refresh_features
from tapetone.jobs.report import publish_period_report
from tapetone.operators.features import feature_table, get_latest_rows
from tapetone.plans.prediction import serve_stored_features
from tapetone.plans.workspace import Workspace
from tapetone.sources.folders import HadoopPath
from tapetone.sources.keyed import KeyedTable
from tapetone.sources.results import read_result, replace_table
from tests.builders import (
    NAN,
    make_article,
    make_bar,
    track_computed_rows,
    make_df,
    write_landing_file,
    read_last_batch,
    lexicon,
    make_price,
    make_response,
    values,
    watchlists,
)
from tests.comparing import assert_same_rows


def load_polls(spark, store, *bars):
    bars_df = make_df(spark, schemas.PRICE_BARS, list(bars))
    return ingest.load_polls(bars_df, watchlists(spark, "AAA,BBB", "IDLE"), store)


def load_responses(spark, store, *responses, keep_repeats=True):
    responses_df = make_df(spark, schemas.NEWS_RESPONSES, list(responses))
    watchlists_df = watchlists(spark, "AAA,BBB", "IDLE")
    return ingest.load_responses(
        responses_df, watchlists_df, lexicon(spark), store, keep_repeats
    )


def read_report(spark, store, name):
    report_df = read_result(spark, store.report_path(name))
    return values(report_df, *report_df.columns)


def test_deduplicated_news_load_is_idempotent(spark, store):
    responses = [
        make_response(id, "strong", "Strong", published_at=None) for id in (2, 1)
    ]
    inserted_df = load_responses(spark, store, *responses, keep_repeats=False)
    assert values(inserted_df, "response_id", "headline") == [
        (1, "Strong"),
        (1, "strong"),
    ]
    assert load_responses(spark, store, *responses, keep_repeats=False).isEmpty()


def test_untitled_article_counts_toward_page_size(spark, store):
    corpus = [
        (id, None, title, "about ($aaa)", None, "de", f"2025-01-0{id}T12:00:00Z")
        for id, title in enumerate(["oldest", "strong", ""], start=1)
    ]
    start = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    articles_df = make_df(spark, schemas.NEWS_ARTICLES, corpus)
    watchlists_df = watchlists(spark, "AAA")

    inserted_df = ingest.search_and_store_news(
        articles_df, watchlists_df, lexicon(spark), store, "de", 2
    )
    (inserted_row,) = inserted_df.collect()

    assert inserted_row.headline == "strong"
    assert (
        0
        <= (datetime.fromisoformat(inserted_row.fetched_at) - start).total_seconds()
        < 600
    )
    assert read_report(spark, store, "search_counts") == [("AAA", 2, 1)]


def build_feature_history(spark, store, path):
    """Build a feature store for two tickers, covering days 2-28 of January through March."""
    history = [
        make_price(
            id_offset + 31 * month + day,
            f"2025-0{month}-{day:02} 10:00:00",
            10.0 + day,
            ticker=ticker,
        )
        for id_offset, ticker in [(0, "AAA"), (1000, "BBB")]
        for month in (1, 2, 3)
        for day in range(2, 29)
    ]
    store.prices.insert(make_df(spark, schemas.STOCK_PRICES, history))
    feature_store = FeatureStore(spark, str(path))
    refresh_features(store, feature_store)
    return feature_store


def test_refresh_skips_old_raw_files_and_writes_only_changed_rows(
    spark, store, tmp_path
):
    feature_store = build_feature_history(spark, store, tmp_path / "features")
    old_files = list(Path(store.location).rglob("*.parquet"))
    new_prices = [
        make_price(-1, "2025-01-05 11:00:00", 99.0),
        make_price(-2, "2025-03-31 10:00:00", ticker="BBB"),
    ]
    store.prices.insert(make_df(spark, schemas.STOCK_PRICES, new_prices))
    late_news = [make_article(1, "2025-02-10T12:00:00Z", ticker="BBB")]
    store.news.insert(make_df(spark, schemas.NEWS_SENTIMENT, late_news))
    expected = feature_table(store.prices.read(), store.news.read()).toArrow()
    for file in old_files:
        file.write_text("made unreadable for the test")

    refresh_features(store, feature_store)

    assert_same_rows(feature_store.read(), expected)
    rolling_window_keys = [("AAA", date(2025, 1, day)) for day in range(5, 19)]
    single_day_keys = [("BBB", date(2025, 2, 10)), ("BBB", date(2025, 3, 31))]
    assert (
        values(read_last_batch(feature_store.table), "ticker", "date")
        == rolling_window_keys + single_day_keys
    )


@pytest.mark.parametrize("failing", ["table", "totals"])
def test_refresh_retry_after_partial_failure_does_not_double_count(
    spark, store, tmp_path, monkeypatch, failing
):
    feature_store = build_feature_history(spark, store, tmp_path / "features")
    upsert = KeyedTable.upsert
    new_prices = [
        make_price(-day, f"2025-03-{day} 11:00:00", 99.0) for day in (28, 29, 30)
    ]
    store.prices.insert(make_df(spark, schemas.STOCK_PRICES, new_prices))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        failing_table = getattr(feature_store, failing)
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda table, *args: (
                1 / 0 if table is failing_table else upsert(table, *args)
            ),
        )
        refresh_features(store, feature_store)

    refresh_features(store, feature_store)

    expected_df = feature_table(store.prices.read(), store.news.read())
    assert_same_rows(feature_store.read(), expected_df)
    assert_same_rows(feature_store.latest(), get_latest_rows(expected_df))


def test_backfill_reports_inserted_rows_and_is_idempotent(spark, store, tmp_path):
    feature_store = build_feature_history(spark, store, tmp_path / "features")
    titles = ["strong", "strong", "", *(f"story {n}" for n in range(11))]
    published_at = "2025-02-10T12:00:00Z"
    archive = [
        (n, None, title, "aaa", None, "en", published_at)
        for n, title in enumerate(titles)
    ]
    inputs = (
        make_df(spark, schemas.NEWS_ARTICLES, archive),
        watchlists(spark, "AAA"),
        lexicon(spark),
    )

    for expected_changes, inserted_count in (
        ([(date(2025, 2, 10), 12, True)], 12),
        ([], 0),
    ):
        daily_df = backfill.backfill_news_history(*inputs, store, feature_store)
        changed_df = daily_df.filter("added_articles > 0 OR newly_trainable")
        assert (
            values(changed_df, "date", "added_articles", "newly_trainable")
            == expected_changes
        )
        assert read_report(spark, store, "backfill_counts") == [
            ("AAA", 14, inserted_count)
        ]


def test_refresh_picks_up_late_arriving_and_rescored_rows(spark, store, tmp_path):
    feature_store = build_feature_history(spark, store, tmp_path / "features")

    load_polls(spark, store, make_bar(1, 0, "2025-01-01 10:00", close=99.0))
    load_responses(
        spark, store, make_response(1, "weak", published_at="2025-01-02T23:30:00-05:00")
    )
    load_responses(
        spark, store, make_response(2, "weak", published_at="1970-01-01T00:00:00Z")
    )
    refresh_features(store, feature_store)

    assert_same_rows(
        feature_store.read(), feature_table(store.prices.read(), store.news.read())
    )
    files_before = sorted(feature_store.read().inputFiles())
    refresh_features(store, feature_store)
    assert sorted(feature_store.read().inputFiles()) == files_before

    upkeep.rescore_history(store.news, lexicon(spark, {"weak": 1.0}))
    refresh_features(store, feature_store)
    assert values(feature_store.read().filter("num_articles > 0"), "avg_sentiment") == [
        0.25
    ]


def test_rescoring_updates_only_score_columns_and_is_idempotent(spark, store):
    articles = [
        make_article(7, None, NAN, None, headline="weak"),
        make_article(3, "x", 0.9, headline="flat"),
    ]
    original_df = make_df(spark, schemas.NEWS_SENTIMENT, articles)
    store.news.insert(original_df)
    score_columns = ["sentiment_score", "sentiment_label"]

    upkeep.rescore_history(store.news, lexicon(spark))
    rerun_report_df = upkeep.rescore_history(store.news, lexicon(spark))

    assert values(store.news.read(), "id", *score_columns) == [
        (3, 0, "neutral"),
        (7, -0.4588, "negative"),
    ]
    assert_same_rows(
        store.news.read().drop(*score_columns), original_df.drop(*score_columns)
    )
    assert values(rerun_report_df, "mean_change") == [0, 0]


def test_loaded_responses_are_still_skipped_after_rescoring(spark, store):
    load_responses(spark, store, make_response(1, "strong"))
    upkeep.rescore_history(store.news, lexicon(spark))
    assert load_responses(spark, store, make_response(1, "strong")).isEmpty()


def test_compaction_preserves_values_and_rerun_replaces_partitions(spark, tmp_path):
    news_df = make_df(
        spark,
        schemas.NEWS_SENTIMENT,
        [make_article(1, "2025-01-05T23:30:00-05:00", NAN)],
    )
    old_prices_df = make_df(
        spark, schemas.STOCK_PRICES, [make_price(1, "2024-12-31 10:00:00")]
    )
    prices = [make_price(1, "2025-01-06 10:00:00", NAN), make_price(2, "")]
    prices_df = make_df(spark, schemas.STOCK_PRICES, prices)

    upkeep.compact_by_day(old_prices_df, news_df, str(tmp_path))
    upkeep.compact_by_day(prices_df, news_df, str(tmp_path))

    def list_partitions(table_name):
        return HadoopPath(spark, str(tmp_path / table_name)).newest().names("day=*")

    assert list_partitions("stock_prices") == ["day=2025-01-06", "day=undated"]
    assert list_partitions("news_sentiment") == ["day=2025-01-06"]
    compacted_df = read_result(spark, str(tmp_path / "stock_prices"))
    assert_same_rows(compacted_df.drop("day"), prices_df)
    assert values(compacted_df.filter("day = 'undated'"), "id") == [2]


def test_bar_upsert_is_idempotent(spark, store, tmp_path):
    existing_prices = [
        make_price(1, "2025-01-06 09:30:00"),
        make_price(2, "2025-01-06 09:35:00"),
        make_price(3, "NaT"),
    ]
    incoming_bars = [
        make_bar(1, 0, "2025-01-06 09:35", close=None),
        make_bar(2, 0, "2025-01-06 09:35", volume=None),
    ]
    history = upkeep.bar_history_table(spark, str(tmp_path / "bars"))
    quarantine = store.quarantine("bars")
    upkeep.initialize_bar_history(
        make_df(spark, schemas.STOCK_PRICES, existing_prices), history, quarantine
    )

    for _ in range(2):
        upkeep.upsert_bar_history(
            make_df(spark, schemas.PRICE_BARS, incoming_bars), history, quarantine
        )
        assert values(history.read(), "action", "close") == [
            ("kept", 10.0),
            ("updated", None),
        ]
        assert values(quarantine.read(), "reason") == ["bad_time", "bad_volume"]


def test_bar_upsert_reads_feed_once(spark, store, tmp_path):
    incoming_bars = [
        make_bar(1, 0, "2025-01-06 09:35"),
        make_bar(2, 0, "2025-01-06 09:35", volume=NAN),
    ]
    bars_df, row_counter = track_computed_rows(
        make_df(spark, schemas.PRICE_BARS, incoming_bars)
    )
    history = upkeep.bar_history_table(spark, str(tmp_path / "bars"))
    upkeep.upsert_bar_history(bars_df, history, store.quarantine("bars"))
    assert row_counter.value == len(incoming_bars)


def test_bar_upsert_handles_duplicate_invalid_and_null_key_bars(spark, store, tmp_path):
    timestamp = "2025-01-06 09:35:00"
    invalid_bars = [
        make_bar(poll_id, 0, timestamp, volume=volume)
        for poll_id, volume in [(1, NAN), (4, 1e30)]
    ]
    valid_bars = [
        make_bar(2, 0, timestamp, close=2.0),
        make_bar(3, 0, timestamp, close=NAN, volume=7.9),
    ]
    null_key_bars = [
        make_bar(5, 0, timestamp, close=5.0, ticker=None),
        make_bar(6, 0, timestamp, volume=None, ticker=None),
    ]
    existing_prices = [
        make_price(1, timestamp),
        make_price(1, timestamp),
        make_price(2, timestamp, ticker=None),
    ]
    history = upkeep.bar_history_table(spark, str(tmp_path))
    quarantine = store.quarantine("bars")
    upkeep.initialize_bar_history(
        make_df(spark, schemas.STOCK_PRICES, existing_prices), history, quarantine
    )

    for incoming_bars in ((invalid_bars + valid_bars + null_key_bars) * 2, []):
        upkeep.upsert_bar_history(
            make_df(spark, schemas.PRICE_BARS, incoming_bars), history, quarantine
        )
        merged_rows = values(history.read(), "ticker", "close", "volume", "action")
        assert merged_rows == [
            (None, 5.0, 100, "inserted"),
            ("AAA", None, 7, "updated"),
        ]
        assert values(quarantine.read(), "record_id") == [1, 4, 6]


def test_pipeline_cycle_is_idempotent(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    store = workspace.store("stock_prices", "news_sentiment")
    inputs = (
        workspace.price_feed,
        workspace.news_feed,
        workspace.watchlists,
        workspace.lexicon,
        workspace.forest,
    )

    def run_cycle():
        predictions = predict.run_pipeline_cycle(
            *inputs, store, workspace.output("cycle")
        ).toArrow()
        return predictions, [table.read().count() for table in store.tables.values()]

    (first_predictions, first_counts), (second_predictions, second_counts) = (
        run_cycle(),
        run_cycle(),
    )
    assert second_counts == first_counts
    assert_same_rows(second_predictions, first_predictions)


def test_serving_stored_features_replaces_every_output(spark, awkward_dir, tmp_path):
    workspace = Workspace(spark, awkward_dir)
    output_dir = str(tmp_path / "served")
    feature_store = FeatureStore(spark, str(tmp_path / "features"))
    refresh_features(workspace.store("stock_prices", "news_sentiment"), feature_store)

    outputs_from_raw = predict.refresh_serving_tables(
        workspace.features, workspace.news, workspace.forest, output_dir
    )
    predict.refresh_serving_tables(
        feature_store.read().filter("ticker = 'HOT'"),
        workspace.news,
        workspace.forest,
        output_dir,
    )

    assert len(outputs_from_raw) == 6
    assert outputs_from_raw["headlines"].columns == schemas.RECENT_HEADLINES.names
    for name, df in outputs_from_raw.items():
        assert_same_rows(
            read_result(spark, f"{output_dir}/{name}"), df.filter("ticker = 'HOT'")
        )
    for name in ("price_series", "sentiment_series"):
        assert_same_rows(
            outputs_from_raw[name],
            workspace.features.select(*outputs_from_raw[name].columns),
        )


def test_serving_reads_features_once_for_all_outputs(spark, awkward_dir, tmp_path):
    workspace = Workspace(spark, awkward_dir)
    stored_df = replace_table(workspace.features, str(tmp_path / "features"))
    features_df, row_counter = track_computed_rows(stored_df)

    outputs = predict.refresh_serving_tables(
        features_df, workspace.news, workspace.forest, str(tmp_path)
    )

    assert row_counter.value == stored_df.count()
    assert_same_rows(outputs["predictions"], get_latest_rows(outputs["history"]))


def test_served_rows_have_no_join_duplicates_or_null_tickers(
    spark, awkward_dir, tmp_path
):
    tables_dir = tmp_path / "tables"
    shutil.copytree(
        awkward_dir, tables_dir, ignore=shutil.ignore_patterns("stock_prices.*")
    )
    prices = [
        make_price(1, "2025-01-06 10:00:00", 11.0, ticker=ticker)
        for ticker in (None, "ODD", "ODD")
    ]
    write_landing_file(
        tables_dir / "stock_prices.parquet", schemas.STOCK_PRICES, prices
    )

    served_df = serve_stored_features(spark, str(tables_dir))

    edge_case_df = served_df.filter("ticker IS NULL OR ticker = 'ODD'")
    assert values(edge_case_df, "ticker", "day_close", "p_up", "is_latest") == [
        ("ODD", 11.0, None, True)
    ]
    history_path, predictions_path = sorted(
        {file.rpartition("/version-")[0] for file in served_df.inputFiles()}
    )
    for path in (history_path, predictions_path):
        assert read_result(spark, path).columns == schemas.PREDICTIONS.names
        assert read_result(spark, path).filter("ticker IS NULL").count() == 1


def test_latest_period_report_is_queryable_by_name_in_sql(spark, awkward_dir, tmp_path):
    forest = Workspace(spark, awkward_dir).forest
    news_df = make_df(
        spark, schemas.NEWS_SENTIMENT, [make_article(1, "2025-02-02T12:00:00Z")]
    )
    bars = [
        make_price(1, "2025-01-30 10:00:00", 11.0, open=None),
        make_price(2, "2025-01-31 10:00:00", NAN),
    ]
    for rows in (bars[:1], bars):
        prices_df = make_df(spark, schemas.STOCK_PRICES, rows)
        publish_period_report(prices_df, news_df, forest, str(tmp_path), "by_period")

    report_columns = (
        "period",
        "period_start",
        "trading_days",
        "period_volume",
        "period_return",
    )
    assert values(
        spark.sql("SELECT * FROM by_period"), *report_columns, "avg_sentiment"
    ) == [
        ("month", date(2025, 1, 1), 2, 200, 0.1, None),
        ("month", date(2025, 2, 1), 0, 0, None, 0.5),
        ("week", date(2025, 1, 27), 2, 200, 0.1, 0.5),
    ]
