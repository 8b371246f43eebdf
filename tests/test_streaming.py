"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tapetone import schemas
from tapetone.jobs.features import FeatureStore
from tapetone.jobs.upkeep import rescore_history
from tapetone.operators.features import feature_table
from tapetone.operators.news import recent_headlines
from tapetone.plans.sql import load_statement
from tapetone.plans.workspace import Workspace
from tapetone.session import MAX_BROADCAST_BYTES_CONF
from tapetone.sources.landed import Feed
from tapetone.sources.results import read_result
from tapetone.sources.tables import stream_files
from tapetone.streaming import derived, feeds
from tapetone.streaming.triggers import TRIGGER_ONCE, await_all, start_foreach_batch
from tests.builders import (
    make_df,
    write_landing_file,
    read_last_batch,
    make_price,
    make_response,
    values,
    watchlists,
)
from tests.comparing import assert_same_rows, run_sql


def delete_last_commits(checkpoint: Path) -> None:
    """Delete each stream's last commit to simulate a crash after a write and force a batch replay."""
    for commits_dir in checkpoint.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_scheduled_load_runs_on_start_and_picks_up_new_files(spark, store, tmp_path):
    landing_dir = tmp_path / "bars"
    landing_dir.mkdir()

    def write_poll_file(poll_id):
        # Synthetic data: one valid line and one malformed line.
        line = f"{poll_id},AAA,2025-01-06 14:31:00,0,2025-01-06 09:30:00,1,1,1,1,1"
        (tmp_path / "poll.csv").write_text(f"{line}\nno bar")
        (tmp_path / "poll.csv").rename(landing_dir / f"{poll_id}.csv")

    def wait_for_loads(count):
        deadline = time.monotonic() + 120
        while store.prices.bookmark().loads < count:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    write_poll_file(1)
    feed = Feed.of_bars(spark, str(landing_dir), "csv")
    checkpoint = str(tmp_path / "checkpoint")
    watchlists_df = watchlists(spark, "AAA")
    trigger_interval = timedelta(seconds=1)
    query = feeds.stream_prices(
        feed, watchlists_df, store, checkpoint, trigger_interval
    )
    try:
        wait_for_loads(1)
        write_poll_file(2)
        wait_for_loads(2)
    finally:
        query.stop()

    assert values(store.prices.read_with_origin(), "poll_id") == [1, 2]
    assert values(store.quarantine("prices").read(), "raw") == ["no bar", "no bar"]


def test_derived_tables_handle_late_data_and_replays(
    spark, awkward_dir, store, tmp_path
):
    workspace = Workspace(spark, awkward_dir)
    checkpoint = tmp_path / "checkpoint"

    def run_streams():
        await_all(
            *derived.start_derived_streams(
                store, workspace.forest, str(tmp_path), str(checkpoint), TRIGGER_ONCE
            )
        )

    arrives_first = (F.col("timestamp") > "2025-03-15") & (F.col("id") > 0)
    store.news.insert(workspace.news.filter("id > 0"))
    store.prices.insert(workspace.prices.filter(arrives_first))
    run_streams()
    delete_last_commits(checkpoint)
    store.news.insert(workspace.news.filter("id < 0"))
    store.prices.insert(workspace.prices.filter(~arrives_first))
    run_streams()

    statement_by_table = {
        "features": "feature_table",
        "predictions": "predict_next_day",
        "sentiment": "daily_sentiment",
        "headlines": "recent_headlines",
    }
    for table, statement_name in statement_by_table.items():
        expected = run_sql(load_statement(statement_name), awkward_dir)
        assert_same_rows(read_result(spark, f"{tmp_path}/{table}"), expected)

    rescore_history(store.news, workspace.lexicon)
    run_streams()
    news_df = store.news.read()
    assert_same_rows(
        read_result(spark, f"{tmp_path}/features"),
        feature_table(workspace.prices, news_df),
    )
    assert_same_rows(
        read_result(spark, f"{tmp_path}/headlines"), recent_headlines(news_df)
    )


def test_late_row_does_not_revert_prediction_to_earlier_date(
    spark, awkward_dir, store, tmp_path
):
    forest = Workspace(spark, awkward_dir).forest
    feature_store = FeatureStore(spark, f"{tmp_path}/features")
    prediction_table = derived.open_prediction_table(spark, f"{tmp_path}/predictions")

    for days in (range(2, 31), [1]):
        rows = [make_price(day, f"2025-01-{day:02} 10:00:00") for day in days]
        store.prices.insert(make_df(spark, schemas.STOCK_PRICES, rows))
        streams = (store.prices.stream(), store.news.stream())
        checkpoint = f"{tmp_path}/checkpoint"
        tables = feature_store, prediction_table
        await_all(
            derived.stream_predictions(
                *streams, forest, *tables, checkpoint, TRIGGER_ONCE
            )
        )

    assert feature_store.read().count() == 30
    assert values(prediction_table.read(), "date") == [date(2025, 1, 30)]


def test_single_ticker_batch_writes_only_its_rows_and_skips_old_partitions(
    spark, awkward_dir, store, settings, tmp_path
):
    settings({MAX_BROADCAST_BYTES_CONF: 0})
    forest = Workspace(spark, awkward_dir).forest
    feature_store = FeatureStore(spark, f"{tmp_path}/features")
    prediction_table = derived.open_prediction_table(spark, f"{tmp_path}/predictions")

    def process_batch(rows):
        store.prices.insert(make_df(spark, schemas.STOCK_PRICES, rows))
        stream_args = (
            store.prices.stream(),
            store.news.stream(),
            forest,
            feature_store,
            prediction_table,
        )
        await_all(
            derived.stream_predictions(
                *stream_args, f"{tmp_path}/checkpoint", TRIGGER_ONCE
            )
        )

    process_batch(
        [
            make_price(n, f"2025-01-{n // 2:02} 10:00:00", ticker="AB"[n % 2])
            for n in range(2, 60)
        ]
    )
    for file in (tmp_path / "features").glob("version-*/*/month=*/*.parquet"):
        file.write_text("made unreadable for the test")
    process_batch([make_price(0, "2025-02-03 10:00:00", 24.0, ticker="A")])

    assert values(read_last_batch(feature_store.table), "ticker", "ma_14") == [
        ("A", 11.0)
    ]
    assert values(read_last_batch(prediction_table), "ticker", "date") == [
        ("A", date(2025, 2, 3))
    ]


def test_micro_batch_updates_state_only_once(spark, store, tmp_path):
    rows = [make_price(day, f"2025-01-{day:02} 10:00:00") for day in range(1, 21)]
    store.prices.insert(make_df(spark, schemas.STOCK_PRICES, rows))
    streams = store.prices.stream(), store.news.stream()
    feature_store = FeatureStore(spark, f"{tmp_path}/features")

    query = derived.stream_features(
        *streams, feature_store, f"{tmp_path}/checkpoint", TRIGGER_ONCE
    )
    await_all(query)

    assert query.lastProgress.stateOperators[0].numRowsUpdated == len(rows)


def test_articles_are_deduplicated_across_batches_and_restarts(spark, store, tmp_path):
    landing_dir = tmp_path / "responses"
    checkpoint = tmp_path / "checkpoint"
    feed = replace(Feed.of_responses(spark, str(landing_dir)), files_per_batch=1)
    table = feeds.open_article_table(spark, str(tmp_path / "articles"))

    def ingest_responses(*responses):
        for response in responses:
            write_landing_file(landing_dir, schemas.NEWS_RESPONSES, [response])
        quarantine = store.quarantine("news")
        await_all(
            feeds.stream_distinct_articles(
                feed, table, quarantine, str(checkpoint), TRIGGER_ONCE
            )
        )

    ingest_responses(
        make_response(1, "a", "a", "b"), make_response(2, "b", published_at=None)
    )
    delete_last_commits(checkpoint)
    ingest_responses(
        make_response(3, "b", "c", published_at=None), make_response(4, "a")
    )

    assert values(table.read(), "headline") == ["a", "b", "b", "c"]


def test_stream_reads_old_files_but_ignores_uncommitted_loads(spark, store, tmp_path):
    seen_ids = []

    def run_stream():
        def collect_ids(batch_df):
            seen_ids.extend(values(batch_df, "id"))

        await_all(
            start_foreach_batch(
                store.prices.stream(),
                collect_ids,
                f"{tmp_path}/checkpoint",
                TRIGGER_ONCE,
            )
        )

    version_dir = Path(store.prices.path) / store.prices.version()
    write_landing_file(
        version_dir / "_staging-of-a-killed-run" / "load",
        schemas.STOCK_PRICES,
        [make_price(9, "")],
    )
    store.prices.insert(make_df(spark, schemas.STOCK_PRICES, [make_price(1, "")]))
    run_stream()
    store.prices.insert(make_df(spark, schemas.STOCK_PRICES, [make_price(2, "")]))
    for file in max(version_dir.glob("load-*")).iterdir():
        os.utime(file, (1, 1))
    run_stream()

    assert seen_ids == [1, 2]


def test_failed_query_stops_other_queries_and_raises(spark, tmp_path):
    source_dir = write_landing_file(
        tmp_path / "prices", schemas.STOCK_PRICES, [make_price(1, "")]
    )
    stream_df = stream_files(spark, source_dir, schemas.STOCK_PRICES)
    healthy_query = start_foreach_batch(
        stream_df, lambda _: None, f"{tmp_path}/healthy", timedelta(hours=1)
    )
    failing_query = start_foreach_batch(
        stream_df, lambda _: 1 / 0, f"{tmp_path}/broken", timedelta(hours=1)
    )

    with pytest.raises(StreamingQueryException):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive
