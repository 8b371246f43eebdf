"""Tests for append-only tables, keyed result tables and the SQL database."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tapetone.jobs.setup import create_tables
from tapetone.schemas import DAILY_SENTIMENT, NEWS_SENTIMENT, STOCK_PRICES
from tapetone.sources.folders import HadoopPath
from tapetone.sources.keyed import open_monthly_table
from tapetone.sources.results import (
    read_result,
    replace_table,
    list_superseded_versions,
)
from tapetone.sources.stored import ConstraintError, Store, AppendOnlyTable
from tests.builders import (
    make_df,
    write_landing_file,
    read_last_batch,
    make_price,
    values,
)

NOON = "2025-01-06 12:00:00"


def prices(spark, *rows):
    return make_df(spark, STOCK_PRICES, list(rows))


def get_data_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def failing(df, column):
    return df.repartition(2).withColumn(
        column, F.raise_error("a task failed").cast("long")
    )


@pytest.mark.parametrize(
    "refused",
    [
        [make_price(2, NOON), make_price(2, NOON)],
        [make_price(1, NOON)],
        [make_price(None, NOON)],
        [make_price(2, NOON), make_price(3, None)],
        [make_price(2, NOON, ticker=None)],
    ],
)
def test_constraint_violation_writes_nothing(spark, store, refused):
    store.prices.insert(prices(spark, make_price(1, NOON)))
    mtimes_before = get_data_file_mtimes(store.location)
    with pytest.raises(ConstraintError):
        store.prices.insert(prices(spark, *refused))
    assert get_data_file_mtimes(store.location) == mtimes_before
    assert values(store.prices.read(), "id") == [1]


def test_generated_ids_follow_sort_order_across_tasks_and_loads(spark, store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store.prices.insert(
        prices(spark, make_price(900, NOON, volume=0), make_price(5, NOON, volume=-1))
    )
    for volumes in (range(200, 0, -1), range(201, 400)):
        df = prices(
            spark, *(make_price(None, NOON, volume=volume) for volume in volumes)
        )
        store.prices.append(df, order_by=["volume"])
    stored_rows = values(store.prices.read(), "id", "volume")
    assert [volume for _, volume in stored_rows] == list(range(-1, 400))
    assert [row_id for row_id, _ in stored_rows] == [5, *range(900, 1300)]


def test_only_overlapping_loads_are_scanned_and_empty_append_adds_no_load(spark, store):
    def make_polls_df(*ids):
        df = prices(spark, *(make_price(row_id, NOON) for row_id in ids))
        return df.withColumn("poll_id", F.col("id"))

    for first_id in (0, 10, 20, 30, 40, 13):
        store.prices.append(make_polls_df(first_id, first_id + 2), ["poll_id"])

    def get_scanned_loads(*ids):
        files = store.prices.not_yet_loaded(
            make_polls_df(*ids), ["poll_id"]
        ).inputFiles()
        return {Path(file).parent.name for file in files}

    assert get_scanned_loads(50, 51) == set()
    assert get_scanned_loads(12, 13) == {"load-0000002", "load-0000006"}
    assert values(
        store.prices.not_yet_loaded(make_polls_df(11, 12, 42), ["poll_id"]), "poll_id"
    ) == [11]
    assert store.prices.append(make_polls_df(), ["poll_id"]).isEmpty()
    assert store.prices.bookmark().loads == 6


def test_append_writes_each_row_exactly_once_when_tasks_retry(spark, store):
    @F.pandas_udf("long")
    def fail_first_attempt(volume):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return volume

    df = prices(
        spark, *(make_price(None, NOON, volume=volume) for volume in range(100))
    )
    store.prices.append(
        df.withColumn("volume", fail_first_attempt("volume")), ["volume"]
    )
    assert values(store.prices.read(), "volume") == list(range(100))
    assert len(set(values(store.prices.read(), "id"))) == 100


def test_external_history_is_read_in_place_and_never_modified(spark, tmp_path):
    history_dir = write_landing_file(
        tmp_path / "history", STOCK_PRICES, [make_price(41, NOON)]
    )
    mtimes_before = get_data_file_mtimes(history_dir)
    store = Store(spark, str(tmp_path / "store"))
    create_tables(store, price_history=history_dir)
    create_tables(store)

    store.prices.append(prices(spark, make_price(None, NOON)), order_by=["timestamp"])
    store.prices.rewrite(lambda df: df.withColumn("volume", F.lit(7)))
    store.prices.append(prices(spark, make_price(None, NOON)), order_by=["timestamp"])

    assert values(store.prices.read(), "id", "volume") == [(41, 7), (42, 7), (43, 100)]
    assert get_data_file_mtimes(history_dir) == mtimes_before


def test_failed_rewrite_leaves_table_intact(spark, store):
    store.prices.insert(prices(spark, make_price(1, NOON)))
    with pytest.raises(Exception, match="a task failed"):
        store.prices.rewrite(lambda df: failing(df, "volume"))
    assert values(store.prices.read(), "id", "volume") == [(1, 100)]


def test_rewrite_does_not_drop_concurrent_insert(spark, store):
    def insert_during_rewrite(df):
        store.prices.insert(prices(spark, make_price(1, NOON)))
        return df

    with pytest.raises(RuntimeError, match="run it again"):
        store.prices.rewrite(insert_during_rewrite)
    assert values(store.prices.read(), "id") == [1]


def test_insert_fails_if_version_is_replaced_concurrently(spark, store, monkeypatch):
    monkeypatch.setattr(AppendOnlyTable, "version", lambda _: "version-0000002")
    with pytest.raises(RuntimeError, match="run it again"):
        store.prices.insert(prices(spark, make_price(1, NOON)))
    assert store.prices.read().isEmpty()


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    table_dir = HadoopPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError), table_dir.publishing() as slow_staging_dir:
        (slow_staging_dir / "writer.json").write_json("slow")
        with table_dir.publishing() as fast_staging_dir:
            (fast_staging_dir / "writer.json").write_json("fast")
    assert table_dir.names("*") == ["version-0000001"]
    assert (table_dir.newest() / "writer.json").read_json() == "fast"


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).prices.read()


def make_daily_sentiment_df(spark, *rows):
    records = [
        ("A", date(2025, month, day), 0.0, count, 0.0) for month, day, count in rows
    ]
    return make_df(spark, DAILY_SENTIMENT, records)


def test_replace_table_preserves_existing_files_and_reader_snapshots(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("keep me")
    first_version_df = replace_table(spark.range(1), str(tmp_path))
    replace_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="a task failed"):
        replace_table(failing(spark.range(3), "id"), str(tmp_path))

    assert values(read_result(spark, str(tmp_path)), "id") == [0, 1]
    assert values(first_version_df, "id") == [0]
    assert (tmp_path / "unrelated.txt").exists()
    assert list_superseded_versions(spark, str(tmp_path)) == [
        f"{tmp_path}/version-0000001"
    ]


def test_upsert_is_atomic_and_writes_only_its_rows(spark, tmp_path):
    table = open_monthly_table(spark, str(tmp_path), DAILY_SENTIMENT)
    table.upsert(make_daily_sentiment_df(spark, (1, 6, 1), (2, 3, 2), (2, 4, 3)))

    with pytest.raises(Exception, match="a task failed"):
        table.upsert(failing(make_daily_sentiment_df(spark, (2, 3, 0)), "num_articles"))
    assert values(table.read(), "num_articles") == [1, 2, 3]

    table.upsert(make_daily_sentiment_df(spark, (2, 4, 30), (3, 3, 40)))
    assert values(table.read(), "num_articles") == [1, 2, 30, 40]
    key_df = make_daily_sentiment_df(spark, (2, 4, 0)).select("ticker", "date")
    assert values(table.read_matching(key_df), "num_articles") == [30]
    assert values(read_last_batch(table), "num_articles") == [30, 40]


def test_reads_use_window_only_when_multiple_batches_need_ranking(spark, tmp_path):
    def has_window(df):
        return "Window" in df._jdf.queryExecution().optimizedPlan().toString()

    table = open_monthly_table(spark, str(tmp_path), DAILY_SENTIMENT)
    key_df = make_daily_sentiment_df(spark, (1, 6, 0)).select("ticker", "date")
    window_usage = []
    for count in (1, 2, 3):
        table.upsert(make_daily_sentiment_df(spark, (1, 6, count)))
        window_usage.append(
            (has_window(table.read()), has_window(table.read_matching(key_df)))
        )
    assert window_usage == [(False, False), (False, True), (True, True)]


def test_null_and_duplicate_keys_read_consistently_for_any_batch_count(spark, tmp_path):
    table = open_monthly_table(spark, str(tmp_path), DAILY_SENTIMENT)
    for count in (1, 2, 3):
        records = [
            (ticker, date(2025, 1, 6), 0.0, count, 0.0) for ticker in (None, "A", "A")
        ]
        df = make_df(spark, DAILY_SENTIMENT, records)
        table.upsert(df)
        for result_df in (
            table.read(),
            table.read_matching(df.select("ticker", "date")),
        ):
            assert values(result_df, *DAILY_SENTIMENT.names) == records


def test_replace_table_does_not_commit_when_rows_are_missing(spark, tmp_path):
    with pytest.raises(RuntimeError, match="1 of 2 rows"):
        replace_table(
            make_daily_sentiment_df(spark, (1, 6, 1)), str(tmp_path), expected_rows=2
        )
    assert not get_data_file_mtimes(tmp_path)


def test_compaction_creates_new_version_and_preserves_metadata(spark, tmp_path):
    table = replace(
        open_monthly_table(spark, str(tmp_path), DAILY_SENTIMENT), fold_after=2
    )
    for count in (1, 2, 3):
        table.upsert(
            make_daily_sentiment_df(spark, (1, 6, count), (2, count, 99)),
            {"count": count},
        )

    assert list_superseded_versions(spark, table.path) == [
        f"{tmp_path}/version-0000001"
    ]
    assert values(read_last_batch(table), "num_articles") == [3, 99, 99, 99]
    assert table.notes() == {"count": 3}
