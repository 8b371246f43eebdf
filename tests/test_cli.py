"""End-to-end CLI tests, from an empty store to served predictions."""

import pytest

from tapetone.cli import main
from tapetone.plans.sql import load_statement
from tapetone.plans.workspace import Workspace
from tapetone.schemas import PREDICTIONS
from tapetone.sources.results import read_result
from tests.comparing import assert_same_rows, run_sql


def run_cli(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={v}" for name, v in options.items()),
        ]
    )


def test_create_tables_ingest_and_predict_end_to_end(spark, awkward_dir, tmp_path):
    def table_path(name):
        return f"{awkward_dir}/{name}.parquet"

    store_path = tmp_path / "store"
    output_path = tmp_path / "predictions"
    history_options = {
        "price_history": table_path("stock_prices"),
        "news_history": table_path("news_sentiment"),
    }
    run_cli("create-tables", "--copy", store=store_path, **history_options)
    run_cli(
        "load-prices",
        store=store_path,
        bars=table_path("price_bars"),
        watchlists=table_path("watchlists"),
    )
    run_cli(
        "keep-loading",
        "--once",
        store=store_path,
        bars=table_path("price_bars"),
        responses=table_path("news_responses"),
        watchlists=table_path("watchlists"),
        lexicon=table_path("lexicon"),
        checkpoint=tmp_path / "checkpoint",
    )
    run_cli("create-tables", "--copy", store=store_path, **history_options)
    run_cli("refresh-features", store=store_path, output=tmp_path / "features")

    expected_df = run_sql(load_statement("feeds_to_predictions"), awkward_dir)
    for feature_options in ({}, {"features": tmp_path / "features"}):
        run_cli(
            "predict-next-day",
            store=store_path,
            model=awkward_dir,
            output=output_path,
            **feature_options,
        )
        assert_same_rows(
            read_result(spark, str(output_path)), expected_df.select(PREDICTIONS.names)
        )


def test_ticker_options_filter_output(spark, awkward_dir, tmp_path):
    store_path = (
        Workspace(spark, awkward_dir).store("stock_prices", "news_sentiment").location
    )
    ticker_args = "--tickers", " HOT", "NEWS-ONLY", " HOT"
    run_cli(
        "export-pages",
        *ticker_args,
        store=store_path,
        model=awkward_dir,
        output=tmp_path,
    )
    run_cli(
        "ticker-history", store=store_path, ticker="hot", output=tmp_path / "history"
    )

    def read_tickers(table_name):
        return {
            row.ticker
            for row in read_result(spark, f"{tmp_path}/{table_name}").collect()
        }

    assert (
        read_tickers("snapshot")
        == read_tickers("headlines")
        == read_tickers("price_series")
        == {" HOT"}
    )
    assert (read_tickers("without_prices"), read_tickers("history")) == (
        {"NEWS-ONLY"},
        {"hot"},
    )


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        run_cli("load-prices", store="somewhere", bars="elsewhere")
    assert "--watchlists" in capsys.readouterr().err
