"""Load stock prices and news, derive daily features and predict each ticker's next-day direction.

Each command is a function whose keyword-only parameters become its command-line options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapetone import schemas
from tapetone.jobs import backfill, ingest, predict, report, setup, train, upkeep
from tapetone.jobs import features as feature_jobs
from tapetone.models.forest import ForestSettings
from tapetone.models.saved_forest import SavedForest
from tapetone.operators import dashboard
from tapetone.operators.features import (
    feature_table,
    compute_latest_features,
    get_latest_rows,
)
from tapetone.operators.responses import PAGE_SIZE
from tapetone.operators.search import DEFAULT_LANGUAGE
from tapetone.plans import discover_queries
from tapetone.session import build_session
from tapetone.sources.database import Database
from tapetone.sources.landed import FILE_FORMATS, Feed
from tapetone.sources.results import (
    read_result,
    replace_table,
    list_superseded_versions,
)
from tapetone.sources.stored import Store
from tapetone.sources.tables import read_table, create_literal_df
from tapetone.streaming import derived, feeds, triggers

_MINUTE = timedelta(minutes=1)

_HELP = {
    "bars": "landing folder of the price feed",
    "bars_format": "file format of the price feed",
    "checkpoint": "folder in which streams keep their progress",
    "copy": "copy and check the history instead of reading it where it lies",
    "corpus": "Parquet table of raw articles",
    "data": "folder with one <table>.parquet for each input table",
    "depth": "greatest depth of a tree",
    "features": "feature table that refresh-features maintains",
    "language": "language code of the articles to search",
    "lexicon": "Parquet table of tone words, boosters and negators",
    "max_rows": "most labelled rows to fit on, or 0 for all",
    "model": "folder of the model",
    "name": "the query to run",
    "news_history": "Parquet table of earlier news",
    "news_minutes": "minutes between news loads",
    "once": "process what has landed, then stop",
    "output": "where to write the result",
    "page_size": "articles to keep for each ticker",
    "price_history": "Parquet table of earlier prices",
    "price_minutes": "minutes between price loads",
    "refresh_minutes": "minutes between refreshes",
    "responses": "landing folder of the news feed",
    "responses_format": "file format of the news feed",
    "skip_repeats": "store no article that the table holds already",
    "store": "location of the stored tables",
    "table": "location of a result table",
    "ticker": "the ticker to show",
    "tickers": "the tickers to show",
    "trees": "number of trees",
    "url": "JDBC address of the database",
    "view": "name under which SQL finds the report",
    "watchlists": "Parquet table of comma-separated ticker settings",
}
_CHOICES = {
    "bars_format": FILE_FORMATS,
    "responses_format": FILE_FORMATS,
    "name": discover_queries(),
}

_COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand."""
    _COMMANDS.append(function)
    return function


@command
def create_tables(spark, *, store, price_history=None, news_history=None, copy=False):
    """Create the stored tables if they do not exist, optionally seeded with historical data."""
    setup.create_tables(Store(spark, store), price_history, news_history, copy)


@command
def import_database(spark, *, store, url):
    """Import prices and news from a SQL database into an empty store."""
    setup.import_database(Database(spark, url), Store(spark, store))


@command
def export_database(spark, *, store, url):
    """Export all stored prices and news to a SQL database whose tables are missing or empty."""
    setup.export_database(Database(spark, url), Store(spark, store))


@command
def load_prices(spark, *, store, bars, watchlists, bars_format="parquet"):
    """Ingest the last bar of each new poll in the landing directory."""
    feed = Feed.of_bars(spark, bars, bars_format)
    ingest.ingest_prices(feed, _read_watchlists(spark, watchlists), Store(spark, store))


@command
def load_news(
    spark,
    *,
    store,
    responses,
    watchlists,
    lexicon,
    responses_format="parquet",
    skip_repeats=False,
):
    """Score and store the headlines of each new response in the landing directory."""
    ingest.ingest_news(
        Feed.of_responses(spark, responses, responses_format),
        _read_watchlists(spark, watchlists),
        _read_lexicon(spark, lexicon),
        Store(spark, store),
        keep_repeats=not skip_repeats,
    )


@command
def search_news(
    spark,
    *,
    store,
    corpus,
    watchlists,
    lexicon,
    language=DEFAULT_LANGUAGE,
    page_size=PAGE_SIZE,
):
    """Search a corpus for each watchlist ticker's latest articles, then score and store them."""
    ingest.search_and_store_news(
        read_table(spark, corpus, schemas.NEWS_ARTICLES),
        _read_watchlists(spark, watchlists),
        _read_lexicon(spark, lexicon),
        Store(spark, store),
        language,
        page_size,
    )


@command
def keep_loading(
    spark,
    *,
    store,
    bars,
    responses,
    watchlists,
    lexicon,
    checkpoint,
    bars_format="parquet",
    responses_format="parquet",
    price_minutes=triggers.PRICE_INTERVAL / _MINUTE,
    news_minutes=triggers.NEWS_INTERVAL / _MINUTE,
    once=False,
):
    """Ingest both feeds as streams, at startup and then at their trigger intervals."""
    streams = feeds.start_ingest(
        Feed.of_bars(spark, bars, bars_format),
        Feed.of_responses(spark, responses, responses_format),
        _read_watchlists(spark, watchlists),
        _read_lexicon(spark, lexicon),
        Store(spark, store),
        checkpoint,
        _trigger_interval(price_minutes, once),
        _trigger_interval(news_minutes, once),
    )
    triggers.await_all(*streams)


@command
def refresh_features(spark, *, store, output):
    """Build the feature table, or update it incrementally with any unprocessed loads."""
    feature_jobs.refresh_features(
        Store(spark, store), feature_jobs.FeatureStore(spark, output)
    )


@command
def backfill_news(spark, *, store, corpus, watchlists, lexicon, features, output):
    """Backfill new articles from a corpus, refresh the features and write a per-day summary."""
    backfill_summary = backfill.backfill_news_history(
        read_table(spark, corpus, schemas.NEWS_ARTICLES),
        _read_watchlists(spark, watchlists),
        _read_lexicon(spark, lexicon),
        Store(spark, store),
        feature_jobs.FeatureStore(spark, features),
    )
    replace_table(backfill_summary, output)


@command
def predict_next_day(spark, *, store, model, output, features=None):
    """Write each ticker's next-day prediction, using stored features if given, else raw rows."""
    if features:
        latest_features = get_latest_rows(read_result(spark, features))
    else:
        latest_features = compute_latest_features(*_read_stored_tables(spark, store))
    predict.write_predictions(latest_features, SavedForest.load(spark, model), output)


@command
def score_history(spark, *, store, model, output, features=None):
    """Write predictions for every ticker and day, using stored features if given, else raw rows."""
    features_df = _load_features(spark, store, features)
    predict.write_predictions(features_df, SavedForest.load(spark, model), output)


@command
def refresh_dashboard(spark, *, store, model, output, features=None):
    """Write the dashboard's snapshot, chart series and headline table."""
    features_df = _load_features(spark, store, features)
    news_df = Store(spark, store).news.read()
    predict.refresh_dashboard(
        features_df, news_df, SavedForest.load(spark, model), output
    )


@command
def serve(spark, *, store, features, model, output):
    """Write the predictions, prediction history and dashboard tables from stored features."""
    features_df = read_result(spark, features)
    news_df = Store(spark, store).news.read()
    predict.refresh_serving_tables(
        features_df, news_df, SavedForest.load(spark, model), output
    )


@command
def export_pages(spark, *, store, model, tickers, output):
    """Export the full dashboard page for each of the given tickers."""
    tickers_df = create_literal_df(
        spark, "ticker string", [(ticker,) for ticker in tickers]
    )
    predict.export_ticker_dashboards(
        tickers_df,
        *_read_stored_tables(spark, store),
        SavedForest.load(spark, model),
        output,
    )


@command
def ticker_history(spark, *, store, ticker, output):
    """Write one ticker's daily features, oldest first."""
    replace_table(
        dashboard.get_ticker_history(*_read_stored_tables(spark, store), ticker), output
    )


@command
def period_report(spark, *, store, model, output, view=report.REPORT_NAME):
    """Write weekly and monthly metrics per ticker and register them as a SQL view."""
    forest = SavedForest.load(spark, model)
    report.publish_period_report(
        *_read_stored_tables(spark, store), forest, output, view
    )


@command
def keep_predicting(
    spark,
    *,
    store,
    model,
    output,
    checkpoint,
    refresh_minutes=triggers.REFRESH_INTERVAL / _MINUTE,
    once=False,
):
    """Stream store updates into features, predictions, daily sentiment and latest headlines."""
    forest = SavedForest.load(spark, model)
    interval = _trigger_interval(refresh_minutes, once)
    streams = derived.start_derived_streams(
        Store(spark, store), forest, output, checkpoint, interval
    )
    triggers.await_all(*streams)


@command
def run_cycle(
    spark,
    *,
    store,
    bars,
    responses,
    watchlists,
    lexicon,
    model,
    output,
    bars_format="parquet",
    responses_format="parquet",
):
    """Ingest both feeds, refresh the features and write updated predictions."""
    predict.run_pipeline_cycle(
        Feed.of_bars(spark, bars, bars_format),
        Feed.of_responses(spark, responses, responses_format),
        _read_watchlists(spark, watchlists),
        _read_lexicon(spark, lexicon),
        SavedForest.load(spark, model),
        Store(spark, store),
        output,
    )


@command
def retrain(
    spark,
    *,
    store,
    model,
    output,
    trees=ForestSettings.num_trees,
    depth=ForestSettings.max_depth,
    max_rows=0,
):
    """Train the random forest on the full history, save it for serving and write predictions."""
    settings = ForestSettings(
        num_trees=trees, max_depth=depth, max_rows=max_rows or None
    )
    train.retrain_and_predict(
        *_read_stored_tables(spark, store), model, output, settings, for_serving=True
    )


@command
def rescore(spark, *, store, lexicon):
    """Rescore all stored headlines and show how their labels changed."""
    upkeep.rescore_history(
        Store(spark, store).news, _read_lexicon(spark, lexicon)
    ).show(100)


@command
def check_rows(spark, *, store, output):
    """Validate stored rows and write those that would distort or be excluded from the features."""
    upkeep.validate_stored_rows(*_read_stored_tables(spark, store), output)


@command
def compact(spark, *, store, output):
    """Write a compacted copy of the stored tables, partitioned by day."""
    upkeep.compact_by_day(*_read_stored_tables(spark, store), output)


@command
def merge_bars(spark, *, store, bars, output, bars_format="parquet"):
    """Upsert all landed bars into a history table keyed by ticker and bar time."""
    feed = Feed.of_bars(spark, bars, bars_format)
    history = upkeep.bar_history_table(spark, output)
    upkeep.merge_bars(feed, Store(spark, store), history)


@command
def list_superseded(spark, *, table):
    """Print a result table's superseded versions so that they can be expired."""
    for version_dir in list_superseded_versions(spark, table):
        print(version_dir)


@command
def query(spark, *, name, data, output=None):
    """Run a named query and write its result, or show the first rows if no output is given."""
    result = discover_queries()[name](spark, data)
    if output:
        replace_table(result, output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="tapetone", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapetone").setLevel(logging.INFO)
    run_command = options.pop("run")
    run_command(SparkSession.getActiveSession() or build_session(), **options)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    kwargs = {"help": _HELP[name]}
    if name in _CHOICES:
        kwargs["choices"] = _CHOICES[name]
    if name == "tickers":
        kwargs["nargs"] = "+"
    if default is parameter.empty:
        kwargs["required"] = True
    elif default is False:
        kwargs["action"] = "store_true"
    elif default is not None:
        kwargs |= {
            "type": type(default),
            "default": default,
            "help": f"{_HELP[name]} ({default})",
        }
    parser.add_argument(flag, **kwargs)


def _read_stored_tables(
    spark: SparkSession, store_path: str
) -> tuple[DataFrame, DataFrame]:
    store = Store(spark, store_path)
    return store.prices.read(), store.news.read()


def _load_features(spark: SparkSession, store: str, path: str | None) -> DataFrame:
    return (
        read_result(spark, path)
        if path
        else feature_table(*_read_stored_tables(spark, store))
    )


def _read_watchlists(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.WATCHLISTS)


def _read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LEXICON)


def _trigger_interval(minutes: float, once: bool) -> timedelta | None:
    return triggers.TRIGGER_ONCE if once else minutes * _MINUTE
