"""Inference jobs for the saved forest: predictions, history, dashboard and the full pipeline.

These jobs take feature rows, either read from the stored feature table or built from raw rows.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tapetone.jobs.features import FeatureStore, refresh_features
from tapetone.jobs.ingest import ingest_prices_and_news
from tapetone.jobs.setup import create_tables
from tapetone.models.saved_forest import SavedForest
from tapetone.operators import dashboard
from tapetone.operators.features import MODEL_FEATURES, feature_table, get_latest_rows
from tapetone.operators.news import recent_headlines
from tapetone.schemas import PREDICTIONS
from tapetone.session import cached, semi_join_null_safe, run_concurrently
from tapetone.sources.landed import Feed
from tapetone.sources.results import replace_table
from tapetone.sources.stored import Store

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]


def write_predictions(
    features: DataFrame,
    forest: SavedForest,
    target: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Write a prediction for each feature row, whether the latest rows or the full history.

    Returns the predictions along with the feature columns listed in ``extra_columns``.
    """
    predictions = forest.predict(features).select(*PREDICTIONS.names, *extra_columns)
    return replace_table(predictions, target, noted=extra_columns)


def refresh_dashboard(
    features: DataFrame,
    news: DataFrame,
    forest: SavedForest,
    folder: str,
    with_predictions: bool = False,
) -> Tables:
    """Overwrite ``snapshot``, ``price_series``, ``sentiment_series`` and ``headlines`` in a folder.

    Each table covers the tickers that have features. ``news`` is only used for headlines.
    ``with_predictions`` also overwrites ``predictions`` with those shown in the snapshot.
    """
    with cached(features), cached(forest.predict(get_latest_rows(features))) as latest:
        with cached(
            recent_headlines(news).join(latest, "ticker", "left_semi")
        ) as headlines:
            tables = {
                "snapshot": dashboard.build_snapshot(latest, headlines),
                "price_series": dashboard.price_series(features),
                "sentiment_series": dashboard.sentiment_series(features),
                "headlines": headlines,
            }
            if with_predictions:
                tables["predictions"] = latest.select(*PREDICTIONS.names)
            writes = [
                partial(replace_table, tables[name], f"{folder}/{name}")
                for name in tables
            ]
            return dict(
                zip(tables, run_concurrently(news.sparkSession, *writes), strict=True)
            )


def refresh_serving_tables(
    features: DataFrame,
    news: DataFrame,
    forest: SavedForest,
    folder: str,
    extra_columns: Sequence[str] = (),
) -> Tables:
    """Overwrite the dashboard tables, the prediction ``history`` and the latest ``predictions``.

    The features are read once for all outputs. The returned history includes the features in
    ``extra_columns``, so callers do not have to re-read them and join them back.
    """
    required_columns = {"ticker", "date", "day_close", *MODEL_FEATURES, *extra_columns}
    with cached(features.select(*sorted(required_columns))) as daily_features:
        history = write_predictions(
            daily_features, forest, f"{folder}/history", extra_columns
        )
        tables = refresh_dashboard(
            daily_features, news, forest, folder, with_predictions=True
        )
    return tables | {"history": history}


def export_ticker_dashboards(
    tickers: DataFrame,
    prices: DataFrame,
    news: DataFrame,
    forest: SavedForest,
    folder: str,
) -> Tables:
    """Overwrite the dashboard tables for the given tickers, and list those ``without_prices``.

    The ticker filter is applied during both scans, so no other ticker's rows are aggregated.
    """
    with cached(tickers.select("ticker").distinct()) as selected:
        selected_news = semi_join_null_safe(news, selected)
        features = feature_table(semi_join_null_safe(prices, selected), selected_news)
        tables = refresh_dashboard(features, selected_news, forest, folder)
        missing_prices = selected.join(tables["snapshot"], "ticker", "left_anti")
        tables["without_prices"] = replace_table(
            missing_prices, f"{folder}/without_prices"
        )
    if count := tables["without_prices"].count():
        log.warning(
            "%d chosen tickers have no prices; see %s/without_prices", count, folder
        )
    return tables


def run_pipeline_cycle(
    bars: Feed,
    responses: Feed,
    watchlists: DataFrame,
    lexicon: DataFrame,
    forest: SavedForest,
    store: Store,
    folder: str,
) -> DataFrame:
    """Ingest the landed feeds and update the ``features`` and ``predictions`` tables in ``folder``.

    Every step is idempotent, so an interrupted cycle can simply be rerun. Returns the
    predictions along with their input features.
    """
    create_tables(store)
    ingest_prices_and_news(bars, responses, watchlists, lexicon, store)
    feature_store = FeatureStore(store.spark, f"{folder}/features")
    refresh_features(store, feature_store)
    output_columns = PREDICTIONS.names[2:]
    predictions = forest.predict(feature_store.latest())
    result = predictions.select(
        "ticker", "date", "day_close", *MODEL_FEATURES, *output_columns
    )
    return replace_table(result, f"{folder}/predictions")
