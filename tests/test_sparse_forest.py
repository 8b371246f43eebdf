"""Tests for forests trained on too many tickers for dense one-hot encoding."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapetone.jobs import train
from tapetone.models import forest, sparse_forest
from tapetone.models.forest import DirectionForest, ForestSettings
from tapetone.models.saved_forest import SavedForest
from tapetone.models.sparse_forest import SparseForest
from tapetone.operators.features import MODEL_FEATURES
from tapetone.session import checkpoint_to_shared_dir
from tapetone.sources.results import read_result
from tests.builders import values
from tests.comparing import assert_same_rows
from tests.test_training import (
    KEY_COLUMNS,
    SMALL_FOREST_SETTINGS,
    by_ma_7,
    make_synthetic_features_df,
)

TICKERS = [f"T{n:04}" for n in range(1500)]


@pytest.fixture(autouse=True)
def no_expanded_rows(monkeypatch):
    def fail_on_call(*_):
        raise AssertionError("rows were expanded to one value per ticker")

    monkeypatch.setattr(forest, "with_input_vector", fail_on_call)


@pytest.fixture(scope="module")
def wide(spark):
    return checkpoint_to_shared_dir(
        make_synthetic_features_df(spark, by_ma_7, TICKERS, days=10)
    )


def weighted_gini_impurity(labels):
    return 2 * labels.sum() * (1 - labels.mean())


def gain(labels, left_mask):
    if min(left_mask.sum(), (~left_mask).sum()) < 5:
        return 0
    return (
        weighted_gini_impurity(labels)
        - weighted_gini_impurity(labels[left_mask])
        - weighted_gini_impurity(labels[~left_mask])
    )


def test_every_split_maximizes_gain_over_features_and_ticker_indicators(
    spark, monkeypatch
):
    def noisy_label(ticker, inputs):
        return ticker[-1] == "7" or inputs["ma_7"] + np.sin(1e4 * inputs["ma_14"]) > 0.5

    monkeypatch.setattr(sparse_forest, "_NODES_PER_JOB", 5)
    rounded_columns = {name: F.round(name, 1) for name in MODEL_FEATURES}
    features_df = make_synthetic_features_df(
        spark, noisy_label, TICKERS[:60], days=60
    ).withColumns(rounded_columns)
    forest_settings = ForestSettings(num_trees=1, row_share=1.0, input_share=1.0)
    (tree,) = SparseForest.fit(features_df, 3600, forest_settings).trees.collect()
    features_pdf = features_df.toPandas()
    inputs = {name: features_pdf[name].to_numpy() for name in MODEL_FEATURES}
    inputs |= {
        f"ticker_{name}": (features_pdf.ticker == name).to_numpy()
        for name in TICKERS[:60]
    }

    node_queue = [(0, 0, np.arange(len(features_pdf)))]
    for node, depth, row_indices in node_queue:
        labels = features_pdf.label.to_numpy()[row_indices]
        assert tree.up_share[node] == pytest.approx(labels.mean())
        gains = [
            gain(labels, column[row_indices] <= threshold)
            for column in inputs.values()
            for threshold in np.unique(column)
        ]
        if tree.left_child[node] < 0:
            assert depth == forest_settings.max_depth or max(gains) < 1e-9
            continue
        left_mask = (
            inputs[tree.split_feature[node]][row_indices] <= tree.threshold[node]
        )
        assert gain(labels, left_mask) == pytest.approx(max(gains))
        node_queue.append((tree.left_child[node], depth + 1, row_indices[left_mask]))
        node_queue.append((tree.right_child[node], depth + 1, row_indices[~left_mask]))
    assert {"ma_7", "ticker"} <= {
        name.partition("_T")[0] for name in tree.split_feature
    }


def test_sparse_forest_scores_are_identical_after_reload_or_refit(
    spark, wide, tmp_path
):
    fitted = DirectionForest.fit(wide, SMALL_FOREST_SETTINGS)
    fitted.save(str(tmp_path))
    loaded = DirectionForest.load(spark, str(tmp_path))
    refitted = DirectionForest.fit(wide.repartition(3), SMALL_FOREST_SETTINGS)
    test_df = make_synthetic_features_df(spark, by_ma_7, ["UNSEEN", "T0001"], days=30)
    test_df = test_df.withColumn(
        "ma_14", F.when(F.dayofmonth("date") > 1, F.col("ma_14"))
    )

    assert (loaded.tickers, loaded.trained_rows) == (TICKERS, 15_000)
    assert loaded.importances() == fitted.importances()
    scores = [
        values(model.predict(test_df), *KEY_COLUMNS, "p_up")
        for model in (fitted, loaded, refitted)
    ]
    assert scores[0] == scores[1] == scores[2]
    assert all((p_up is None) == (day.day == 1) for _, day, p_up in scores[0])


@pytest.mark.parametrize("label", [0, 1])
def test_sparse_forest_trained_on_single_class_predicts_it_with_certainty(wide, label):
    fitted = DirectionForest.fit(
        wide.withColumn("label", F.lit(label)), SMALL_FOREST_SETTINGS
    )
    assert set(values(fitted.predict(wide), "p_up")) == {label}
    assert set(fitted.importances().values()) == {0}


def test_served_sparse_forest_distinguishes_individual_tickers(spark, wide, tmp_path):
    rising_tickers = ["T0007", "T0750", "T1499"]
    features_df = wide.withColumn(
        "label", F.col("ticker").isin(rising_tickers).cast("int")
    )
    fitted = DirectionForest.fit(
        features_df, replace(SMALL_FOREST_SETTINGS, input_share=1.0)
    )
    fitted.save(str(tmp_path), for_serving=True)
    served = SavedForest.load(spark, str(tmp_path))

    assert served.input_names == fitted.input_names
    assert set(
        values(served.predict(features_df).where("prediction = 1"), "ticker")
    ) == set(rising_tickers)
    assert_same_rows(served.predict(features_df), fitted.predict(features_df))


def test_walk_forward_with_many_tickers_trains_on_all_earlier_rows(wide, tmp_path):
    features_df = wide.withColumns(
        {name: F.date_add(name, 23) for name in ("date", "next_date")}
    )
    predictions_df = train.evaluate_walk_forward(
        features_df, str(tmp_path), SMALL_FOREST_SETTINGS
    )
    assert (
        values(predictions_df, "month_start", "fit_rows")
        == [(date(2025, 2, 1), 10_500)] * 3000
    )
    assert predictions_df.where("prediction = label").count() > 2850
    assert [path.name for path in tmp_path.iterdir()] == ["2025-02"]


def test_sparse_forest_tuning_covers_full_grid(spark, wide, tmp_path):
    grid_results = train.tune_hyperparameters(
        wide, str(tmp_path), tree_counts=(4, 8), depths=(3, 6)
    ).collect()
    (best,) = [row for row in grid_results if row.best]
    assert [(row.fit_rows, row.test_rows) for row in grid_results] == [
        (12_000, 3000)
    ] * 4
    assert best.auc == max(row.auc for row in grid_results) > 0.99
    assert (
        DirectionForest.load(spark, str(tmp_path)).model.trees.count() == best.num_trees
    )


def test_predictive_feature_ranks_first_with_many_tickers(wide):
    ranked_rows = (
        train.rank_feature_importance(wide, SMALL_FOREST_SETTINGS)
        .orderBy("rank")
        .collect()
    )
    importances = {row.feature: row.importance for row in ranked_rows}
    assert ranked_rows[0].feature == "ma_7" and importances["num_articles"] == 0
    assert len(importances) == 9 and sum(importances.values()) == pytest.approx(1)


def test_holdout_with_many_tickers_returns_predictions_and_writes_metrics(
    spark, wide, tmp_path
):
    predictions_df = train.evaluate_holdout(wide, str(tmp_path), SMALL_FOREST_SETTINGS)
    assert values(predictions_df, "fit_rows") == [12_000] * 3000
    assert read_result(spark, f"{tmp_path}/quality").first()["auc"] > 0.99


def test_walk_forward_does_not_reconvert_rows_at_each_tree_level(
    wide, tmp_path, monkeypatch
):
    converted_counts = []
    original_per_task = sparse_forest._per_task

    def spy_per_task(df, *args):
        converted_counts.append(df.count())
        return original_per_task(df, *args)

    monkeypatch.setattr(sparse_forest, "_per_task", spy_per_task)
    features_df = wide.withColumns(
        {name: F.date_add(name, 23) for name in ("date", "next_date")}
    )
    assert (
        train.evaluate_walk_forward(features_df, str(tmp_path), SMALL_FOREST_SETTINGS)
        .first()
        .fit_rows
        == 10_500
    )
    assert len(converted_counts) > 3 and sum(converted_counts) < 3 * 10_500


def test_tuning_bins_rows_once_and_grows_each_tree_level_once(
    wide, tmp_path, monkeypatch
):
    bin_edges_spy = Mock(wraps=sparse_forest._bin_edges)
    split_spy = Mock(wraps=sparse_forest._split)
    monkeypatch.setattr(sparse_forest, "_bin_edges", bin_edges_spy)
    monkeypatch.setattr(sparse_forest, "_split", split_spy)
    assert (
        train.tune_hyperparameters(
            wide, str(tmp_path), tree_counts=(8,), depths=(1, 2)
        ).count()
        == 2
    )
    assert (bin_edges_spy.call_count, split_spy.call_count) == (1, 2)


def test_fit_grid_matches_individually_fitted_forests(wide):
    grid = [(5, 3), (5, 2), (3, 1)]
    for params, grid_forest in zip(
        grid, DirectionForest.fit_grid(wide, grid, SMALL_FOREST_SETTINGS), strict=True
    ):
        standalone_forest = DirectionForest.fit(wide, grid_forest.settings)
        assert (
            grid_forest.settings.num_trees,
            grid_forest.settings.max_depth,
        ) == params
        assert (
            grid_forest.model.trees.collect() == standalone_forest.model.trees.collect()
        )
        assert grid_forest.importances() == standalone_forest.importances()
