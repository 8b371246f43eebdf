"""Compare SavedForest predictions with a reference tree traversal in plain Python."""

import random
from datetime import date

import pytest

from tapetone import schemas
from tapetone.models.saved_forest import SavedForest
from tapetone.operators.features import MODEL_FEATURES
from tapetone.plans.workspace import Workspace
from tests.awkward import random_tree
from tests.builders import make_df, values


def predict_with_tree(tree, row):
    _, left, right, feature, threshold, up_share = tree
    inputs = {name: row[name] for name in MODEL_FEATURES} | {f"ticker_{row.ticker}": 1}
    node = 0
    while left[node] >= 0:
        node = (
            left[node]
            if inputs.get(feature[node], 0) <= threshold[node]
            else right[node]
        )
    return up_share[node]


def make_stump_forest(spark, split_feature, model_column):
    tree = (
        1,
        [1, -1, -1],
        [2, -1, -1],
        [split_feature, "", ""],
        [1.0, 0.0, 0.0],
        [0.0, 0.5, 0.9],
    )
    columns_df = make_df(spark, schemas.MODEL_COLUMNS, [(model_column, 0)])
    return SavedForest(make_df(spark, schemas.FOREST_TREES, [tree]), columns_df)


def make_ma_7_features_df(spark, *ma_7_values):
    rows = [
        ("A", date(2025, 1, 6), 1, 1, 1, 1, 1, 0, ma_7, 1, 0, 0, 0, 0)
        for ma_7 in ma_7_values
    ]
    return make_df(spark, schemas.FEATURES, rows)


@pytest.mark.parametrize("max_nodes", [10_000, 60])
def test_whole_and_chunked_forests_match_reference_traversal(
    spark, awkward_dir, max_nodes
):
    workspace = Workspace(spark, awkward_dir)
    rng = random.Random(5)
    trees = [random_tree(rng, 3 * n - 9) for n in range(12)]
    trees_df = make_df(spark, schemas.FOREST_TREES, trees)
    forest = SavedForest(trees_df, workspace.tables["model_columns"], max_nodes)
    rows = forest.predict(workspace.features).collect()

    complete_rows = [
        row for row in rows if all(row[name] is not None for name in MODEL_FEATURES)
    ]
    assert (
        0 < len(complete_rows) == sum(row.p_up is not None for row in rows) < len(rows)
    )
    expected = [
        sum(predict_with_tree(tree, row) for tree in trees) / len(trees)
        for row in complete_rows
    ]
    assert [row.p_up for row in complete_rows] == pytest.approx(expected, abs=1e-12)


def test_value_at_threshold_goes_left_and_probability_tie_predicts_down(spark):
    predictions_df = make_stump_forest(spark, "ma_7", "ma_7").predict(
        make_ma_7_features_df(spark, None, 1.0, 1.0 + 1e-12)
    )
    actual = values(predictions_df, "prediction", "direction", "confidence")
    assert actual == [(None, None, None), (0, "DOWN", 0.5), (1, "UP", 0.9)]


def test_split_feature_missing_from_model_columns_is_used_and_logged(spark, caplog):
    predictions_df = make_stump_forest(spark, "ma_7", "ma_14").predict(
        make_ma_7_features_df(spark, 2.0)
    )
    assert values(predictions_df, "p_up") == [0.9]
    assert "ma_7" in caplog.text
