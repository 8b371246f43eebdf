"""Tests for model training: synthetic signals, save/load round trips, holdout metrics and degenerate inputs."""

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapetone.jobs import train
from tapetone.models.evaluation import quality, split_by_date
from tapetone.models.forest import DirectionForest, ForestSettings
from tapetone.models.logistic import LogisticBaseline
from tapetone.models.saved_forest import SavedForest
from tapetone.models.tone import ToneModel
from tapetone.operators.features import MODEL_FEATURES
from tapetone.plans import headlines, training
from tapetone.plans.workspace import Workspace
from tapetone.schemas import NEWS_SENTIMENT
from tapetone.sources.results import read_result
from tests.builders import make_article, track_computed_rows, make_df, values
from tests.comparing import assert_same_rows

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=8)
KEY_COLUMNS = ["ticker", "date"]


def make_synthetic_features_df(
    spark, label_fn, tickers=("AAA", "BBB", "CCC", "DDD"), days=80
):
    """Build a DataFrame of random features labeled by ``label_fn(ticker, features)``."""
    rng, rows = random.Random(11), []
    for ticker in tickers:
        for day in (date(2025, 1, 1) + timedelta(days=n) for n in range(days)):
            inputs = {name: rng.uniform(-1, 1) for name in MODEL_FEATURES} | {
                "num_articles": 0.1
            }
            label = int(label_fn(ticker, inputs))
            rows.append((ticker, day, *inputs.values(), day + timedelta(days=1), label))
    features_ddl = ", ".join(f"{name} double" for name in MODEL_FEATURES)
    return make_df(
        spark,
        f"ticker string, date date, {features_ddl}, next_date date, label int",
        rows,
    )


def by_ma_7(_, inputs):
    return inputs["ma_7"] > 0.2


def pairwise_auc(df, column):
    scores = df.select("label", column).toPandas()
    positives, negatives = (
        scores[column][scores.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def history(spark, data_dir):
    workspace = Workspace(spark, data_dir)
    return train.prepare_training_set(workspace.prices, workspace.news)


def auc_gap_to_baseline(history_df, predictions_df, column="p_up"):
    """Return the ROC AUC of the raw sentiment baseline minus that of a probability column."""
    joined_df = predictions_df.join(
        history_df.select(*KEY_COLUMNS, "avg_sentiment"), KEY_COLUMNS
    )
    return pairwise_auc(joined_df, "avg_sentiment") - pairwise_auc(joined_df, column)


def test_predictive_feature_ranks_first_and_constant_feature_has_zero_importance(spark):
    ranked = (
        train.rank_feature_importance(
            make_synthetic_features_df(spark, by_ma_7), SMALL_FOREST_SETTINGS
        )
        .orderBy("rank")
        .collect()
    )
    importances = {row.feature: row.importance for row in ranked}
    assert [row.rank for row in ranked] == list(range(1, 10))
    assert set(importances) == {*MODEL_FEATURES, "ticker"}
    assert ranked[0].feature == "ma_7" and importances["num_articles"] == 0
    assert sum(importances.values()) == pytest.approx(1)


def test_fitted_loaded_and_served_forests_agree(spark, tmp_path):
    def label_by_ticker(ticker, inputs):
        return ticker == "AAA" or (ticker != "BBB" and inputs["ma_7"] > 0)

    fitted = DirectionForest.fit(
        make_synthetic_features_df(spark, label_by_ticker), SMALL_FOREST_SETTINGS
    )
    fitted.save(str(tmp_path), for_serving=True)
    loaded = DirectionForest.load(spark, str(tmp_path))
    test_df = make_synthetic_features_df(
        spark, label_by_ticker, ["UNSEEN", "BBB", "AAA"], days=30
    )

    assert (loaded.settings, loaded.input_names) == (
        SMALL_FOREST_SETTINGS,
        fitted.input_names,
    )
    assert loaded.tickers == ["AAA", "BBB", "CCC", "DDD"]
    assert quality(fitted.predict(test_df)).accuracy > 0.9
    expected, actual = (
        values(model.predict(test_df), *KEY_COLUMNS, "p_up")
        for model in (fitted, loaded)
    )
    assert actual == expected
    assert_same_rows(
        SavedForest.load(spark, str(tmp_path)).predict(test_df), fitted.predict(test_df)
    )


def test_forest_learns_one_hot_features_for_many_equally_frequent_tickers(
    spark, tmp_path
):
    tickers = [f"T{n:03}" for n in range(500)]
    rising_tickers = ("T007", "T250", "T499")
    df = make_synthetic_features_df(
        spark, lambda ticker, _: ticker in rising_tickers, tickers, days=12
    )
    forest = DirectionForest.fit(df, replace(SMALL_FOREST_SETTINGS, input_share=1.0))
    forest.save(str(tmp_path), for_serving=True)

    assert DirectionForest.load(spark, str(tmp_path)).tickers == tickers
    assert forest.importances()["ticker"] > 0.9
    served_df = SavedForest.load(spark, str(tmp_path)).predict(df)
    assert set(values(served_df.where("prediction = 1"), "ticker")) == set(
        rising_tickers
    )


@pytest.mark.parametrize("rows", [49, 50])
def test_subsampling_rate_holds_for_any_training_size(spark, tmp_path, rows):
    forest = DirectionForest.fit(
        make_synthetic_features_df(spark, by_ma_7),
        replace(SMALL_FOREST_SETTINGS, max_rows=rows),
    )
    forest.save(str(tmp_path))
    root_nodes_df = spark.read.parquet(f"{tmp_path}/*/mllib/data").where(
        "nodeData.id = 0"
    )
    assert forest.trained_rows == rows
    assert root_nodes_df.agg(F.avg("nodeData.rawCount")).first()[0] == pytest.approx(
        0.7 * rows, abs=4
    )


@pytest.mark.parametrize(("label", "days"), [(0, 20), (1, 1)])
def test_single_class_is_predicted_with_certainty(spark, tmp_path, label, days):
    df = make_synthetic_features_df(spark, lambda *_: label, ["AAA"], days)
    forest = DirectionForest.fit(df, SMALL_FOREST_SETTINGS)
    assert set(values(forest.predict(df), "p_up")) == {label}
    assert set(forest.importances().values()) == {0}
    forest.save(f"{tmp_path}/forest", for_serving=True)
    serving_model = SavedForest.load(spark, f"{tmp_path}/forest")
    assert set(values(serving_model.predict(df), "p_up")) == {label}
    assert set(values(train.train_logistic_baseline(df, str(tmp_path)), "p_up")) == {
        label
    }


def test_single_day_yields_empty_training_split(spark, tmp_path):
    df = make_synthetic_features_df(spark, by_ma_7, days=1)
    model_dir = str(tmp_path)
    assert (
        values(train.evaluate_holdout(df, model_dir), "fit_rows", "p_up")
        == [(0, None)] * 4
    )
    assert (
        values(train.run_sentiment_ablation(df, model_dir), "p_up_both") == [None] * 4
    )
    assert train.evaluate_walk_forward(df, model_dir).isEmpty()
    assert train.evaluate_walk_forward(df.limit(0), model_dir).isEmpty()
    tuning_df = train.tune_hyperparameters(df, model_dir)
    assert values(tuning_df.where("best"), "num_trees", "max_depth", "auc") == [
        (20, 4, None)
    ]


def test_train_test_split_uses_distinct_dates(spark):
    df = make_synthetic_features_df(spark, by_ma_7, ["AAA"], days=14).union(
        make_synthetic_features_df(spark, by_ma_7, days=2)
    )
    train_df, test_df = split_by_date(df)
    assert values(test_df, "date") == [date(2025, 1, day) for day in (12, 13, 14)]
    assert train_df.count() == 19


def test_auc_gives_half_credit_to_tied_probabilities(spark):
    rng = random.Random(2)
    rows = [
        (rng.randint(0, 1), rng.choice([0.2, 0.5, rng.random()])) for _ in range(3000)
    ]
    scored_df = make_df(spark, "label int, p_up double", rows)
    assert quality(scored_df).auc == pytest.approx(
        pairwise_auc(scored_df, "p_up"), abs=1e-12
    )
    assert quality(scored_df.where("label = 1")).auc is None


def test_walk_forward_has_no_label_leakage(spark, tmp_path):
    df = make_synthetic_features_df(spark, by_ma_7, days=59)
    is_future_label = F.col("next_date") >= "2025-02-01"
    label = F.col("label")
    flipped_df = df.withColumn(
        "label", F.when(is_future_label, 1 - label).otherwise(label)
    )

    predictions_df = train.evaluate_walk_forward(
        df, str(tmp_path), SMALL_FOREST_SETTINGS
    )

    assert set(values(predictions_df, "month_start", "fit_rows")) == {
        (date(2025, 2, 1), 4 * 30)
    }
    assert [model_dir.name for model_dir in tmp_path.iterdir()] == ["2025-02"]
    flipped_predictions_df = train.evaluate_walk_forward(
        flipped_df, str(tmp_path), SMALL_FOREST_SETTINGS
    )
    assert_same_rows(flipped_predictions_df.drop("label"), predictions_df.drop("label"))


def test_logistic_regression_converges_to_optimum(spark, history, tmp_path):
    predictions_df = train.train_logistic_baseline(history, str(tmp_path)).select(
        *KEY_COLUMNS, "p_up"
    )
    pdf = history.join(predictions_df, KEY_COLUMNS).toPandas()
    features = pdf[list(MODEL_FEATURES)]
    design_matrix = np.c_[
        np.ones(len(pdf)), (features - features.mean()) / features.std()
    ]
    l2_penalty = np.diag([0] + [0.01] * 8)
    weights = np.zeros(9)
    for _ in range(20):
        p_up = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (p_up - pdf.label) / len(pdf) + l2_penalty @ weights
        )
        hessian = (design_matrix.T * (p_up * (1 - p_up))) @ design_matrix / len(
            pdf
        ) + l2_penalty
        weights -= np.linalg.solve(hessian, gradient)

    assert pdf.p_up.to_numpy() == pytest.approx(p_up, abs=1e-9)
    saved_model = LogisticBaseline.load(spark, str(tmp_path))
    assert saved_model.converged
    assert [saved_model.intercept, *saved_model.weights.values()] == pytest.approx(
        weights, abs=1e-9
    )


def test_holdout_auc_is_near_sentiment_baseline_and_is_reported(
    spark, history, tmp_path
):
    predictions_df = train.evaluate_holdout(history, str(tmp_path))
    assert auc_gap_to_baseline(history, predictions_df) <= 0.07
    metrics = read_result(spark, f"{tmp_path}/quality").first()
    assert metrics["auc"] == pytest.approx(pairwise_auc(predictions_df, "p_up"))


def test_walk_forward_auc_is_near_sentiment_baseline(history, tmp_path):
    assert (
        auc_gap_to_baseline(
            history, train.evaluate_walk_forward(history, str(tmp_path))
        )
        <= 0.08
    )


def test_ablation_attributes_signal_to_news_features(history, tmp_path):
    ablation_df = train.run_sentiment_ablation(history, str(tmp_path))
    prices_gap, news_gap, combined_gap = (
        auc_gap_to_baseline(history, ablation_df, name)
        for name in ablation_df.columns[3:]
    )
    assert max(news_gap, combined_gap) <= 0.07 < prices_gap


def test_tuning_saves_model_with_best_hyperparameters(spark, history, tmp_path):
    trials = train.tune_hyperparameters(history, str(tmp_path)).collect()
    (best,) = [row for row in trials if row.best]
    saved_settings = DirectionForest.load(spark, str(tmp_path)).settings
    assert len(trials) == 4 and best.auc == max(row.auc for row in trials)
    assert (saved_settings.num_trees, saved_settings.max_depth) == (
        best.num_trees,
        best.max_depth,
    )
    assert pairwise_auc(split_by_date(history)[1], "avg_sentiment") - best.auc <= 0.07


def test_retrained_forest_predictions_match_when_served_from_tables(spark, awkward_dir):
    retrained_df = training.retrain_and_predict(spark, awkward_dir)
    shared_columns = [*KEY_COLUMNS, "p_up", "direction", "confidence"]
    training_size = training.training_set(spark, awkward_dir).count()
    assert set(values(retrained_df, "trained_rows", "scored")) == {
        (training_size, False),
        (training_size, True),
    }
    served_df = training.serve_retrained_forest(spark, awkward_dir)
    assert_same_rows(
        served_df.select(*shared_columns), retrained_df.select(*shared_columns)
    )


def test_tone_model_closes_half_the_gap_from_majority_class_to_lexicon(spark, data_dir):
    predictions_df = training.headline_tone_model(spark, data_dir)
    pdf = predictions_df.join(
        headlines.headline_sentiment(spark, data_dir), "id"
    ).toPandas()
    majority_accuracy = pdf.sentiment_label.value_counts(normalize=True).max()
    lexicon_accuracy = (pdf.label == pdf.sentiment_label).mean()
    model_accuracy = (pdf.predicted_label == pdf.sentiment_label).mean()
    assert (
        model_accuracy >= majority_accuracy + (lexicon_accuracy - majority_accuracy) / 2
    )


def test_tone_model_labels_all_holdout_headlines_before_and_after_reload(
    spark, tmp_path
):
    train_rows = [
        make_article(day, f"2025-01-0{day}T12:00:00Z", headline="up")
        for day in range(1, 5)
    ]
    texts = ["up", " ", "unseen words"]
    test_rows = [
        make_article(article_id, "2025-01-05T12:00:00Z", 0.0, "neutral", headline=text)
        for article_id, text in enumerate(texts, start=9)
    ]
    news_df = make_df(spark, NEWS_SENTIMENT, train_rows + test_rows)

    predictions_df = train.train_headline_sentiment(news_df, str(tmp_path))
    assert values(predictions_df, "predicted_label") == ["positive"] * 3
    loaded = ToneModel.load(spark, str(tmp_path))
    assert set(values(loaded.predict(news_df), "predicted_label")) == {"positive"}
    untrained_predictions_df = train.train_headline_sentiment(
        news_df.where("id >= 9"), str(tmp_path / "none")
    )
    assert values(untrained_predictions_df, "predicted_label") == [None] * 3


def test_retraining_and_serving_scan_source_rows_once(spark, awkward_dir, monkeypatch):
    workspace = Workspace(spark, awkward_dir)
    row_counts = workspace.prices.count(), workspace.news.count()
    (prices_df, bars_read), (news_df, articles_read) = track_computed_rows(
        workspace.prices
    ), track_computed_rows(workspace.news)
    monkeypatch.setattr(Workspace, "prices", prices_df)
    monkeypatch.setattr(Workspace, "news", news_df)

    assert (
        training.serve_retrained_forest(spark, awkward_dir).where("p_up >= 0").count()
        > 0
    )
    assert (bars_read.value, articles_read.value) == row_counts


def test_forest_evaluation_scores_each_row_once(spark):
    df = make_synthetic_features_df(spark, by_ma_7)
    scored_df, row_counter = track_computed_rows(
        DirectionForest.fit(df, SMALL_FOREST_SETTINGS).with_probability(df)
    )
    metrics = quality(scored_df)
    assert metrics.auc > 0.9 and metrics.scored_rows == row_counter.value == 320


def test_holdout_rows_are_scored_once_for_both_metrics_and_output(
    spark, tmp_path, monkeypatch
):
    row_counters = []
    original_predict = DirectionForest.predict

    def predict_and_count(forest, df):
        predictions_df, counter = track_computed_rows(original_predict(forest, df))
        row_counters.append(counter)
        return predictions_df

    monkeypatch.setattr(DirectionForest, "predict", predict_and_count)
    holdout_rows = train.evaluate_holdout(
        make_synthetic_features_df(spark, by_ma_7), str(tmp_path), SMALL_FOREST_SETTINGS
    ).collect()
    assert [counter.value for counter in row_counters] == [len(holdout_rows)] == [64]
