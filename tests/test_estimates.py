"""Tests that compare approximate queries with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapetone.operators.drift import PERCENTILES
from tapetone.operators.features import MODEL_FEATURES
from tapetone.operators.news import estimate_distinct_headlines
from tapetone.plans import analysis, headlines
from tapetone.plans.workspace import Workspace


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_per_ticker(spark, folder):
    by_ticker = Workspace(spark, folder).news.toPandas().groupby("ticker")
    estimates = headlines.approx_distinct_headlines(spark, folder).collect()
    assert len(estimates) == by_ticker.ngroups
    for row in estimates:
        ticker_pdf = by_ticker.get_group(row.ticker)
        assert row.row_count == len(ticker_pdf)
        assert row.distinct_headlines == pytest.approx(
            ticker_pdf.headline.nunique(), rel=0.05
        )
        assert row.distinct_sources == pytest.approx(
            ticker_pdf.source.nunique(), rel=0.05
        )


def test_approx_distinct_count_is_within_tolerance_for_large_group(spark):
    news_df = spark.range(300_000).select(
        F.lit("HOT").alias("ticker"),
        F.floor(F.col("id") / 3).cast("string").alias("headline"),
        F.lit(None).cast("string").alias("source"),
    )
    row = estimate_distinct_headlines(news_df).first()
    assert (row.distinct_headlines, row.distinct_sources) == (
        pytest.approx(100_000, rel=0.05),
        0,
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    features_pdf = Workspace(spark, folder).features.toPandas()
    features_pdf["month_start"] = [day.replace(day=1) for day in features_pdf.date]
    non_null_pdf = features_pdf.melt("month_start", list(MODEL_FEATURES)).dropna()
    by_feature_month = non_null_pdf.groupby(["variable", "month_start"])
    estimates = analysis.approx_feature_quantiles(spark, folder).collect()

    assert len(estimates) == by_feature_month.ngroups * len(PERCENTILES)
    for row in estimates:
        sorted_values = np.sort(
            by_feature_month.get_group((row.feature, row.month_start)).value
        )
        ranks = (
            np.flatnonzero(
                np.isclose(sorted_values, row.estimate, rtol=1e-12, atol=1e-15)
            )
            + 1
        )
        assert row.value_count == len(sorted_values)
        assert (
            min(abs(ranks - len(sorted_values) * row.percent / 100))
            <= 0.005 * len(sorted_values) + 1
        )
