"""Reporting table for SQL and BI users, with weekly and monthly aggregates per ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import sum_volume_as_decimal, relative_change
from tapetone.models.saved_forest import SavedForest
from tapetone.operators.daily import DAY_KEY
from tapetone.operators.features import (
    REPORTED_ZERO,
    add_rolling_features,
    zero_out_rounding_noise,
)
from tapetone.operators.outcomes import get_evaluation_days
from tapetone.operators.totals import derive_daily_metrics, compute_day_totals
from tapetone.session import cached
from tapetone.sources.results import replace_named_table

PERIODS = ("week", "month")
REPORT_NAME = "period_report"


def publish_period_report(
    prices: DataFrame,
    news: DataFrame,
    forest: SavedForest,
    target: str,
    name: str = REPORT_NAME,
) -> DataFrame:
    """Overwrite the report at ``target`` and register it for SQL queries as ``name``."""
    with cached(compute_day_totals(prices, news)) as totals:
        predictions = forest.predict(
            get_evaluation_days(add_rolling_features(derive_daily_metrics(totals)))
        )
        return replace_named_table(
            build_period_report(totals, predictions), target, name
        )


def build_period_report(totals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Aggregate prices, news sentiment and prediction outcomes per ticker and calendar period.

    Weeks start on Monday. Unlike the feature table, this includes news on days without prices.
    """
    is_correct = (F.col("prediction") == F.col("label")).alias("was_right")
    daily = totals.unionByName(
        predictions.select(*DAY_KEY, is_correct), allowMissingColumns=True
    )
    periods = (
        F.struct(
            F.lit(period).alias("period"), F.trunc("date", period).alias("period_start")
        )
        for period in PERIODS
    )
    first_open = F.min_by("open", _date_if_not_null("open"))
    last_close = F.max_by("close", _date_if_not_null("close"))
    report = (
        daily.select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.count("bars").alias("trading_days"),
            first_open.alias("period_open"),
            last_close.alias("period_close"),
            F.max("high").alias("period_high"),
            F.min("low").alias("period_low"),
            sum_volume_as_decimal(F.col("volume"))
            .try_cast("long")
            .alias("period_volume"),
            relative_change(first_open, last_close).alias("period_return"),
            F.sum(F.zeroifnull("scored")).alias("num_articles"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_sentiment"),
            F.count("was_right").alias("judged_days"),
            F.count_if("was_right").alias("correct_days"),
        )
    )
    return zero_out_rounding_noise(report, REPORTED_ZERO)


def _date_if_not_null(column_name: str) -> Column:
    return F.when(F.col(column_name).isNotNull(), F.col("date"))
