"""Cross-sectional and time-series analyses of the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import correlation, total_volume
from tapetone.operators.features import ticker_date_window
from tapetone.operators.ranking import get_top_n_per_group


def rank_daily_movers(features: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers, including their sentiment metrics."""
    daily_return = F.col("daily_return")
    side = F.when(daily_return > 0, "gainer").otherwise("loser")
    movers = features.filter(daily_return != 0).withColumn("side", side)
    ranked = get_top_n_per_group(
        movers, ["date", "side"], [F.abs(daily_return).desc(), F.asc("ticker")], limit
    )
    metric_columns = ["daily_return", "day_close", "avg_sentiment", "num_articles"]
    return ranked.select("date", "side", "rank", "ticker", *metric_columns)


def compute_market_overview(features: DataFrame) -> DataFrame:
    """Compute daily market breadth, volume, news coverage and article-weighted sentiment."""
    num_articles = F.col("num_articles")
    weighted_sentiment = F.try_divide(
        F.sum(F.col("avg_sentiment") * num_articles), F.sum(num_articles)
    )
    return features.groupBy("date").agg(
        F.count("*").alias("tickers"),
        F.count_if(F.col("daily_return") > 0).alias("gainers"),
        F.count_if(F.col("daily_return") < 0).alias("losers"),
        total_volume(F.col("day_volume")).alias("total_volume"),
        F.count_if(num_articles > 0).alias("tickers_with_news"),
        F.sum(num_articles).alias("total_articles"),
        F.coalesce(weighted_sentiment, F.lit(0.0)).alias("market_sentiment"),
    )


def correlate_sentiment_with_returns(features: DataFrame) -> DataFrame:
    """Correlate each ticker's sentiment with its returns on the same row and the next row.

    Days without news are excluded because their zero sentiment is only a fill value.
    """
    returns = F.array("daily_return", F.lead("daily_return").over(ticker_date_window()))
    sentiment = F.when(F.col("num_articles") > 0, F.col("avg_sentiment"))
    return (
        features.select(
            "ticker", sentiment.alias("sentiment"), returns.alias("returns")
        )
        .select(
            "ticker", "sentiment", F.posexplode("returns").alias("days_ahead", "move")
        )
        .groupBy("ticker", "days_ahead")
        .agg(
            F.regr_count("move", "sentiment").alias("pairs"),
            correlation(F.col("sentiment"), F.col("move")).alias("correlation"),
        )
    )
