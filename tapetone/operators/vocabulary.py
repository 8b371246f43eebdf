"""Headline word frequencies: top tone words per ticker and words missing from the lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.functions.text import lowercase_words
from tapetone.operators.ranking import get_top_n_per_group
from tapetone.session import broadcast_if_small, checkpoint_to_shared_dir


def get_top_tone_words(
    news: DataFrame, lexicon: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each ticker's most frequent tone words and the number of rows containing each.

    Sorting a headline's words makes duplicates adjacent, so rows and occurrences can be counted
    in the same pass, without a shuffle by row id.
    """
    tone_entries = lexicon.filter(F.col("kind") == "tone").select("token", "valence")
    is_duplicate = F.col("token").eqNullSafe(F.get("tokens", F.col("place") - 1))
    counts = (
        news.select(
            "ticker", F.sort_array(lowercase_words(F.col("headline"))).alias("tokens")
        )
        .select("*", F.posexplode_outer("tokens").alias("place", "token"))
        .select("ticker", "token", is_duplicate.alias("is_repeat"))
        .join(broadcast_if_small(tone_entries), "token")
        .groupBy("ticker", "token", "valence")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~F.col("is_repeat")).alias("headline_rows"),
        )
    )
    ranked = get_top_n_per_group(
        counts, ["ticker"], [F.desc("occurrences"), F.asc("token")], limit
    )
    return ranked.select(
        "ticker", "rank", "token", "valence", "occurrences", "headline_rows"
    )


def unknown_words(
    news: DataFrame, lexicon: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return out-of-vocabulary words making up at least ``min_share`` of all such occurrences.

    Counts are partially aggregated before the shuffle, and each distinct word is looked up in
    the lexicon once. Like an approximate sketch, this takes one pass, but the counts are exact.
    """
    unknown_counts = checkpoint_to_shared_dir(
        news.select(F.explode(lowercase_words(F.col("headline"))).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .join(lexicon, "token", "left_anti")
    )
    with_total = unknown_counts.withColumn(
        "total_unknown", unknown_counts.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(F.col("occurrences") >= F.col("total_unknown") * min_share)
