"""Search of a raw news corpus for articles that mention watched tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.functions.text import lowercase_words
from tapetone.functions.times import publication_time
from tapetone.operators.ranking import get_top_n_per_group
from tapetone.operators.responses import PAGE_SIZE
from tapetone.operators.watchlist import get_watched_tickers
from tapetone.session import add_column_with_pushdown_barrier, is_broadcastable

DEFAULT_LANGUAGE = "en"

_HASH_FILTER_SIZE = 1 << 22
_NUM_SALT_BUCKETS = 32


def search_news(
    corpus: DataFrame,
    watchlists: DataFrame,
    language: str = DEFAULT_LANGUAGE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the ``page_size`` newest articles that mention each watched ticker, ranked from 1.

    A mention is a case-insensitive, whole-word match of the ticker in the title, description or
    content. Undated articles sort last, and ties go to the higher ``article_id``.

    All tickers are searched in one pass by joining words to tickers. Only ids and timestamps go
    through that join and the ranking; text columns are joined back for the top-ranked articles.
    """
    articles = corpus.filter(F.col("lang") == language)
    parsed_articles = add_column_with_pushdown_barrier(
        articles, "published_utc", publication_time(F.col("published_at"))
    )
    mentions = _match_watched_tickers(parsed_articles, watchlists).select(
        "ticker", "article_id", "published_utc"
    )
    newest_first = [F.desc_nulls_last("published_utc"), F.desc("article_id")]
    top_mentions = get_top_n_per_group(mentions, ["ticker"], newest_first, page_size)
    return _select_article_columns(
        top_mentions.join(articles, "article_id"), "ticker", "rank"
    )


def find_all_mentions(
    corpus: DataFrame, watchlists: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Like ``search_news``, but return every matching article for each ticker, unranked."""
    return _select_article_columns(
        _match_watched_tickers(corpus.filter(F.col("lang") == language), watchlists),
        "ticker",
    )


def _match_watched_tickers(articles: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return one row per article and watched ticker that it mentions.

    If there are too many tickers to broadcast, a bounded-size hash filter drops most non-matching
    words before the shuffle, and the join is salted to reduce skew from common words.
    """
    terms = get_watched_tickers(watchlists).select(
        "ticker", F.lower("ticker").alias("word")
    )
    text = F.concat_ws(" ", "title", "description", "content")
    words = articles.withColumn(
        "word", F.explode(F.array_distinct(lowercase_words(text)))
    )
    if is_broadcastable(terms):
        return words.join(F.broadcast(terms), "word")
    hash_bucket = F.pmod(F.xxhash64("word"), F.lit(_HASH_FILTER_SIZE)).alias("hole")
    hash_filter = F.broadcast(terms.select(hash_bucket).distinct())
    candidate_words = words.select("*", hash_bucket).join(
        hash_filter, "hole", "left_semi"
    )
    salted_words = candidate_words.withColumn(
        "salt", F.pmod(F.hash("article_id"), F.lit(_NUM_SALT_BUCKETS))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    return salted_words.join(terms.withColumn("salt", all_salts), ["word", "salt"])


def _select_article_columns(matches: DataFrame, *leading_columns: str) -> DataFrame:
    source = F.col("source.name").alias("source")
    return matches.select(
        *leading_columns, "article_id", "title", source, "published_at"
    )
