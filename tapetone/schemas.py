"""Explicit schemas for all file-based inputs and tables. Schema inference is never used."""

from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

PRICE_COLUMNS = ("open", "high", "low", "close")

WATCHLISTS = (
    StructType().add("watchlist_id", "long", False).add("tickers", "string", False)
)

PRICE_BARS = (
    StructType()
    .add("poll_id", "long", False)
    .add("ticker", "string", False)
    .add("polled_at", "timestamp_ntz", False)
    .add("bar_no", "integer", False)
    .add("bar_ts", "timestamp_ntz", False)
    .add("open", "double")
    .add("high", "double")
    .add("low", "double")
    .add("close", "double")
    .add("volume", "double")
)

NEWS_RESPONSES = (
    StructType()
    .add("response_id", "long", False)
    .add("ticker", "string", False)
    .add("status", "integer")
    .add("body", "string")
    .add("fetched_at", "string", False)
)

RESPONSE_BODY = StructType().add(
    "articles",
    ArrayType(
        StructType()
        .add("title", "string")
        .add("source", StructType().add("name", "string"))
        .add("publishedAt", "string")
    ),
)

NEWS_ARTICLES = (
    StructType()
    .add("article_id", "long", False)
    .add("source", StructType().add("id", "string").add("name", "string"))
    .add("title", "string")
    .add("description", "string")
    .add("content", "string")
    .add("lang", "string")
    .add("published_at", "string")
)

STOCK_PRICES = (
    StructType()
    .add("id", "long", False)
    .add("ticker", "string", False)
    .add("timestamp", "string", False)
    .add("open", "double")
    .add("high", "double")
    .add("low", "double")
    .add("close", "double")
    .add("volume", "long")
)

NEWS_SENTIMENT = (
    StructType()
    .add("id", "long", False)
    .add("ticker", "string", False)
    .add("headline", "string", False)
    .add("source", "string")
    .add("published_at", "string")
    .add("sentiment_score", "double")
    .add("sentiment_label", "string")
    .add("fetched_at", "string")
)

# Lineage columns that identify each row's source record. They are stored with the data columns
# so that a retried load can skip rows it has already written.
PRICE_ORIGIN = StructType().add("poll_id", "long")
NEWS_ORIGIN = (
    StructType()
    .add("response_id", "long")
    .add("article_no", "integer")
    .add("article_id", "long")
)

QUARANTINE = (
    StructType()
    .add("feed", "string", False)
    .add("record_id", "long")
    .add("ticker", "string")
    .add("reason", "string", False)
    .add("raw", "string")
    .add("file", "string")
    .add("fingerprint", "string", False)
)

LEXICON = (
    StructType()
    .add("token", "string", False)
    .add("kind", "string", False)
    .add("valence", "double", False)
)

EMOJI_DESCRIPTIONS = (
    StructType().add("emoji", "string", False).add("description", "string", False)
)

INFORMAL_HEADLINES = (
    StructType().add("id", "long", False).add("headline", "string", False)
)

MODEL_COLUMNS = (
    StructType().add("feature_name", "string", False).add("slot", "integer", False)
)

FOREST_TREES = (
    StructType()
    .add("tree_id", "long", False)
    .add("left_child", ArrayType(IntegerType()), False)
    .add("right_child", ArrayType(IntegerType()), False)
    .add("split_feature", ArrayType(StringType()), False)
    .add("threshold", ArrayType(DoubleType()), False)
    .add("up_share", ArrayType(DoubleType()), False)
)

FEATURES = (
    StructType()
    .add("ticker", "string", False)
    .add("date", "date", False)
    .add("day_open", "double")
    .add("day_close", "double")
    .add("day_high", "double")
    .add("day_low", "double")
    .add("day_volume", "long")
    .add("daily_return", "double")
    .add("ma_7", "double")
    .add("ma_14", "double")
    .add("volatility_7", "double")
    .add("avg_sentiment", "double")
    .add("num_articles", "long")
    .add("positive_ratio", "double")
)

DAY_TOTALS = (
    StructType()
    .add("ticker", "string", False)
    .add("date", "date", False)
    .add("open", "double")
    .add("open_order", "decimal(38,0)")
    .add("close", "double")
    .add("close_order", "decimal(38,0)")
    .add("high", "double")
    .add("low", "double")
    .add("volume", "decimal(38,0)")
    .add("bars", "long")
    .add("score_sum", "double")
    .add("scored", "long")
    .add("positives", "long")
    .add("articles", "long")
)

DAILY_SENTIMENT = (
    StructType()
    .add("ticker", "string", False)
    .add("date", "date", False)
    .add("avg_sentiment", "double")
    .add("num_articles", "long")
    .add("positive_ratio", "double")
)

PREDICTIONS = (
    StructType()
    .add("ticker", "string", False)
    .add("date", "date", False)
    .add("prediction", "integer")
    .add("p_down", "double")
    .add("p_up", "double")
    .add("direction", "string")
    .add("confidence", "double")
)

RECENT_HEADLINES = (
    StructType()
    .add("ticker", "string", False)
    .add("rank", "integer", False)
    .add("id", "long", False)
    .add("published_utc", "timestamp_ntz")
    .add("headline", "string")
    .add("sentiment_label", "string")
    .add("source", "string")
)

DISTINCT_ARTICLES = (
    StructType()
    .add("ticker", "string", False)
    .add("headline", "string", False)
    .add("source", "string")
    .add("published_at", "string")
)

BAR_HISTORY = (
    StructType()
    .add("ticker", "string", False)
    .add("bar_ts", "timestamp_ntz", False)
    .add("open", "double")
    .add("high", "double")
    .add("low", "double")
    .add("close", "double")
    .add("volume", "long")
    .add("action", "string", False)
)


def get_required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns."""
    return [field.name for field in schema if not field.nullable]
