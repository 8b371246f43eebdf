"""Parsing of raw news search responses and the articles in their JSON bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tapetone.functions.times import clock_time, truncate_to_hour
from tapetone.schemas import NEWS_RESPONSES, RESPONSE_BODY
from tapetone.session import add_column_with_pushdown_barrier

ARTICLE_KEY = ("response_id", "article_no")
ARTICLE_DEDUP_KEY = ("ticker", "headline", "source", "published_at")

# Number of articles requested per API call.
PAGE_SIZE = 10

_FIRST_ERROR_STATUS = 400
_TOO_MANY_REQUESTS = 429

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse response bodies and deduplicate by ``response_id``.

    An accepted response has a null ``reason`` and its ``articles``; ``received`` counts them and
    ``titled`` counts those with a title. A rejected one has no articles but keeps its ``raw``
    content. Bodies are parsed before the shuffle so that only the required fields are shuffled.
    """
    success_body = F.when(F.col("status") < _FIRST_ERROR_STATUS, F.col("body"))
    parsed = add_column_with_pushdown_barrier(
        responses, "json", _parse_in_envelope(success_body, RESPONSE_BODY)
    )
    page = F.get("json.pages", 0)
    # A field with a type mismatch parses as null but is flagged as corrupt, like a syntax error.
    # Re-parsing only the flagged bodies with an empty schema distinguishes the two cases.
    is_valid_body = _is_single_json_object(F.col("json")) | _is_single_json_object(
        _parse_in_envelope(F.col("body"), StructType())
    )
    reason = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") >= _FIRST_ERROR_STATUS, "bad_status")
        .when(~is_valid_body, "bad_body")
    )
    articles = F.coalesce(F.when(reason.isNull(), page["articles"]), F.array())
    return parsed.select(
        "response_id",
        "ticker",
        "status",
        "fetched_at",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.to_json(F.struct(*NEWS_RESPONSES.names))).alias(
            "raw"
        ),
        articles.alias("articles"),
        F.size(articles).alias("received"),
        F.size(F.filter(articles["title"], is_title)).alias("titled"),
    ).dropDuplicates(["response_id"])


def is_title(text: Column) -> Column:
    """Return a filter condition that matches non-null, non-empty titles."""
    return text != ""


def get_rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the rejected responses as quarantine records."""
    rejected = parsed_responses.filter(F.col("reason").isNotNull())
    return rejected.select(
        F.col("response_id").alias("record_id"), "ticker", "reason", "raw"
    )


def flatten_articles(parsed_responses: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per article, including untitled articles."""
    articles = parsed_responses.select(
        "*", F.posexplode("articles").alias("article_no", "article")
    )
    return articles.select(
        *ARTICLE_KEY,
        "ticker",
        F.col("article.title").alias("title"),
        F.col("article.source.name").alias("source"),
        F.col("article.publishedAt").alias("published_at"),
        "fetched_at",
    )


def extract_headlines(articles: DataFrame) -> DataFrame:
    """Keep the articles that have a title and rename ``title`` to ``headline``."""
    return articles.filter(is_title(F.col("title"))).withColumnRenamed(
        "title", "headline"
    )


def compute_load_counts(parsed_responses: DataFrame) -> DataFrame:
    """Count each ticker's responses, rejected responses, articles received and articles to store."""
    return parsed_responses.groupBy("ticker").agg(
        F.count("*").alias("responses"),
        F.count("reason").alias("rejected"),
        F.sum("received").alias("received"),
        F.sum("titled").alias("stored"),
    )


def compute_feed_health(
    parsed_responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count failures, rate-limited requests, and empty and full pages per fetch hour.

    A full page may be truncated, so many full pages indicate a need for more frequent polling.
    """
    article_count = F.when(F.col("reason").isNull(), F.col("received"))
    return (
        parsed_responses.withColumn("fetched_utc", clock_time(F.col("fetched_at")))
        .filter(F.col("fetched_utc").isNotNull())
        .groupBy(truncate_to_hour(F.col("fetched_utc")).alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count("reason").alias("rejected"),
            F.count_if(F.col("status") == _TOO_MANY_REQUESTS).alias("rate_limited"),
            F.count_if(article_count == 0).alias("empty_pages"),
            F.count_if(article_count >= page_size).alias("full_pages"),
        )
    )


def _parse_in_envelope(body: Column, schema: StructType) -> Column:
    """Wrap a body in a JSON envelope as the only element of ``pages``, then parse it.

    Spark's parser stops after the first JSON value, so it accepts trailing content. Inside the
    envelope, trailing content causes a syntax error, a second page or a missing ``ended`` marker.
    """
    envelope_schema = (
        StructType().add("pages", ArrayType(schema)).add("ended", "boolean")
    )
    wrapped_json = F.concat(F.lit('{"pages":['), body, F.lit('],"ended":true}'))
    return F.from_json(
        wrapped_json, envelope_schema.add("error", "string"), _STRICT_JSON_OPTIONS
    )


def _is_single_json_object(envelope: Column) -> Column:
    pages = envelope["pages"]
    is_well_formed = (
        envelope["error"].isNull() & envelope["ended"] & (F.size(pages) == 1)
    )
    return is_well_formed.eqNullSafe(True) & F.get(pages, 0).isNotNull()
