SELECT response_id, CAST(place - 1 AS INTEGER) AS article_no, ticker,
       article ->> '$.title' AS title,
       article ->> '$.source.name' AS source,
       article ->> '$.publishedAt' AS published_at,
       fetched_at
FROM (
    SELECT *, unnest(articles) AS article, generate_subscripts(articles, 1) AS place
    FROM {{parsed_responses}}
)
