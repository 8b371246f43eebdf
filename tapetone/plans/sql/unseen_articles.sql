-- The rows that a load of the news feed stores when it keeps no repeats.
SELECT * FROM {{loaded_news}} AS offered
WHERE NOT EXISTS (
    FROM news_sentiment AS held
    WHERE held.ticker = offered.ticker AND held.headline = offered.headline
      AND held.source IS NOT DISTINCT FROM offered.source
      AND held.published_at IS NOT DISTINCT FROM offered.published_at
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, headline, source, published_at ORDER BY fetched_at, response_id, article_no
) = 1
