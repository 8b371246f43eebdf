-- Each English article with every watched ticker that it mentions.
WITH pieces AS (
    SELECT article_id,
           unnest(string_split_regex(concat_ws(' ', title, description, content), '[[:space:]]'))
               AS piece
    FROM news_articles
    WHERE lang = 'en'
)
SELECT DISTINCT ticker, article_id
FROM pieces JOIN {{watched_tickers}}
  ON lower(regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) = lower(ticker)
