WITH bars AS (
    SELECT ticker, bar_ts, arg_max(close, id) AS close
    FROM {{timed_prices}}
    WHERE bar_ts IS NOT NULL AND close IS NOT NULL
    GROUP BY ticker, bar_ts
), news AS (
    SELECT id, ticker, sentiment_label,
           timezone('America/New_York', timezone('UTC', published_utc)) AS published_local
    FROM {{timed_news}}
    WHERE published_utc IS NOT NULL
)
SELECT news.*,
       earlier.bar_ts AS time_before, earlier.close AS close_before,
       later.bar_ts AS time_after, later.close AS close_after,
       (later.close - earlier.close) / nullif(earlier.close, 0) AS price_change
FROM news
ASOF LEFT JOIN bars AS earlier ON earlier.ticker = news.ticker AND published_local >= earlier.bar_ts
ASOF LEFT JOIN bars AS later ON later.ticker = news.ticker AND published_local < later.bar_ts
