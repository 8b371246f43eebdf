-- Stored prices with NaN as null, and their time and date where the text is readable.
SELECT *, CAST(bar_ts AS DATE) AS date
FROM (
    SELECT id, ticker, "timestamp", volume,
           if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
                 AND "timestamp" >= '0001'
                THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS bar_ts
    FROM stock_prices
)
