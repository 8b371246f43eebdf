SELECT ticker, row_number() OVER (ORDER BY ticker) AS ordinal
FROM (SELECT DISTINCT ticker FROM {{daily_prices}})
