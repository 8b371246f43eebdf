-- The rows that a load of the price feed stores.
SELECT poll_id, ticker, strftime(bar_ts, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       open, high, low, close, whole_volume AS volume
FROM {{last_bars}}
WHERE whole_volume IS NOT NULL
