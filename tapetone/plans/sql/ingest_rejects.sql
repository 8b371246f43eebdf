SELECT 'prices' AS feed, poll_id AS record_id, ticker, 'bad_volume' AS reason
FROM {{last_bars}}
WHERE whole_volume IS NULL
UNION ALL
SELECT 'news', response_id, ticker, reason
FROM {{parsed_responses}} SEMI JOIN {{watched_tickers}} USING (ticker)
WHERE reason IS NOT NULL
