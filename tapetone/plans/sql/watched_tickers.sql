SELECT ticker, count(DISTINCT watchlist_id) AS lists, count(*) AS entries
FROM (SELECT watchlist_id, unnest(string_split(tickers, ',')) AS ticker FROM watchlists)
WHERE ticker <> ''
GROUP BY ticker
