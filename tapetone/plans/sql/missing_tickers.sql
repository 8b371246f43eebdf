SELECT ticker, lists FROM {{watched_tickers}} ANTI JOIN price_bars USING (ticker)
