-- The last bar of each poll of a watched ticker.
SELECT * FROM {{cleaned_bars}} SEMI JOIN {{watched_tickers}} USING (ticker)
QUALIFY row_number() OVER (PARTITION BY poll_id, ticker ORDER BY bar_ts DESC, bar_no DESC) = 1
