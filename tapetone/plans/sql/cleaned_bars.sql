-- Feed bars with NaN as null, and their volume as a whole number where it fits.
SELECT poll_id, ticker, polled_at, bar_no, bar_ts,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       if(isnan(volume), NULL, volume) AS volume,
       TRY_CAST(trunc(volume) AS BIGINT) AS whole_volume
FROM price_bars
