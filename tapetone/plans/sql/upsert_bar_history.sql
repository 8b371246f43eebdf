WITH held AS (
    SELECT ticker, bar_ts, open, high, low, close, volume
    FROM {{timed_prices}}
    WHERE bar_ts IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY ticker, bar_ts)
), fed AS (
    SELECT ticker, bar_ts, open, high, low, close, whole_volume AS volume
    FROM {{cleaned_bars}}
    WHERE whole_volume IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_ts ORDER BY polled_at DESC, poll_id DESC, bar_no DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM held ANTI JOIN fed USING (ticker, bar_ts)
UNION ALL SELECT *, 'updated' FROM fed SEMI JOIN held USING (ticker, bar_ts)
UNION ALL SELECT *, 'inserted' FROM fed ANTI JOIN held USING (ticker, bar_ts)
