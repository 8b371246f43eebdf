SELECT ticker, poll_id, bar_ts, open, high, low, close, volume
FROM {{cleaned_bars}}
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY bar_ts DESC, polled_at DESC, poll_id DESC, bar_no DESC
) = 1
