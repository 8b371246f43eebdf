SELECT id, published_utc, date, fetched_utc,
       date_diff('second', date_trunc('second', published_utc), fetched_utc) AS delay_seconds
FROM {{timed_news}}
