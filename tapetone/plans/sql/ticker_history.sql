SELECT *, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS day_no
FROM {{feature_table}}
WHERE ticker = (SELECT ticker FROM {{ticker_list}} WHERE ordinal = 1)
