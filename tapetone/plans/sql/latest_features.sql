SELECT * FROM {{feature_table}}
QUALIFY date = max(date) OVER (PARTITION BY ticker)
