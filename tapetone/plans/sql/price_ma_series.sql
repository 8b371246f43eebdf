SELECT ticker, date, day_close, ma_7, ma_14 FROM {{feature_table}}
