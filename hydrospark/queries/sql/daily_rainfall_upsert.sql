SELECT * FROM merged_daily
