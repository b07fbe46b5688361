SELECT * FROM daily WHERE data IS NOT NULL
