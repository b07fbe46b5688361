SELECT DISTINCT nomeestacao, reading_time, mm::DOUBLE AS rain_mm FROM readings
