WITH stations AS (
    SELECT nomeestacao, max(reading_time) AS last_reading_at, max(data) AS data, count(*) AS total,
           count(*) FILTER (received_at > reading_time + INTERVAL 24 HOUR) AS late_readings
    FROM readings GROUP BY nomeestacao
)
SELECT nomeestacao, last_reading_at, precipitacao_mm AS latest_day_mm, data_ultima_chuva,
       dias_desde_ultima_chuva, total AS readings, late_readings
FROM stations JOIN context USING (nomeestacao, data)
