-- Dated daily rows with their wet flag and last wet day.
SELECT day.*, coalesce(day.precipitacao_mm > 0, false) AS choveu, wet.data AS data_ultima_chuva,
       (day.data - wet.data)::INT AS dias_desde_ultima_chuva
FROM daily AS day
ASOF LEFT JOIN (SELECT * FROM daily WHERE precipitacao_mm > 0 AND data IS NOT NULL) AS wet
    ON day.nomeestacao = wet.nomeestacao AND day.data >= wet.data
WHERE day.data IS NOT NULL
