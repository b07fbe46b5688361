WITH before AS (
    SELECT nomeestacao, data_coleta,
           sum(precipitacao_mm) FILTER (data_coleta - data <= 3) AS rain_3d_mm,
           count(precipitacao_mm) FILTER (data_coleta - data <= 3) AS known_3d,
           sum(precipitacao_mm) AS rain_5d_mm, count(precipitacao_mm) AS known_5d
    FROM (SELECT DISTINCT nomeestacao, data_coleta FROM samples) JOIN daily USING (nomeestacao)
    WHERE data_coleta - data BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT site_id, nomeestacao, data_coleta, rain_3d_mm, coalesce(known_3d, 0)::INT AS known_days_3d,
       rain_5d_mm, coalesce(known_5d, 0)::INT AS known_days_5d
FROM samples LEFT JOIN before USING (nomeestacao, data_coleta)
