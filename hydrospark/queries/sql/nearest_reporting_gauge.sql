WITH reliable AS (
    SELECT nomeestacao, data AS data_coleta, precipitacao_mm
    FROM daily WHERE numero_leituras >= 5 AND precipitacao_mm IS NOT NULL
),
uncovered AS (
    SELECT site_id, data_coleta FROM samples WHERE data_coleta IS NOT NULL
    EXCEPT
    SELECT site_id, data_coleta FROM samples JOIN reliable USING (nomeestacao, data_coleta)
),
distances AS (
    SELECT site_id, nomeestacao, round(2 * 6371 * asin(least(1, sqrt(
               sin(radians(g.latitude - s.latitude) / 2) ** 2
               + cos(radians(s.latitude)) * cos(radians(g.latitude))
                   * sin(radians(g.longitude - s.longitude) / 2) ** 2
           ))), 6) AS distance_km
    FROM sampling_sites AS s, gauges AS g
    WHERE abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
      AND abs(g.latitude) <= 90 AND abs(g.longitude) <= 180
),
nearest AS (
    SELECT * FROM uncovered
    JOIN distances USING (site_id)
    JOIN reliable USING (nomeestacao, data_coleta)
    WHERE distance_km <= 20
    QUALIFY row_number() OVER (
        PARTITION BY site_id, data_coleta ORDER BY distance_km, nomeestacao
    ) = 1
)
SELECT site_id, data_coleta, nomeestacao, distance_km, precipitacao_mm
FROM uncovered LEFT JOIN nearest USING (site_id, data_coleta)
