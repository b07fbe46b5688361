WITH trusted AS (
    SELECT * FROM context WHERE numero_leituras >= 5 AND precipitacao_mm IS NOT NULL
)
SELECT v.site_id, v.data_coleta, v.nomeestacao, f.data AS advised_date, f.rain_chance,
       visited.choveu AS wet_as_visited, advised.choveu AS wet_as_advised
FROM samples AS v
LEFT JOIN standing_forecasts AS f
    ON f.nomeestacao = v.nomeestacao AND f.data - f.lead_days = v.data_coleta - 1
LEFT JOIN trusted AS visited ON visited.nomeestacao = v.nomeestacao AND visited.data = v.data_coleta
LEFT JOIN trusted AS advised ON advised.nomeestacao = v.nomeestacao AND advised.data = f.data
WHERE v.data_coleta IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY v.site_id, v.data_coleta, v.nomeestacao ORDER BY f.rain_chance DESC, f.data
) = 1
