SELECT site_id, data_coleta,
       coalesce(c.condicao_tempo, noted_weather) AS condicao_tempo,
       coalesce(c.cor, noted_colour) AS cor,
       coalesce(c.turbidez_qualitativa, noted_clarity) AS turbidez_qualitativa,
       turbidez,
       (c.condicao_tempo IS NULL AND noted_weather IS NOT NULL)
           OR (c.cor IS NULL AND noted_colour IS NOT NULL)
           OR (c.turbidez_qualitativa IS NULL AND noted_clarity IS NOT NULL) AS backfilled
FROM corrected AS c
