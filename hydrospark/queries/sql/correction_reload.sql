WITH cells AS (
    SELECT site_id, data_coleta, precipitacao_mm, reported,
           unnest(['salinidade', 'tds', 'condicao_tempo', 'cor', 'turbidez_qualitativa']) AS field,
           unnest([salinidade, tds]) AS old_number,
           unnest([tds, salinidade]) AS new_number,
           unnest([
               NULL, NULL,
               if(condicao_tempo IS NULL, noted_weather, NULL),
               if(cor IS NULL, noted_colour, NULL),
               if(turbidez_qualitativa IS NULL, noted_clarity, NULL)
           ]) AS new_label
    FROM corrected
)
SELECT site_id, data_coleta, field, old_number, new_number, new_label, precipitacao_mm
FROM cells
WHERE (reported AND old_number IS DISTINCT FROM new_number) OR new_label IS NOT NULL
