-- Each gold row with whether it was reported as transposed, and the labels its notes offer.
WITH notes AS (
    SELECT site_id, data_coleta,
           first(condicao_tempo ORDER BY noted_at DESC NULLS LAST, condicao_tempo)
               FILTER (condicao_tempo <> '') AS noted_weather,
           first(cor ORDER BY noted_at DESC NULLS LAST, cor) FILTER (cor <> '') AS noted_colour,
           first(turbidez_qualitativa ORDER BY noted_at DESC NULLS LAST, turbidez_qualitativa)
               FILTER (turbidez_qualitativa <> '') AS noted_clarity
    FROM field_notes GROUP BY ALL
)
SELECT fact.*, noted_weather, noted_colour, noted_clarity, coalesce(listed, false) AS reported
FROM fact
LEFT JOIN notes USING (site_id, data_coleta)
LEFT JOIN (SELECT DISTINCT site_id, data_coleta, true AS listed FROM swap_reports)
    USING (site_id, data_coleta)
