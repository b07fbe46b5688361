SELECT site_id, data_coleta, condicao_tempo, choveu, numero_leituras, cobertura_dados_chuva,
       CASE
           WHEN choveu IS NULL OR coalesce(condicao_tempo, '') NOT IN ('seco', 'chuvoso')
               THEN 'unknown'
           WHEN condicao_tempo = 'chuvoso' AND NOT choveu THEN 'field_only'
           WHEN condicao_tempo = 'seco' AND choveu THEN 'gauge_only'
           ELSE 'agree'
       END AS verdict
FROM fact
