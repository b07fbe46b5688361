SELECT site_id, data_coleta, condicao_tempo, ph_kit, ph_sonda, od, turbidez, turbidez_qualitativa,
       condutividade, salinidade, precipitacao_mm, choveu, cobertura_dados_chuva
FROM fact
ORDER BY site_id, data_coleta NULLS FIRST
