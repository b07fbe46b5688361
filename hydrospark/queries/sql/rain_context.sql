SELECT nomeestacao, data, precipitacao_mm, choveu, data_ultima_chuva, dias_desde_ultima_chuva
FROM context
