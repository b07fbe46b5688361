SELECT site_id, nomeestacao, data_coleta, turbidez, precipitacao_mm, choveu, numero_leituras,
       cobertura_dados_chuva
FROM fact
