-- The gold table, without its provenance.
SELECT samples.*, precipitacao_mm, choveu, dias_desde_ultima_chuva, numero_leituras,
       cobertura_dados_chuva
FROM samples
LEFT JOIN context ON samples.nomeestacao = context.nomeestacao AND data_coleta = data
