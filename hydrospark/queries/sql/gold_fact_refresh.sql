WITH fresh AS (
    SELECT *, coalesce(precipitacao_mm > 0, false) AS choveu,
           (data - max(data) FILTER (precipitacao_mm > 0) OVER (
               PARTITION BY nomeestacao ORDER BY data
           ))::INT AS dias_desde_ultima_chuva
    FROM merged_daily
)
SELECT site_id, fact.nomeestacao, data_coleta, fresh.precipitacao_mm, fresh.choveu,
       fresh.dias_desde_ultima_chuva, fresh.numero_leituras, fresh.cobertura_dados_chuva,
       fact.precipitacao_mm AS old_precipitacao_mm,
       fact.dias_desde_ultima_chuva AS old_dias_desde_ultima_chuva
FROM fact LEFT JOIN fresh ON fact.nomeestacao = fresh.nomeestacao AND data_coleta = data
WHERE fact.precipitacao_mm IS DISTINCT FROM fresh.precipitacao_mm
   OR fact.dias_desde_ultima_chuva IS DISTINCT FROM fresh.dias_desde_ultima_chuva
   OR fact.numero_leituras IS DISTINCT FROM fresh.numero_leituras
