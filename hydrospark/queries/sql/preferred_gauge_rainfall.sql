WITH roles AS (
    SELECT site_id, unnest(['own', 'public']) AS gauge_role,
           unnest([own_gauge, public_gauge]) AS nomeestacao
    FROM sampling_sites
)
SELECT site_id, data, gauge_role, nomeestacao, precipitacao_mm, cobertura_dados_chuva,
       lead(precipitacao_mm) OVER preference AS other_mm
FROM roles JOIN daily USING (nomeestacao)
WHERE data IS NOT NULL AND precipitacao_mm IS NOT NULL
WINDOW preference AS (PARTITION BY site_id, data ORDER BY numero_leituras < 5, gauge_role)
QUALIFY row_number() OVER preference = 1
