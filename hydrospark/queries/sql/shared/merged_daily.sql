-- The dated daily rows once the bulletins are merged in.
WITH incoming AS (
    SELECT nomeestacao, reading_time::DATE AS data, round(sum(mm), 1)::DOUBLE AS precipitacao_mm,
           count(*) AS numero_leituras,
           if(count(*) < 5, 'baixa', 'adequada') AS cobertura_dados_chuva, file_name
    FROM bulletin_lines
    WHERE accepted AND nomeestacao IS NOT NULL AND reading_time IS NOT NULL
    GROUP BY nomeestacao, data, file_name, received_at
    QUALIFY row_number() OVER (
        PARTITION BY nomeestacao, data ORDER BY received_at DESC, file_name DESC
    ) = 1
)
SELECT daily.*, 'kept' AS action, NULL AS file_name
FROM daily ANTI JOIN incoming USING (nomeestacao, data)
WHERE data IS NOT NULL
UNION ALL BY NAME
SELECT incoming.*, if(daily.numero_leituras IS NULL, 'inserted', 'updated') AS action
FROM incoming LEFT JOIN daily USING (nomeestacao, data)
