-- The silver daily table.
SELECT nomeestacao, reading_time::DATE AS data, round(sum(mm), 1)::DOUBLE AS precipitacao_mm,
       count(*) AS numero_leituras, if(count(*) < 5, 'baixa', 'adequada') AS cobertura_dados_chuva
FROM gauge_lines
WHERE nomeestacao IS NOT NULL
GROUP BY ALL
