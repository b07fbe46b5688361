WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY nomeestacao, reading_time ORDER BY received_at DESC, mm DESC NULLS LAST
           ) = 1 AS kept
    FROM readings
)
SELECT nomeestacao, data, round(sum(mm) FILTER (kept), 1)::DOUBLE AS precipitacao_mm,
       count(*) FILTER (kept) AS numero_leituras,
       if(numero_leituras < 5, 'baixa', 'adequada') AS cobertura_dados_chuva,
       round(sum(mm), 1)::DOUBLE AS delivered_mm, count(*) AS delivered_readings
FROM ranked
GROUP BY nomeestacao, data
