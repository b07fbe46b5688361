SELECT nomeestacao, min(data) AS first_date, max(data) AS last_date,
       count(*) FILTER (numero_leituras >= 5) AS adequate_days,
       count(*) FILTER (numero_leituras < 5) AS low_days,
       last_date - first_date + 1 - count(*) AS absent_days,
       adequate_days / (last_date - first_date + 1) AS adequate_share
FROM daily
WHERE data IS NOT NULL
GROUP BY nomeestacao
