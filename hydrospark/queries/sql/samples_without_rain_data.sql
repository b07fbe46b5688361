SELECT site_id, nomeestacao, data_coleta,
       CASE
           WHEN data_coleta IS NULL THEN 'no_date'
           WHEN nomeestacao IS NULL THEN 'no_station'
           WHEN nomeestacao NOT IN (SELECT nomeestacao FROM readings) THEN 'unknown_station'
           ELSE 'gauge_silent'
       END AS reason
FROM fact
WHERE numero_leituras IS NULL
