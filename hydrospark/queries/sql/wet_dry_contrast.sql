SELECT site_id, parameter, condicao_tempo, count(*) AS measured, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM measurements
WHERE condicao_tempo IN ('seco', 'chuvoso') AND value IS NOT NULL
GROUP BY ALL
