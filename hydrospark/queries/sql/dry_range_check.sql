WITH cells AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM fact_values)
SELECT s.site_id, s.data_coleta, s.dias_desde_ultima_chuva, s.parameter, s.value,
       min(dry.value) AS dry_min, max(dry.value) AS dry_max,
       s.value BETWEEN dry_min AND dry_max AS within_range
FROM cells AS s
LEFT JOIN (SELECT * FROM cells WHERE condicao_tempo = 'seco') AS dry
    ON dry.site_id = s.site_id AND dry.parameter = s.parameter AND dry.id <> s.id
WHERE s.dias_desde_ultima_chuva BETWEEN 1 AND 5
GROUP BY s.id, s.site_id, s.data_coleta, s.dias_desde_ultima_chuva, s.parameter, s.value
