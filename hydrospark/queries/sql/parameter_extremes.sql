SELECT site_id, parameter, extreme, value, data_coleta, condicao_tempo, precipitacao_mm
FROM fact_values, (VALUES ('min', 1), ('max', -1)) AS ends (extreme, direction)
WHERE data_coleta IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, parameter, extreme
    ORDER BY value * direction, data_coleta, condicao_tempo NULLS LAST, precipitacao_mm NULLS LAST
) = 1
