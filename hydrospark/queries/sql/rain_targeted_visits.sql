SELECT site_id, visit.nomeestacao, data_coleta, visit.precipitacao_mm AS actual_mm,
       data AS best_date, wet.precipitacao_mm AS best_mm, (data - data_coleta)::INT AS shift_days
FROM (SELECT DISTINCT site_id, nomeestacao, data_coleta, precipitacao_mm FROM fact) AS visit
LEFT JOIN (SELECT * FROM daily WHERE precipitacao_mm > 0) AS wet
    ON wet.nomeestacao = visit.nomeestacao AND data BETWEEN data_coleta - 3 AND data_coleta + 3
WHERE visit.nomeestacao IS NOT NULL AND data_coleta IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, visit.nomeestacao, data_coleta
    ORDER BY best_mm DESC, abs(shift_days), data
) = 1
