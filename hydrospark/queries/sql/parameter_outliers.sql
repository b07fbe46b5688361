SELECT site_id, data_coleta, parameter, value, low_fence, high_fence, condicao_tempo,
       precipitacao_mm, dias_desde_ultima_chuva
FROM fact_values JOIN fences USING (site_id, parameter)
WHERE value < low_fence OR value > high_fence
