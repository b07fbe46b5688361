WITH cells AS (
    SELECT site_id, count(*) - count(value) AS null_measures,
           count(*) FILTER (parameter IN ('ph_kit', 'ph_sonda') AND value NOT BETWEEN 0 AND 14)
               AS impossible_ph,
           count(*) FILTER (value NOT BETWEEN low_fence AND high_fence) AS outlier_cells
    FROM measurements JOIN fences USING (site_id, parameter)
    GROUP BY site_id
)
SELECT site_id, count(*) AS samples,
       null_measures + 3 * count(*) - count(condicao_tempo) - count(cor)
           - count(turbidez_qualitativa) AS null_cells,
       sum(unreadable_cells)::BIGINT AS unreadable_cells,
       impossible_ph + count(*) FILTER (condicao_tempo NOT IN ('seco', 'chuvoso'))
           AS out_of_domain_cells,
       count(data_coleta) - count(DISTINCT data_coleta) AS surplus_rows,
       count(*) - count(choveu) AS without_rain_data,
       count(*) FILTER (
           (condicao_tempo = 'seco' AND choveu) OR (condicao_tempo = 'chuvoso' AND NOT choveu)
       ) AS weather_conflicts,
       outlier_cells
FROM fact JOIN cells USING (site_id)
GROUP BY site_id, null_measures, impossible_ph, outlier_cells
