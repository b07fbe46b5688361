WITH cells AS (
    SELECT * FROM sheets UNPIVOT INCLUDE NULLS (cell FOR field IN (
        data_coleta, condicao_tempo, temperatura_agua_c, temperatura_ar_c, od, ph_kit, ph_sonda,
        amonia, nitrato, nitrito, ortofosfato, turbidez, condutividade, salinidade, tds
    ))
),
judged AS (
    SELECT site_id, field, cell,
           try_cast(regexp_extract(cell, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS number,
           cell IS NOT NULL AND CASE field
               WHEN 'condicao_tempo' THEN false
               WHEN 'data_coleta'
                   THEN try_cast(regexp_extract(cell, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
               ELSE number IS NULL
           END AS garbled,
           (field = 'condicao_tempo' AND cell NOT IN ('seco', 'chuvoso'))
               OR (field IN ('ph_kit', 'ph_sonda') AND number NOT BETWEEN 0 AND 14) AS impossible
    FROM cells
)
SELECT site_id, field, count(cell) AS filled, count(*) FILTER (garbled) AS unreadable,
       count(*) FILTER (impossible) AS out_of_domain,
       min(cell) FILTER (garbled OR impossible) AS example
FROM judged
GROUP BY ALL
