WITH cells AS (
    SELECT * FROM sheets UNPIVOT INCLUDE NULLS (cell FOR field IN (
        temperatura_agua_c, temperatura_ar_c, od, ph_kit, ph_sonda, amonia, nitrato, nitrito,
        ortofosfato, turbidez, condutividade, salinidade, tds
    ))
)
SELECT site_id, field, count(cell) AS filled,
       count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *')) AS whole_cells,
       count(*) FILTER (regexp_full_match(cell, ' *[+-]?(\d+\.\d*|\.\d+) *')) AS decimal_cells,
       CASE
           WHEN filled = 0 THEN 'empty'
           WHEN whole_cells + decimal_cells < filled THEN 'string'
           WHEN decimal_cells > 0 THEN 'double'
           ELSE 'int'
       END AS inferred_type
FROM cells
GROUP BY site_id, field
