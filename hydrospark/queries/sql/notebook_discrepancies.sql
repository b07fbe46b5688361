WITH typed AS (
    SELECT site_id, data_coleta, typed_at,
           try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (site_id, data_coleta, typed_at)), '^ *([+-]?[0-9.]+) *$', 1
           ) AS DOUBLE)
    FROM notebook_entries
), latest AS (
    SELECT DISTINCT ON (site_id, data_coleta) *, [tds, salinidade] AS pair
    FROM typed
    ORDER BY ALL DESC NULLS LAST
), noted AS (
    UNPIVOT latest ON COLUMNS(* EXCLUDE (site_id, data_coleta, typed_at, pair))
    INTO NAME parameter VALUE notebook_value
), written AS (
    SELECT * FROM (SELECT *, [salinidade, tds] AS pair FROM samples)
    UNPIVOT INCLUDE NULLS (sheet_value FOR parameter IN (
        temperatura_agua_c, temperatura_ar_c, od, ph_kit, ph_sonda, amonia, nitrato, nitrito,
        ortofosfato, turbidez, condutividade, salinidade, tds
    ))
)
SELECT site_id, data_coleta, parameter, sheet_value, notebook_value,
       CASE
           WHEN sheet_value IS NULL THEN 'missing'
           WHEN parameter IN ('salinidade', 'tds')
               AND written.pair[1] = noted.pair[1] AND written.pair[2] = noted.pair[2]
               THEN 'transposed'
           WHEN split_part(printf('%.8e', sheet_value), 'e', 1)
               = split_part(printf('%.8e', notebook_value), 'e', 1) THEN 'decimal_shift'
           ELSE 'different'
       END AS kind,
       count(*) AS lines
FROM written JOIN noted USING (site_id, data_coleta, parameter)
WHERE sheet_value IS DISTINCT FROM notebook_value
GROUP BY ALL
