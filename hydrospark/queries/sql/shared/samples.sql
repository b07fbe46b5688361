-- Typed sheet lines.
WITH typed AS (
    SELECT site_id, nomeestacao,
           try_cast(nullif(regexp_extract(data_coleta, '^ *(\d{4}-\d\d-\d\d) *$', 1), '') AS DATE)
               AS data_coleta,
           condicao_tempo, cor, turbidez_qualitativa,
           try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (
                   site_id, nomeestacao, data_coleta, condicao_tempo, cor, turbidez_qualitativa
               )),
               '^ *([+-]?[0-9.]+) *$', 1
           ) AS DOUBLE),
           list_count([*COLUMNS(* EXCLUDE (
               site_id, nomeestacao, condicao_tempo, cor, turbidez_qualitativa
           ))]) AS written
    FROM sheets
)
SELECT * EXCLUDE written,
       (written - (data_coleta IS NOT NULL)::INT - list_count([
           temperatura_agua_c, temperatura_ar_c, od, ph_kit, ph_sonda, amonia, nitrato, nitrito,
           ortofosfato, turbidez, condutividade, salinidade, tds
       ]))::INT AS unreadable_cells
FROM typed
