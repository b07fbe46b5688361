SELECT load_id, site_id, nomeestacao,
       try_cast(regexp_extract(data_coleta, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS data_coleta,
       condicao_tempo, cor, turbidez_qualitativa,
       try_cast(regexp_extract(
           COLUMNS(* EXCLUDE (
               load_id, site_id, nomeestacao, data_coleta, condicao_tempo, cor, turbidez_qualitativa
           )),
           '^ *([+-]?[0-9.]+) *$', 1
       ) AS DOUBLE)
FROM loads
WHERE load_id = (
    SELECT load_id FROM load_log WHERE loaded_at <= TIMESTAMP '2026-01-01 00:00:00'
    ORDER BY loaded_at DESC, load_id DESC LIMIT 1
)
