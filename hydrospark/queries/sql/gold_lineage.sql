WITH first_loads AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE load_id)) AS line, min(load_id) AS load_id
    FROM loads GROUP BY ALL
),
lines AS (
    SELECT row_number() OVER () AS line_id, struct_pack(*COLUMNS(*)) AS line, site_id, nomeestacao,
           try_cast(nullif(regexp_extract(data_coleta, '^ *(\d{4}-\d\d-\d\d) *$', 1), '') AS DATE)
               AS data
    FROM sheets
)
SELECT site_id, nomeestacao, data AS data_coleta, load_id AS first_load_id,
       loaded_at AS first_loaded_at, source_file, count(reading_time) AS readings,
       sum(mm)::DOUBLE AS file_mm, max(received_at) AS last_received_at
FROM lines
LEFT JOIN first_loads ON lines.line IS NOT DISTINCT FROM first_loads.line
LEFT JOIN load_log USING (load_id)
LEFT JOIN readings USING (nomeestacao, data)
GROUP BY line_id, site_id, nomeestacao, data, load_id, loaded_at, source_file
