WITH uploads AS (
    SELECT load_id, row_number() OVER (ORDER BY load_id) AS place,
           lead(load_id) OVER (ORDER BY load_id) AS next_load
    FROM (SELECT DISTINCT load_id FROM loads)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY line ORDER BY load_id) AS run
    FROM (SELECT DISTINCT load_id, struct_pack(*COLUMNS(* EXCLUDE load_id)) AS line FROM loads)
    JOIN uploads USING (load_id)
)
SELECT line.*, from_load, until_load
FROM (
    SELECT line, min(load_id) AS from_load, last(next_load ORDER BY load_id) AS until_load
    FROM runs GROUP BY line, run
)
