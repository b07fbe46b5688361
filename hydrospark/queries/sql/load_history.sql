WITH sizes AS (
    SELECT load_id, loaded_at, nullif(note, '') AS note, count(site_id) AS row_count,
           count(DISTINCT site_id) AS sites
    FROM load_log FULL JOIN loads USING (load_id)
    GROUP BY ALL
)
SELECT *, row_count - lag(row_count) OVER (ORDER BY load_id) AS row_change FROM sizes
