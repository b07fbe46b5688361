SELECT site_id, data_coleta, count(*) AS copies, count(DISTINCT line) AS variants
FROM (SELECT * EXCLUDE unreadable_cells FROM samples) AS line
WHERE data_coleta IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
