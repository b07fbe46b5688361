WITH visits AS (
    SELECT site_id, data_coleta, max(from_ntu) AS from_ntu
    FROM samples
    JOIN (VALUES (0), (5), (10), (25), (50), (100), (250)) AS bands (from_ntu)
        ON turbidez >= from_ntu
    WHERE data_coleta IS NOT NULL
    GROUP BY ALL
),
closed AS (
    SELECT DISTINCT site_id, data_coleta
    FROM visits JOIN supply_closures USING (site_id)
    WHERE closed_at::DATE = data_coleta OR (closed_at < data_coleta AND reopened_at > data_coleta)
)
SELECT from_ntu, count(*) AS visits, count(closed.site_id) AS closed_visits,
       count(closed.site_id) / count(*) AS closure_rate
FROM visits LEFT JOIN closed USING (site_id, data_coleta)
GROUP BY from_ntu
