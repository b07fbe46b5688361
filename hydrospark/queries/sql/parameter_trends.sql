WITH monthly AS (
    SELECT site_id, parameter, year(data_coleta) * 12 + month(data_coleta) AS month,
           round(median(value), 6) AS level
    FROM measurements WHERE data_coleta IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT site_id, parameter, count(DISTINCT a.month) + 1 AS months,
       sum(sign(b.level - a.level))::BIGINT AS kendall_s,
       median((b.level - a.level) / (b.month - a.month)) AS slope_per_month
FROM monthly AS a JOIN monthly AS b USING (site_id, parameter)
WHERE a.month < b.month
GROUP BY site_id, parameter
HAVING months >= 4
