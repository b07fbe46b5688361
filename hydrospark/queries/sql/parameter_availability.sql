WITH dated AS (
    SELECT *, min(data_coleta) FILTER (value IS NOT NULL) OVER (PARTITION BY site_id, parameter)
               AS first_date
    FROM measurements WHERE data_coleta IS NOT NULL
)
SELECT site_id, parameter, first_date, max(data_coleta) FILTER (value IS NOT NULL) AS last_date,
       count(value) AS measured,
       count(*) FILTER (first_date IS NULL OR data_coleta < first_date) AS not_yet_measured,
       count(*) FILTER (value IS NULL AND data_coleta >= first_date) AS missed
FROM dated
GROUP BY ALL
