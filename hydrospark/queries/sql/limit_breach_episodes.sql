WITH dates AS (
    SELECT site_id, parameter, data_coleta, count(*) FILTER (value < lo OR value > hi) > 0 AS breach
    FROM measurements JOIN limits USING (parameter)
    WHERE data_coleta IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (NOT breach) OVER series AS run,
           lead(data_coleta) OVER series AS next_date
    FROM dates
    WINDOW series AS (PARTITION BY site_id, parameter ORDER BY data_coleta)
)
SELECT site_id, parameter, min(data_coleta) AS first_date, max(data_coleta) AS last_date,
       count(*) AS breach_dates, last(next_date ORDER BY data_coleta) AS recovered_on
FROM runs
WHERE breach
GROUP BY site_id, parameter, run
