WITH visits AS (
    SELECT *, data_coleta - lag(data_coleta) OVER (
               PARTITION BY site_id, nomeestacao ORDER BY data_coleta
           ) AS spacing
    FROM (SELECT DISTINCT site_id, nomeestacao, data_coleta, choveu FROM fact)
    WHERE nomeestacao IS NOT NULL AND data_coleta IS NOT NULL
),
calendars AS (
    SELECT site_id, nomeestacao, count(*) AS visits, count(*) FILTER (choveu) AS wet_days_sampled,
           min(data_coleta) AS first_date, max(data_coleta) AS last_date,
           avg(spacing) AS mean_spacing_days, max(spacing)::INT AS max_spacing_days
    FROM visits GROUP BY ALL
),
counted AS (
    SELECT *, (
        SELECT count(*) FROM daily
        WHERE daily.nomeestacao = calendars.nomeestacao AND precipitacao_mm > 0
          AND data BETWEEN first_date AND last_date
    ) AS wet_days
    FROM calendars
)
SELECT site_id, nomeestacao, visits, wet_days, wet_days_sampled,
       wet_days_sampled / nullif(wet_days, 0) AS capture_ratio, mean_spacing_days, max_spacing_days
FROM counted
