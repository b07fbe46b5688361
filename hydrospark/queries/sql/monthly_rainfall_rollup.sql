WITH scoped AS (
    SELECT date_trunc('month', data)::DATE AS month_start,
           unnest(['station', 'municipality', 'network']) AS scope,
           unnest([nomeestacao, nullif(municipality, ''), NULL]) AS area,
           precipitacao_mm, numero_leituras
    FROM daily LEFT JOIN gauges USING (nomeestacao)
    WHERE data IS NOT NULL
)
SELECT month_start, scope, area, count(*) AS station_days,
       count(*) FILTER (precipitacao_mm > 0) AS wet_days,
       count(*) FILTER (numero_leituras < 5) AS low_days,
       avg(precipitacao_mm) AS mean_daily_mm, max(precipitacao_mm) AS max_daily_mm
FROM scoped
GROUP BY ALL
