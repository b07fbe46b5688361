WITH lags AS (SELECT unnest(range(6))::INT AS lag_days),
ranked AS (
    SELECT parameter, lag_days,
           rank() OVER (PARTITION BY parameter, lag_days ORDER BY value)
               + (count(*) OVER (PARTITION BY parameter, lag_days, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY parameter, lag_days ORDER BY precipitacao_mm)
               + (count(*) OVER (PARTITION BY parameter, lag_days, precipitacao_mm) - 1) / 2 AS y
    FROM (SELECT *, data_coleta - lag_days AS data FROM measurements, lags)
    JOIN daily USING (nomeestacao, data)
    WHERE value IS NOT NULL AND precipitacao_mm IS NOT NULL
),
series AS (
    SELECT lag_days, unnest([
        'temperatura_agua_c', 'temperatura_ar_c', 'od', 'ph_kit', 'ph_sonda', 'amonia', 'nitrato',
        'nitrito', 'ortofosfato', 'turbidez', 'condutividade', 'salinidade', 'tds'
    ]) AS parameter
    FROM lags
)
SELECT parameter, lag_days, count(x) AS pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_correlation
FROM series LEFT JOIN ranked USING (parameter, lag_days)
GROUP BY ALL
