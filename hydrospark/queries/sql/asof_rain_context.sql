WITH history AS (
    SELECT * FROM (SELECT DISTINCT nomeestacao, data_coleta FROM samples)
    JOIN daily USING (nomeestacao)
    WHERE data <= data_coleta
),
latest AS (
    SELECT nomeestacao, data_coleta, max(data) AS last_observed_date,
           max(data) FILTER (precipitacao_mm > 0) AS last_wet_date,
           arg_max(precipitacao_mm, data) FILTER (precipitacao_mm > 0) AS last_wet_mm
    FROM history GROUP BY ALL
),
counted AS (
    SELECT latest.*, count(*) FILTER (data > last_wet_date) AS observed_since
    FROM latest JOIN history USING (nomeestacao, data_coleta) GROUP BY ALL
)
SELECT site_id, nomeestacao, data_coleta, last_observed_date, last_wet_date, last_wet_mm,
       (data_coleta - last_wet_date)::INT AS days_since_rain,
       (days_since_rain - observed_since)::INT AS silent_days
FROM samples LEFT JOIN counted USING (nomeestacao, data_coleta)
