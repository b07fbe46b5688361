WITH reliable AS (
    SELECT nomeestacao, data, precipitacao_mm::DECIMAL(22, 1) AS mm
    FROM daily WHERE data IS NOT NULL AND numero_leituras >= 5 AND precipitacao_mm IS NOT NULL
),
pairs AS (
    SELECT own_gauge, public_gauge, count(DISTINCT site_id) AS sites,
           min(data) AS first_date, max(data) AS last_date
    FROM sampling_sites LEFT JOIN reliable ON nomeestacao = own_gauge
    WHERE own_gauge <> '' AND public_gauge <> ''
    GROUP BY ALL
),
days AS (
    SELECT pairs.*, data,
           max(mm) FILTER (nomeestacao = own_gauge) AS own,
           max(mm) FILTER (nomeestacao = public_gauge) AS other
    FROM pairs LEFT JOIN reliable
        ON nomeestacao IN (own_gauge, public_gauge) AND data BETWEEN first_date AND last_date
    GROUP BY ALL
)
SELECT own_gauge, public_gauge, sites, first_date, last_date,
       count(own + other) AS shared_days,
       count(own) FILTER (other IS NULL) AS own_only_days,
       count(other) FILTER (own IS NULL) AS public_only_days,
       avg(((own > 0) = (other > 0))::INT) AS wet_agreement,
       avg(abs(own - other)) AS mean_abs_difference_mm,
       if(sum(other + 0 * own) > 0, sum(own + 0 * other) / sum(other + 0 * own), NULL)::DOUBLE
           AS catch_ratio
FROM days
GROUP BY ALL
