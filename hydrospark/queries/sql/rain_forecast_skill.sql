SELECT nomeestacao, lead_days, count(*) AS days, count(*) FILTER (choveu) AS wet_days,
       count(*) FILTER (rain_chance >= 50) AS calls,
       count(*) FILTER (rain_chance >= 50 AND choveu) AS wet_calls,
       avg((rain_chance / 100 - choveu::INT) ** 2) AS brier_score,
       1 - brier_score / nullif(var_pop(choveu::INT), 0) AS brier_skill,
       avg(abs(mm - precipitacao_mm)) AS mean_error_mm
FROM standing_forecasts JOIN context USING (nomeestacao, data)
WHERE numero_leituras >= 5 AND precipitacao_mm IS NOT NULL
GROUP BY nomeestacao, lead_days
