SELECT site_id, parameter, count(*) AS pairs,
       if(least(count(DISTINCT precipitacao_mm), count(DISTINCT value)) > 1,
          corr(value, precipitacao_mm), NULL) AS correlation,
       if(count(DISTINCT precipitacao_mm) > 1, regr_slope(value, precipitacao_mm), NULL) AS slope,
       if(count(DISTINCT precipitacao_mm) > 1, regr_intercept(value, precipitacao_mm), NULL)
           AS intercept
FROM fact_values
WHERE precipitacao_mm IS NOT NULL
GROUP BY site_id, parameter
HAVING count(*) >= 3
